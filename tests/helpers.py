"""Comparison helpers for test results."""

from __future__ import annotations

import datetime
import decimal
import math


def normalize(v, places: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def canon(rows) -> list[tuple]:
    out = [tuple(normalize(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = canon(actual), canon(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; only actual {list(sa - se)[:3]}; "
            f"only expected {list(se - sa)[:3]}"
        )
