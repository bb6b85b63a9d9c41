"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant computes one query's rows directly from the raw extracts, written
independently of the Spark operators, so comparing the two catches a misreading in
either. ``reference_sql()`` maps query names to their SQL.
"""

from __future__ import annotations

from riskledger.plans.sql import analytics, kpis, offers, portfolio, quality, warehouse

_MODULES = [warehouse, quality, kpis, offers, analytics, portfolio]


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out
