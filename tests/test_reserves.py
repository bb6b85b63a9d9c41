"""Reserves per product against a plain calculation over the same claims."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from riskledger.operators import reserves, staging
from riskledger.sources.raw import read_raw

AS_OF = dt.date(2025, 6, 30)


def years(day: dt.date) -> int:
    return AS_OF.year - day.year - ((AS_OF.month, AS_OF.day) < (day.month, day.day))


def plain(claims, product_of):
    origins = defaultdict(list)
    for c in {c["claim_id"]: c for c in claims}.values():
        loaded = c["loaded_at"].date()
        if c["claim_amount"] is not None and c["claim_date"] and c["claim_date"] <= AS_OF and loaded <= AS_OF:
            i = years(c["claim_date"])
            origins[product_of.get(c["policy_id"])].append((i, max(i - years(loaded), 0), float(c["claim_amount"])))
    out = {}
    for product, rows in origins.items():
        upto = lambda i, j: sum(a for o, d, a in rows if o == i and d <= j)
        last = max(o for o, _, _ in rows)
        factor = []
        for j in range(last):
            base = sum(upto(i, j) for i in range(j + 1, last + 1))
            factor.append(sum(upto(i, j + 1) for i in range(j + 1, last + 1)) / base if base else 1.0)
        ultimate = 0.0
        for i in range(last + 1):
            amount = upto(i, i)
            for f in factor[i:]:
                amount *= f
            ultimate += amount
        out[product] = (sum(a for _, _, a in rows), ultimate)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reserves_equal_a_plain_chain_ladder(spark, folder, request):
    base = request.getfixturevalue(folder)
    claims, policies = read_raw(spark, base, "claims"), staging.stg_policies(read_raw(spark, base, "policies"))
    expected = plain(claims.collect(), {p["idd_pol_policy"]: p["product_code"] for p in policies.collect()})
    got = {r["product_code"]: r for r in reserves.ibnr_by_product(claims, policies, AS_OF).collect()}
    assert set(got) == set(expected) and len(got) > 1
    for product, (reported, ultimate) in expected.items():
        row = got[product]
        assert float(row["reported_amount"]) == pytest.approx(reported)
        assert row["ultimate_amount"] == pytest.approx(ultimate, abs=0.02)
        assert row["ibnr_amount"] == pytest.approx(ultimate - reported, abs=0.02)
