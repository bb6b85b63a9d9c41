"""Cover, credibility, similar names and stored claim months on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from riskledger.operators import cover, credibility, people, shifts
from riskledger.plans import claim_months, reach
from riskledger.sources.schemas import CLAIMS, POLICIES

DAY = dt.date(2024, 1, 1)
TERMS = "idd_pol_policy string, idd_cus_customer long, product_code string, product_variant string, d_cov_start date, d_cov_end date, sales_channel string"


def test_one_customer_with_many_nested_terms(spark):
    n = 3000
    rows = [(str(i), 1, "HOME", None, DAY + dt.timedelta(i % 900), DAY + dt.timedelta(3000 - i % 900), None) for i in range(n)]
    got = cover.double_insured_days(spark.createDataFrame(rows, TERMS), dt.date(2040, 1, 1)).first()
    assert (got["double_days"], got["most_policies"], got["first_day"]) == (3001, n, DAY)
    scanned = cover.double_insured_days(spark.createDataFrame(rows, TERMS), dt.date(2040, 1, 1))
    assert "hashpartitioning(held" in scanned._jdf.queryExecution().executedPlan().toString()
    assert "month" in scanned._jdf.queryExecution().executedPlan().toString()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_people_are_all_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aāb ") for _ in range(rng.randint(0, 7)))
    rows = [(str(i), rng.choice([word(), "Ann", None]), word(), rng.choice([DAY, DAY, None, dt.date(1900, 1, 1)])) for i in range(400)]
    got = people.similar_people(spark.createDataFrame(rows, "record_id string, first_name string, last_name string, birth_date date"))
    named = [(i, f"{a.strip()} {b.strip()}".lower(), d) for i, a, b, d in rows if None not in (a, b, d)]
    pairs = [(min(i, j), max(i, j), _edits(x, y)) for k, (i, x, d) in enumerate(named) for j, y, e in named[:k] if d == e]
    assert_same_rows(got.collect(), [p for p in pairs if p[2] in (1, 2)])


@pytest.mark.parametrize("n", [1, 7, 300])
def test_ranges_agree_with_drawing_policies(spark, n):
    rng = np.random.default_rng(n)
    premium, claimed = rng.integers(100, 900, n), rng.integers(0, 5000, n) * (rng.random(n) < 0.3)
    rows = [(str(i), "A", float(premium[i]), int(claimed[i])) for i in range(n)] + [("x", "B", 0.0, 5), ("y", None, 10.0, 5)]
    table = spark.createDataFrame(rows, "idd_pol_policy string, product_code string, amt_earned_premium double, claimed long")
    found = {r["product_code"]: r for r in credibility.claim_ratio_confidence(table).collect()}
    again = {r["product_code"]: r for r in credibility.claim_ratio_confidence(table.repartition(7)).collect()}
    assert found == again
    drawn = rng.integers(0, n, (100_000 if n < 100 else 20_000, n))
    low, low_end, high, high_end = np.quantile(claimed[drawn].sum(1) / premium[drawn].sum(1), [0.01, 0.04, 0.96, 0.99])
    assert low - 1e-9 <= found["A"]["ratio_low"] <= low_end + 1e-9 and high - 1e-9 <= found["A"]["ratio_high"] <= high_end + 1e-9
    assert found["B"][2:] == (None, None, None) and found[None]["ratio_low"] == 0.5


def _claim(i, policy, day, amount):
    return (f"C{i}", policy, day, amount, dt.datetime(2024, 5, 1))


def test_only_changed_months_are_rewritten(spark, tmp_dir):
    path = os.path.join(tmp_dir, "claims")
    months = [dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5), None]
    claims = [_claim(i, f"P{i % 4}", months[i % 4], None if i == 5 else i) for i in range(12)]
    policy = lambda i: (f"P{i}", i, "PET", "Cat", DAY, None, None, None, 1, None, None, 1, None, None, dt.datetime(2024, 1, 1))
    named = {"policy_id": 0, "customer_id": 1, "product_code": 2, "product_variant": 3, "start_date": 4, "policy_version": 8, "loaded_at": 14}
    policies = lambda ids: spark.createDataFrame([tuple(policy(i)[named[f]] if f in named else None for f in POLICIES.fieldNames()) for i in ids], POLICIES)
    table = lambda rows: spark.createDataFrame(rows, CLAIMS.fieldNames()[0] + " string, policy_id string, claim_date date, claim_amount long, loaded_at timestamp").withColumn("claim_amount", F.col("claim_amount").cast("decimal(18,2)"))
    files = lambda: {p.name for p in Path(path).rglob("*.parquet")}
    run = lambda rows, ids: {r["claim_month"]: r for r in claim_months.restate_claim_months(spark, table(rows), policies(ids), path).collect()}
    assert all(r["rewritten"] and r["n_before"] == 0 for r in run(claims, [0, 1]).values())
    first = files()
    assert not any(r["rewritten"] for r in run(claims, [0, 1]).values()) and files() == first
    # One claim more in January and a policy that gives the undated claims their keys.
    later = run([*claims, claims[0]], [0, 1, 3])
    assert {m for m, r in later.items() if r["rewritten"]} == {dt.date(2024, 1, 1), None}
    assert (later[dt.date(2024, 1, 1)]["n_before"], later[dt.date(2024, 1, 1)]["n_after"]) == (3, 4)
    kept = {p.name for p in Path(path).rglob("*.parquet") if "2024-02" in str(p) or "2024-03" in str(p)}
    assert kept and kept <= first
    january = claim_months.stored_claims(spark, path).where("claim_month = '2024-01-01'")
    assert january.count() == 4
    assert "PartitionFilters: [isnotnull(claim_month" in january._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        run(claims[1:2], [0])


def test_reach_is_close_and_does_not_depend_on_loads(spark, tmp_dir):
    rng = random.Random(2)
    rows = [(rng.randint(0, 30_000) if i % 50 else None, dt.datetime(2024, 1, 1) + dt.timedelta(days=int(rng.expovariate(0.05)))) for i in range(60_000)]
    offers = spark.createDataFrame(rows, "customer_id long, offer_datetime timestamp_ntz")
    reach.add_quotes(offers, os.path.join(tmp_dir, "once"))
    for part in (rows[::3], rows[1::3], rows[2::3] + rows[:500]):
        reach.add_quotes(spark.createDataFrame(part, offers.schema), os.path.join(tmp_dir, "often"))
    got = {r[:2]: r[2] for r in reach.customer_reach(spark, os.path.join(tmp_dir, "once")).collect()}
    assert got == {r[:2]: r[2] for r in reach.customer_reach(spark, os.path.join(tmp_dir, "often")).collect()}
    by_day = {}
    for customer, time in rows:
        if customer is not None:
            by_day.setdefault(time.date(), set()).add(customer)
    assert len(got) == 4 * len(by_day)
    for (day, span), n in got.items():
        exact = len(set().union(*(c for d, c in by_day.items() if 0 <= (day - d).days < span)))
        assert abs(n - exact) <= 0.05 * exact, (day, span)


def test_level_runs_equal_an_exhaustive_search():
    rng = np.random.default_rng(3)

    def cost(y, e, starts, penalty):
        ends = [*starts[1:], len(y)]
        sums = [(y[a:b].sum(), e[a:b].sum()) for a, b in zip(starts, ends)]
        return sum(penalty * math.log(len(y)) - (2 * a * math.log(a / b) if a else 0) for a, b in sums)

    for n in (1, 2, 5, 9):
        for _ in range(15):
            y, e = rng.poisson(rng.choice([0, 1, 8, 20], n)), rng.integers(50, 90, n)
            cuts = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
            want = min((round(cost(y, e, c, 0.4), 8), len(c), c) for c in cuts)[2]
            assert shifts.level_runs(y, e, 0.4) == want


def test_a_planted_shift_is_found(spark):
    policies = spark.createDataFrame([(str(i), i, "PET", "Cat", DAY, None, None) for i in range(200)], TERMS)
    losses = [DAY + dt.timedelta(k) for k in range(364) for _ in range(2 if k < 210 else 6)]
    claims = spark.createDataFrame([(str(i), str(i % 200), day) for i, day in enumerate(losses)], "claim_id string, policy_id string, claim_date date")
    runs = shifts.claim_level_shifts(shifts.weekly_claims(policies, claims, DAY + dt.timedelta(363))).orderBy("first_week").collect()
    assert [r["first_week"] for r in runs] == [DAY, DAY + dt.timedelta(210)]
    assert [r["n_claims"] for r in runs] == [420, 924] and runs[0]["exposure_days"] == 210 * 200
