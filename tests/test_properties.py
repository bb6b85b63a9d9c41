"""Properties over generated rows (hypothesis): bounds, monotonicity, counts, partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskledger.operators import facts, staging
from riskledger.sources.schemas import CLAIMS, POLICIES

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
BASE = dt.date(2023, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

terms = st.lists(
    st.tuples(st.integers(0, 900), st.integers(0, 800), st.integers(0, 500_000)), min_size=1, max_size=40
)


@SETTINGS
@given(terms=terms, as_of_days=st.lists(st.integers(0, 1500), min_size=2, max_size=4))
def test_earned_is_bounded_and_grows_with_the_valuation_date(spark, terms, as_of_days):
    rows = [
        (f"P-{i}", 1, "AUTO", "CASCO", BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + length),
         "Active", Decimal(cents) / 100, Decimal("1.00"), "EUR", "Online", 1, None, None, LOAD)
        for i, (s, length, cents) in enumerate(terms)
    ]
    stg = staging.stg_policies(spark.createDataFrame(rows, POLICIES))
    previous = None
    for d in sorted(as_of_days):
        fct = facts.fct_policy_premium(stg, BASE + dt.timedelta(days=d))
        earned = {r["idd_pol_policy"]: (r["amt_earned_premium"], float(r["amt_written_premium"])) for r in fct.collect()}
        for pid, (e, w) in earned.items():
            assert 0.0 <= e <= w
            if previous is not None:
                assert e >= previous[pid]
        previous = {pid: e for pid, (e, _) in earned.items()}


quotes = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None]), st.integers(0, 60 * 24 * 90), st.booleans()),
    min_size=1, max_size=60,
)


@SETTINGS
@given(claims=st.lists(st.tuples(st.integers(0, 5), st.booleans()), min_size=1, max_size=50))
def test_claim_fact_keeps_every_claim_row(spark, claims):
    policies = spark.createDataFrame(
        [(f"P-{i}", i, "AUTO", "CASCO", BASE, BASE, "Active", Decimal("1.00"), Decimal("1.00"), "EUR", "Online",
          v, None, None, LOAD) for i in range(3) for v in (1, 2)], POLICIES)
    rows = [(f"C-{j}", None if null_id else f"P-{p}", BASE, Decimal("1.00"), LOAD) for j, (p, null_id) in enumerate(claims)]
    stg_c = staging.stg_claims(spark.createDataFrame(rows, CLAIMS))
    fact = facts.fact_claims(stg_c, staging.stg_policies(policies))
    assert fact.count() == len(rows)
    assert fact.where(F.col("idd_cus_customer").isNotNull()).count() == sum(1 for p, n in claims if not n and p < 3)
