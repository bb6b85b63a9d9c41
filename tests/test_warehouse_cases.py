"""Hand-worked cases for the warehouse expressions, facts and marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from riskledger.operators import dimensions, facts, marts, staging
from riskledger.sources.schemas import CLAIMS, CUSTOMERS, POLICIES

AS_OF = dt.date(2025, 6, 30)
D = dt.date.fromisoformat
LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def policy(pid, start, end, written="365.00", code="AUTO", variant="CASCO", version=1, customer=1, loaded=LOAD):
    return (pid, customer, code, variant, start and D(start), end and D(end), "Active",
            Decimal(written) if written is not None else None, Decimal("1000.00"), "EUR", "Online",
            version, None, None, loaded)


EARNED_CASES = [
    # start, end, written, total days, elapsed, earned
    ("2025-07-01", "2026-06-30", "365.00", 365.0, 0, 0.00),
    ("2025-06-30", "2026-06-29", "365.00", 365.0, 1, 1.00),
    ("2025-01-01", "2025-12-31", "365.00", 365.0, 181, 181.00),
    ("2024-07-01", "2025-06-30", "365.00", 365.0, 365, 365.00),
    ("2024-01-01", "2024-12-31", "365.00", 366.0, 366, 365.00),
    ("2025-03-01", "2025-02-28", "365.00", None, 0, None),
    ("2025-03-11", "2025-03-01", "365.00", -9.0, -9, 365.00),
    ("2025-01-01", None, "365.00", None, 181, None),
    ("2025-06-30", "2025-07-01", "2.01", 2.0, 1, 1.00),
]


@pytest.mark.parametrize("start,end,written,total,elapsed,earned", EARNED_CASES)
def test_earned_premium_cases(spark, start, end, written, total, elapsed, earned):
    raw = spark.createDataFrame([policy("P-1", start, end, written)], POLICIES)
    row = facts.fct_policy_premium(staging.stg_policies(raw), AS_OF).first()
    assert row["cov_days_total"] == total
    assert row["cov_days_elapsed"] == elapsed
    assert row["amt_earned_premium"] == earned


AGE_CASES = [
    ("2008-01-01", 17, "00-17"),
    ("2007-12-31", 18, "18-24"),
    ("1960-12-31", 65, "65+"),
    ("2025-12-01", 0, "00-17"),
    ("2026-01-01", -1, "00-17"),
    (None, None, "Unknown"),
]


@pytest.mark.parametrize("birth,age,band", AGE_CASES)
def test_age_cases(spark, birth, age, band):
    row = (1, "A", "B", birth and D(birth), "M", "Riga", "SME", dt.datetime(2020, 1, 1), "LV")
    dim = dimensions.dim_customers(staging.stg_customers(spark.createDataFrame([row], CUSTOMERS)), AS_OF)
    got = dim.first()
    assert (got["age_years"], got["age_group"]) == (age, band)


DATED_CASES = [
    # start, end, term days, elapsed days, days until expiry
    ("2025-07-01", "2026-06-30", 365, 0, 365),
    ("2025-06-30", "2025-06-30", 1, 1, 0),
    ("2025-01-01", "2025-12-31", 365, 181, 184),
    ("2024-01-01", "2024-12-31", 366, 366, -181),
    ("2025-03-01", "2025-02-28", None, 0, -122),
    ("2025-03-11", "2025-03-01", -9, -9, -121),
    ("2025-01-01", None, None, 181, None),
]


@pytest.mark.parametrize("start,end,term,elapsed,left", DATED_CASES)
def test_policy_dimension_cases(spark, start, end, term, elapsed, left):
    raw = spark.createDataFrame([policy("P-1", start, end)], POLICIES)
    row = dimensions.dim_policies(staging.stg_policies(raw), AS_OF).first()
    assert tuple(row) == ("P-1", 1, "AUTO", "CASCO", D(start), end and D(end), "Active", "Online", "EUR", term, elapsed, left)


def test_latest_version_ranks_null_lowest_then_load_time(spark):
    rows = [
        policy("P-1", "2025-01-01", "2025-12-31", "100.00", version=1),
        policy("P-1", "2025-01-01", "2025-12-31", "200.00", version=2, loaded=LOAD),
        policy("P-1", "2025-01-01", "2025-12-31", "300.00", version=None, loaded=LOAD + dt.timedelta(days=9)),
        policy("P-2", "2025-01-01", "2025-12-31", "10.00", version=1, loaded=LOAD),
        policy("P-2", "2025-01-01", "2025-12-31", "20.00", version=1, loaded=LOAD + dt.timedelta(days=1)),
    ]
    stg = staging.stg_policies(spark.createDataFrame(rows, POLICIES))
    got = {r["idd_pol_policy"]: r["amt_written_premium"] for r in stg.collect()}
    assert got == {"P-1": Decimal("200.00"), "P-2": Decimal("20.00")}


def test_product_key_null_variant_and_empty_variant(spark):
    rows = [
        policy("P-1", "2025-01-01", "2025-12-31", code="AUTO", variant=None),
        policy("P-2", "2025-01-01", "2025-12-31", code="AUTO", variant=""),
    ]
    stg = staging.stg_policies(spark.createDataFrame(rows, POLICIES))
    dim = dimensions.dim_products(stg).collect()
    assert len(dim) == 2 and len({r["idd_prd_product"] for r in dim}) == 1
    fct = {r["idd_pol_policy"]: r["idd_prd_product"] for r in facts.fct_policy_premium(stg, AS_OF).collect()}
    assert fct["P-1"] is None and fct["P-2"] == dim[0]["idd_prd_product"]
    import hashlib

    assert dim[0]["idd_prd_product"] == hashlib.md5(b"AUTO|").hexdigest()


def _star(spark, policy_rows, claim_rows, customer_rows):
    stg_p = staging.stg_policies(spark.createDataFrame(policy_rows, POLICIES))
    stg_c = staging.stg_claims(spark.createDataFrame(claim_rows, CLAIMS))
    dim_c = dimensions.dim_customers(staging.stg_customers(spark.createDataFrame(customer_rows, CUSTOMERS)), AS_OF)
    return stg_p, stg_c, dim_c


def claim(cid, pid, amount, day="2025-03-01"):
    return (cid, pid, D(day), Decimal(amount) if amount is not None else None, LOAD)


def customer(cid, birth="1990-05-05"):
    return (cid, "A", "B", D(birth), "M", "Riga", "SME", dt.datetime(2020, 1, 1), "LV")


def test_age_band_mart_weights_premium_by_claim_rows(spark):
    pols = [policy("P-1", "2025-01-01", "2025-12-31", "100.00"), policy("P-2", "2025-01-01", "2025-12-31", "300.00")]
    clms = [claim("C-1", "P-1", "10.00"), claim("C-2", "P-1", "20.00"), claim("C-3", "P-1", "30.00"),
            claim("C-9", "X-9", "50.00")]
    stg_p, stg_c, dim_c = _star(spark, pols, clms, [customer(1)])
    fct = facts.fct_policy_premium(stg_p, AS_OF)
    fc = facts.fact_claims(stg_c, stg_p)
    pairs = {r["age_group"]: (r["avg_premium_per_policy"], r["avg_claim_per_claim"])
             for r in marts.mart_avg_by_age_group(fct, fc, dim_c).collect()}
    assert pairs["35-44"] == (150.0, 20.0)
    assert pairs[None] == (None, 50.0)
    per_policy = {r["age_group"]: r["avg_premium_per_policy"]
                  for r in marts.mart_avg_by_age_group(fct, fc, dim_c, weighting="policy").collect()}
    assert per_policy["35-44"] == 200.0


def test_age_band_mart_sorts_null_last(spark):
    pols = [policy("P-1", "2025-01-01", "2025-12-31", customer=1)]
    stg_p, stg_c, dim_c = _star(spark, pols, [claim("C-9", "X-9", "5.00")], [customer(1)])
    out = marts.mart_avg_by_age_group(facts.fct_policy_premium(stg_p, AS_OF), facts.fact_claims(stg_c, stg_p), dim_c)
    assert [r["age_group"] for r in out.collect()] == ["35-44", None]


def test_ratio_mart_no_claims_and_null_variant(spark):
    pols = [policy("P-1", "2025-01-01", "2025-12-31", code="PET", variant="Cat"),
            policy("P-2", "2025-01-01", "2025-12-31", code="PET", variant=None)]
    stg_p, stg_c, _ = _star(spark, pols, [claim("C-1", "P-2", "40.00")], [customer(1)])
    mart = marts.mart_claim_ratio_by_product(
        dimensions.dim_products(stg_p), facts.fact_claims(stg_c, stg_p), facts.fct_policy_premium(stg_p, AS_OF)
    )
    rows = {r["product_variant"]: r for r in mart.collect()}
    assert rows["Cat"]["amt_total_claims"] == Decimal("0.00") and rows["Cat"]["claim_ratio"] is None
    assert rows[None]["amt_total_claims"] == Decimal("0.00") and rows[None]["amt_total_earned_premium"] == 0


def test_fact_claims_keeps_orphans_and_case_sensitive_ids(spark):
    pols = [policy("P-1", "2025-01-01", "2025-12-31")]
    clms = [claim("C-1", "P-1", "1.00"), claim("C-2", "p-1", "1.00"), claim("C-3", None, "1.00"),
            claim("C-1", "P-1", "1.00")]
    stg_p, stg_c, _ = _star(spark, pols, clms, [customer(1)])
    fc = facts.fact_claims(stg_c, stg_p).orderBy("claim_id").collect()
    assert len(fc) == 4
    assert [r["idd_cus_customer"] for r in fc] == [1, 1, None, None]


def test_fact_plan_has_no_cartesian_or_python(spark, sf0001):
    from riskledger.plans import warehouse

    plan = warehouse.fact_claims(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_premium_fact_scan_skips_unused_policy_columns(spark, sf0001):
    from riskledger.plans import warehouse

    plan = warehouse.fct_policy_premium(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schema and all("vehicles" not in line and "risks" not in line for line in read_schema)


def test_policy_claim_pairs_weighting_matches_mart(spark):
    pols = [policy("P-1", "2025-01-01", "2025-12-31", "100.00"), policy("P-2", "2025-01-01", "2025-12-31", "300.00")]
    clms = [claim("C-1", "P-1", "10.00"), claim("C-2", "P-1", "20.00"), claim("C-9", "X-9", "50.00")]
    stg_p, stg_c, _ = _star(spark, pols, clms, [customer(1)])
    pairs = marts.policy_claim_pairs(facts.fct_policy_premium(stg_p, AS_OF), facts.fact_claims(stg_c, stg_p))
    rows = pairs.collect()
    assert len(rows) == 4
    premiums = [r["amt_written_premium"] for r in rows if r["amt_written_premium"] is not None]
    assert sum(premiums) / len(premiums) == Decimal("500.00") / 3


def test_published_tables_are_queryable_by_name(spark, tmp_dir):
    from riskledger.sources.catalog import TableStore

    store = TableStore(spark, tmp_dir)
    run = store.new_run_id()
    store.write(run, "dim_example", spark.range(4))
    store.publish(run)
    store.register_views(["dim_example"])
    assert spark.sql("SELECT count(*) AS n FROM dim_example").first()["n"] == 4
