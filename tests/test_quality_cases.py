"""Audits and model tests, each seen to pass and to fail."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from riskledger.operators import quality, staging
from riskledger.sources.schemas import CLAIMS, CUSTOMERS, POLICIES

D = dt.date.fromisoformat
LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def pol(pid, start, end, version=1):
    return (pid, 1, "AUTO", "CASCO", D(start), D(end), "Active", Decimal("1.00"), Decimal("1.00"), "EUR",
            "Online", version, None, None, LOAD)


def clm(cid, pid, day):
    return (cid, pid, day and D(day), Decimal("5.00"), LOAD)


def test_duplicates_include_every_version(spark):
    rows = [pol("P-1", "2025-01-01", "2025-12-31", v) for v in (1, 2, None)] + [pol("P-2", "2025-01-01", "2025-12-31")]
    df = spark.createDataFrame(rows, POLICIES)
    assert quality.duplicate_rows(df, ["policy_id"]).count() == 3
    assert [r["value"] for r in quality.unique(df, "policy_id").collect()] == ["P-1"]
    assert quality.unique(staging.stg_policies(df), "idd_pol_policy").count() == 0


def test_claims_outside_coverage_per_version(spark):
    policies = spark.createDataFrame(
        [pol("P-1", "2025-01-01", "2025-06-30", 1), pol("P-1", "2025-01-01", "2025-09-30", 2)], POLICIES)
    claims = spark.createDataFrame([
        clm("C-out", "P-1", "2025-12-01"),    # outside both versions
        clm("C-first", "P-1", "2025-01-01"),  # first covered day
        clm("C-last", "P-1", "2025-09-30"),   # outside v1 only
        clm("C-orphan", "P-9", "2020-01-01"),
        clm("C-nodate", "P-1", None),
    ], CLAIMS)
    pairs = quality.claims_outside_coverage(claims, policies).groupBy("claim_id").count().collect()
    assert {r["claim_id"]: r["count"] for r in pairs} == {"C-out": 2, "C-last": 1}
    latest = quality.claims_outside_latest_coverage(claims, staging.stg_policies(policies))
    assert {r["claim_id"] for r in latest.collect()} == {"C-out"}


def test_orphans_null_matches_only_a_null_parent(spark):
    claims = spark.createDataFrame([clm("C-1", None, "2025-01-01"), clm("C-2", "p-1", "2025-01-01")], CLAIMS)
    parents = spark.createDataFrame([pol("P-1", "2025-01-01", "2025-12-31")], POLICIES)
    assert {r["claim_id"] for r in quality.orphans(claims, parents, "policy_id", "policy_id").collect()} == {"C-1", "C-2"}
    with_null = parents.unionByName(parents.withColumn("policy_id", F.lit(None).cast("string")))
    assert {r["claim_id"] for r in quality.orphans(claims, with_null, "policy_id", "policy_id").collect()} == {"C-2"}


def test_inverted_periods_equal_and_null_pass(spark):
    rows = [pol("P-1", "2025-02-01", "2025-01-31"), pol("P-2", "2025-02-01", "2025-02-01")]
    df = spark.createDataFrame(rows, POLICIES).unionByName(
        spark.createDataFrame([pol("P-3", "2025-02-01", "2025-02-01")], POLICIES).withColumn("end_date", F.lit(None).cast("date")))
    assert [r["policy_id"] for r in quality.inverted_periods(df).collect()] == ["P-1"]


def test_accepted_values_and_implausible_births(spark):
    def cust(cid, gender, segment, birth):
        return (cid, "A", "B", birth and D(birth), gender, "Riga", segment, dt.datetime(2020, 1, 1), "LV")

    df = spark.createDataFrame([
        cust(1, "M", "Retail", "1990-01-01"), cust(2, "m", "SME ", "2026-01-01"), cust(3, None, None, None),
        cust(4, " F", "Other", "1900-01-01"), cust(5, "m", "retail", "1990-01-01"),
    ], CUSTOMERS)
    bad = {(r["value"], r["n_records"]) for r in quality.accepted_values(df, "gender", ["M", "F"]).collect()}
    assert bad == {("m", 2), (" F", 1)}
    odd = {(r["customer_id"], r["reason"]) for r in quality.implausible_birth_dates(df, D("2025-06-30")).collect()}
    assert odd == {(2, "future"), (4, "too_old")}


def test_audit_summary_always_five_rows(spark):
    empty_c = spark.createDataFrame([], CUSTOMERS)
    empty_p = spark.createDataFrame([], POLICIES)
    empty_cl = spark.createDataFrame([], CLAIMS)
    rows = quality.audit_summary(quality.audit_findings(empty_c, empty_p, empty_cl)).collect()
    assert [r["check"] for r in rows] == quality.AUDIT_LABELS and all(r["failing_rows"] == 0 for r in rows)


def test_first_rows_positions_follow_order(spark):
    df = spark.createDataFrame([(i % 3, None if i == 4 else i) for i in range(20)], "a int, b int")
    top = quality.first_rows(df, ["a", "b"], 5).orderBy("position").collect()
    assert [(r["position"], r["a"], r["b"]) for r in top] == [(1, 0, 0), (2, 0, 3), (3, 0, 6), (4, 0, 9), (5, 0, 12)]
