"""Round trips through CSV and the table store, and the publishing jobs' guarantees."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.plans import jobs
from riskledger.sources import csv_export
from riskledger.sources.catalog import TableStore
from riskledger.sources.raw import RawTables, read_raw
from riskledger.sources.schemas import CLAIMS, CUSTOMERS, OFFERS, POLICIES

SCHEMA = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("d", T.DateType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("tz", T.TimestampType()),
    T.StructField("m", T.DecimalType(18, 2)),
    T.StructField("x", T.DoubleType()),
    T.StructField("b", T.ByteType()),
])


def test_csv_round_trip_keeps_values(spark, tmp_dir):
    rows = [
        ("plain", dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3, 4, 5, 123456),
         dt.datetime(2025, 1, 2, 3, 4, 5, 1, tzinfo=dt.timezone.utc), Decimal("-1234.50"), 0.1, 1),
        ('say "hi", friend', None, None, None, None, None, None),
        ("", dt.date(1900, 1, 1), dt.datetime(2025, 1, 2), None, Decimal("0.00"), -2.5e10, 0),
        ("  padded  ", None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tmp_dir, "out")
    csv_export.write_csv(df, path)
    csv_export.write_csv(df, path)  # a rerun replaces the output
    back = csv_export.read_csv(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_raw_csv_reader_casts_strictly(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "claims.csv"), "w") as f:
        f.write("policy_id,claim_id,claim_amount,loaded_at,claim_date\nP-1,C-1,12.30,2025-01-01T00:00:00Z,2025-01-01\n")
    row = read_raw(spark, folder, "claims", fmt="csv").first()
    assert (row["claim_id"], row["claim_amount"], row["claim_date"]) == ("C-1", Decimal("12.30"), dt.date(2025, 1, 1))
    with open(os.path.join(folder, "claims.csv"), "a") as f:
        f.write("P-2,C-2,12.30,2025-01-01T00:00:00Z,not-a-date\n")
    try:
        read_raw(spark, folder, "claims", fmt="csv").collect()
    except Exception as e:  # ANSI cast failure surfaces as a Spark error
        assert "not-a-date" in str(e) or "CAST" in str(e).upper()
    else:
        raise AssertionError("a malformed date must fail the read")


def test_table_store_switches_all_tables_at_once(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    assert store.current_run() is None
    first = store.new_run_id()
    store.write(first, "a", spark.range(3))
    store.write(first, "b", spark.range(5))
    store.publish(first)
    second = store.new_run_id()
    store.write(second, "a", spark.range(10))
    assert store.read("a").count() == 3  # staged but not published
    store.write(second, "b", spark.range(20))
    store.publish(second)
    assert (store.read("a").count(), store.read("b").count()) == (10, 20)


def test_build_rerun_replaces_and_gate_keeps_published(spark, sf0001, tmp_dir):
    raw = RawTables.load(spark, sf0001)
    counts = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse_at(spark, raw, tmp_dir, "2025-06-30").collect()}
    assert len(counts) == 10 and counts["stg_offers"] == raw.offers.count()
    store = TableStore(spark, tmp_dir)
    published = store.current_run()
    again = {r["table_name"]: r["row_count"] for r in jobs.build_warehouse_at(spark, raw, tmp_dir, "2025-06-30").collect()}
    assert again == counts and store.current_run() != published
    before = store.current_run()
    gate = jobs.gated_publish_at(spark, raw, tmp_dir, "2025-06-30").first()
    assert gate["rules_run"] == 17 and gate["published"] == (gate["rules_failed"] == 0)
    if not gate["published"]:
        assert store.current_run() == before


def _small_tables(spark, claimed_policy: str) -> RawTables:
    """One customer with one policy, one offer and one claim; made up for the test."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    start, end, amount = dt.date(2025, 1, 1), dt.date(2025, 12, 31), Decimal("100.00")
    return RawTables(
        customers=spark.createDataFrame(
            [(1, "A", "B", dt.date(1990, 1, 1), "M", "Riga", "SME", dt.datetime(2020, 1, 1), "LV")], CUSTOMERS),
        policies=spark.createDataFrame(
            [("P-1", 1, "HOME", "HomeBasic", start, end, "Active", amount, amount, "EUR", "Online", 1, None, 1, at)], POLICIES),
        claims=spark.createDataFrame([("C-1", claimed_policy, dt.date(2025, 2, 1), amount, at)], CLAIMS),
        offers=spark.createDataFrame(
            [(1, 1, "HOME", "HomeBasic", dt.datetime(2025, 1, 1), amount, "Online", amount, "0a", at)], OFFERS),
    )


def test_only_tables_that_pass_every_rule_are_published(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    good = jobs.gated_publish_at(spark, _small_tables(spark, "P-1"), tmp_dir, "2025-06-30").first()
    assert (good["rules_run"], good["rules_failed"], good["published"]) == (17, 0, True)
    published = store.current_run()
    assert published is not None and spark.table("fact_claims").first()["idd_pol_policy"] == "P-1"
    bad = jobs.gated_publish_at(spark, _small_tables(spark, "P-unknown"), tmp_dir, "2025-06-30").first()
    assert (bad["rules_failed"], bad["published"]) == (1, False)
    assert store.current_run() == published and store.read("stg_claims").first()["idd_pol_policy"] == "P-1"


def test_warehouse_builds_from_csv_and_is_queryable_by_name(spark, sf0001, tmp_dir):
    raw = RawTables.load(spark, sf0001)
    for name in ("customers", "policies", "claims", "offers"):
        csv_export.write_csv(getattr(raw, name), f"{tmp_dir}/raw/{name}.csv")
    spark.conf.set("riskledger.raw_format", "csv")
    try:
        counts = jobs.build_warehouse(spark, f"{tmp_dir}/raw", "2025-06-30", f"{tmp_dir}/out").collect()
    finally:
        spark.conf.unset("riskledger.raw_format")
    assert {r["table_name"]: r["row_count"] for r in counts}["stg_offers"] == raw.offers.count()
    assert all(spark.table(r["table_name"]).count() == r["row_count"] for r in counts)


def test_loaded_extracts_equal_the_raw_tables_but_for_empty_strings(spark, odd, tmp_dir):
    raw = {name: read_raw(spark, odd, name) for name in jobs.EXTRACTS}
    for name, table in raw.items():
        csv_export.write_csv(table.select(*reversed(table.columns)), f"{tmp_dir}/raw/{name}.csv")
    profile = {(r["table_name"], r["column_name"]): r[2:] for r in jobs.load_extracts(spark, f"{tmp_dir}/raw", f"{tmp_dir}/out").collect()}
    for name, table in raw.items():
        texts = {f.name for f in table.schema if isinstance(f.dataType, T.StringType)}
        expected = table.select(*[F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in table.columns])
        loaded = spark.table(name)
        assert loaded.schema == table.schema
        assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
        rows = expected.collect()
        for column in table.columns:
            filled = [r[column] for r in rows if r[column] is not None]
            assert profile[name, column] == (len(rows), len(filled), len(set(filled)))


def test_each_column_is_profiled_in_a_scan_of_its_own(spark, tmp_dir):
    hour = 3_600_000_000
    rows = [(1, "a", 0), (1, "", hour), (2, None, hour), (None, None, None)]
    table = spark.createDataFrame(rows, "id long, text string, at long").withColumn("at", F.timestamp_micros(F.lit(1729987200000000) + F.col("at")))
    table.write.parquet(f"{tmp_dir}/table")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # where both moments are called two o'clock
    try:
        profile = jobs.column_profile("t", spark.read.parquet(f"{tmp_dir}/table"))
        assert sorted(map(tuple, profile.collect())) == [("t", "at", 4, 3, 2), ("t", "id", 4, 3, 2), ("t", "text", 4, 2, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    plan = profile._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    read = [line.partition("ReadSchema: struct<")[2] for line in plan.splitlines() if "FileScan" in line]
    assert sorted(columns.partition(":")[0] for columns in read) == ["at", "id", "text"] and not any("," in columns for columns in read)
    none = jobs.column_profile("t", spark.read.parquet(f"{tmp_dir}/table").where("id > 9"))
    assert sorted(map(tuple, none.collect())) == [("t", column, 0, 0, 0) for column in ("at", "id", "text")]
