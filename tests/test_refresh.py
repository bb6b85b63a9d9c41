"""Refreshing a warehouse step by step gives the tables of a full build."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from riskledger.plans import refresh
from riskledger.plans.warehouse import build_models, reporting_models, staged_models
from riskledger.sources.catalog import TableStore
from riskledger.sources.raw import RawTables


def _until(raw: RawTables, day: str) -> RawTables:
    return RawTables(**{n: getattr(raw, n).where(F.to_date(c) <= day) for n, c in refresh.ARRIVAL.items()})


def test_refreshed_tables_equal_a_full_build(spark, odd, tmp_dir):
    raw, store = RawTables.load(spark, odd), TableStore(spark, tmp_dir)
    first = _until(raw, "2025-03-31")
    refresh.refresh_warehouse_at(spark, first, tmp_dir, "2025-03-31")
    before = build_models(first, "2025-03-31").as_dict()
    report = {r["table_name"]: r[1:] for r in refresh.refresh_warehouse_at(spark, raw, tmp_dir, "2026-06-30").collect()}
    for name, expected in build_models(raw, "2026-06-30").as_dict().items():
        assert refresh.changed_rows(expected, store.read(name)) == (0, 0), name
        old, new = before[name], store.read(name)
        assert report[name] == (new.count(), new.exceptAll(old).count(), old.exceptAll(new).count()), name
    assert report["fact_claims"][2] > 0  # claims that waited for their policy


def test_nothing_new_changes_nothing(spark, sf0001, tmp_dir):
    raw = RawTables.load(spark, sf0001)
    refresh.refresh_warehouse_at(spark, raw, tmp_dir, "2025-06-30")
    published = TableStore(spark, tmp_dir).current_run()
    again = refresh.refresh_warehouse_at(spark, raw, tmp_dir, "2025-06-30").collect()
    assert all((r["rows_added"], r["rows_removed"]) == (0, 0) for r in again)
    assert TableStore(spark, tmp_dir).current_run() == published


def test_extracts_that_start_empty_are_taken_in_later(spark, sf0001, tmp_dir):
    raw = RawTables.load(spark, sf0001)
    refresh.refresh_warehouse_at(spark, _until(raw, "1900-01-01"), tmp_dir, "2025-06-30")
    report = refresh.refresh_warehouse_at(spark, raw, tmp_dir, "2025-06-30").collect()
    assert {r["table_name"]: r["rows_added"] for r in report}["stg_offers"] == raw.offers.count()


def test_late_rows_and_rows_of_an_incomplete_load_are_taken_in(spark, sf0001, tmp_dir):
    raw, store = RawTables.load(spark, sf0001), TableStore(spark, tmp_dir)
    same_time = {n: getattr(raw, n).withColumn(c, F.lit("2025-01-31").cast(getattr(raw, n).schema[c].dataType)) for n, c in refresh.ARRIVAL.items()}
    # Half of the rows come later, with the arrival time of the others or, for claims, an older one.
    later = {n: F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 1 for n, rows in same_time.items()}
    same_time["claims"] = same_time["claims"].withColumn("loaded_at", F.when(later["claims"], F.col("loaded_at") - F.expr("INTERVAL 9 DAYS")).otherwise(F.col("loaded_at")))
    late = F.col("loaded_at") < F.lit("2025-01-30").cast("timestamp")
    first = RawTables(**{n: rows.where(~(late if n == "claims" else later[n])) for n, rows in same_time.items()})
    refresh.refresh_warehouse_at(spark, first, tmp_dir, "2025-06-30")
    refresh.refresh_warehouse_at(spark, RawTables(**same_time), tmp_dir, "2025-06-30")
    for name, expected in build_models(RawTables(**same_time), "2025-06-30").as_dict().items():
        assert refresh.changed_rows(expected, store.read(name)) == (0, 0), name


def test_repeated_rows_count(spark):
    rows = lambda *values: spark.createDataFrame([(v, None) for v in values], "a int, b int")
    assert sorted(r["a"] for r in refresh.new_rows(rows(1, 1, 1, 2, 3), rows(1, 2, 4)).collect()) == [1, 1, 3]


def test_only_days_with_news_are_compared_and_taken_rows_stored_once(spark, sf0001, tmp_dir):
    table = lambda *rows: spark.createDataFrame(rows, "a int, t timestamp_ntz")
    first, second, third = (dt.datetime(2025, 1, d, 12) for d in (1, 2, 3))
    rows = table((1, first), (2, first), (3, second), (3, second), (4, None), (5, third))
    taken = table((2, first), (1, first), (3, second), (4, None))
    left = refresh.on_changed_days(rows, taken, "t")
    assert [sorted(r["a"] for r in part.collect()) for part in left] == [[3, 3, 5], [3]]

    raw, store = RawTables.load(spark, sf0001), TableStore(spark, tmp_dir)
    for until in ("2025-01-31", "2025-03-31", "2027-12-31"):
        refresh.refresh_warehouse_at(spark, _until(raw, until), tmp_dir, until)
    assert refresh.changed_rows(store.read_all("arrived_offers"), raw.offers) == (0, 0)
    latest = f"{tmp_dir}/runs/{store.current_run()}"
    stored = [name for name in os.listdir(latest) if "offer_id" in spark.read.parquet(f"{latest}/{name}").columns]
    assert sum(spark.read.parquet(f"{latest}/{name}").count() >= raw.offers.count() for name in stored) <= 1


def test_rows_taken_before_are_read_again_only_for_days_they_hold(spark, tmp_dir):
    table = lambda *rows: spark.createDataFrame(rows, "a int, t timestamp_ntz")
    first, second, third = (dt.datetime(2025, 1, d, 12) for d in (1, 2, 3))
    table((1, first), (1, first), (2, None)).write.parquet(f"{tmp_dir}/taken")
    taken = spark.read.parquet(f"{tmp_dir}/taken")

    def compared(*rows):
        new, known = refresh.on_changed_days(table(*rows), taken, "t")
        values = [sorted(r["a"] for r in part.collect()) for part in (new, known)]
        final = known._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
        return *values, "EmptyRelation" in final or "LocalTableScan <empty>" in final

    assert compared((1, first), (1, first), (2, None), (3, second), (3, third)) == ([3, 3], [], True)
    assert compared((1, first), (2, None), (2, None)) == ([1, 2, 2], [1, 1, 2], False)


def test_marts_are_built_from_the_stored_dimensions_and_facts(spark, sf0001, tmp_dir):
    store, read = TableStore(spark, tmp_dir), {}

    def keep(name, table):
        read[name] = {os.path.basename(os.path.dirname(file)) for file in table.inputFiles()}
        return store.write("run", name, table)

    staged = {name: store.write("run", name, table) for name, table in staged_models(RawTables.load(spark, sf0001)).items()}
    reporting_models(staged, "2025-06-30", keep=keep)
    assert read["mart_claim_ratio_by_product"] == {"dim_products", "fact_claims", "fct_policy_premium"}
    assert read["mart_avg_by_age_group"] == {"dim_customers", "fact_claims", "fct_policy_premium"}
