"""What the writing jobs leave behind: exports, report tables, ingestion state, exit status."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from riskledger.__main__ import main
from riskledger.plans import jobs
from riskledger.plans.warehouse import build_models
from riskledger.sources import csv_export
from riskledger.sources.catalog import TableStore
from riskledger.sources.raw import RawTables, read_raw


def test_gold_exports_read_back_to_the_models(spark, sf0001, tmp_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.export_gold_csv(spark, sf0001, target=tmp_dir).collect()}
    models = build_models(RawTables.load(spark, sf0001), "2025-06-30").as_dict()
    assert set(counts) == set(jobs.EXPORTED_MODELS)
    for name in jobs.EXPORTED_MODELS:
        back = csv_export.read_csv(spark, os.path.join(tmp_dir, name), models[name].schema)
        assert back.columns == models[name].columns
        assert counts[name] == models[name].count()
        assert_same_rows(back.collect(), models[name].collect(), name)


def test_offer_export_is_sorted_across_parts(spark, sf0001, tmp_dir):
    target = os.path.join(tmp_dir, "offers")
    flagged = jobs.flag_offer_uniqueness(spark, sf0001, target=target)
    parts = sorted(glob.glob(os.path.join(target, "part-*")))
    keys = []
    for part in parts:
        df = spark.read.options(**csv_export.CSV_OPTIONS).schema(flagged.schema).csv(part)
        keys += [(r["customer_id"], r["coverage_hash"], r["offer_datetime"]) for r in df.collect()]

    def order(k):
        return tuple((v is None, v if v is not None else 0 if i != 1 else "") for i, v in enumerate(k))

    assert keys == sorted(keys, key=order)
    assert len(keys) == read_raw(spark, sf0001, "offers").count()


def test_feed_reingestion_adds_nothing(spark, sf0001, tmp_dir):
    first = jobs.ingest_claim_feed(spark, sf0001, root=tmp_dir).collect()
    again = jobs.ingest_claim_feed(spark, sf0001, root=tmp_dir).collect()
    assert sorted(first) == sorted(again)
    assert len({r["claim_id"] for r in again}) == len(again)
    quarantine = TableStore(spark, tmp_dir).read("quarantine")
    assert quarantine.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0


def test_audit_job_writes_summary_and_examples(spark, sf0001, tmp_dir):
    summary = jobs.audit_raw_data(spark, sf0001, root=tmp_dir).collect()
    assert len(summary) == 5
    store = TableStore(spark, tmp_dir)
    examples = store.read("audit_examples")
    assert set(r["example_set"] for r in examples.collect()) <= {"duplicate_policies", "claims_outside_coverage"}
    assert store.read("audit_summary").count() == 5


def test_data_test_command_signals_failures(spark, sf0001):
    outcome = jobs.run_data_tests_at(spark, sf0001)
    assert outcome.results.count() == 17
    status = main(["run-data-tests", sf0001])
    assert status == (0 if outcome.passed else 1)
