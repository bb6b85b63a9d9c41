"""Jobs that write: warehouse build and publication, data tests, audits and exports.

Every job writes under a folder it is given (by default a fresh folder under the
session's shared checkpoint root) and returns a small DataFrame describing what it
wrote. Nothing is collected except per-table row counts and rule outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import new_work_dir, valuation_date
from riskledger.operators import offers as offer_ops
from riskledger.operators import people, quality, staging
from riskledger.plans import checks
from riskledger.plans.warehouse import MODEL_NAMES, STAGED_NAMES, reporting_models, staged_models
from riskledger.sources import claim_feed, csv_export
from riskledger.sources.catalog import TableStore
from riskledger.sources.raw import RawTables, read_raw

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# ---------------------------------------------------------------- loading extracts


EXTRACTS = ["customers", "policies", "claims", "offers"]


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """Rows, filled and distinct values of each column of a table.

    Each column is read and counted by itself, so a task holds the values of one column
    only, in their own type. Equal values are counted before they are shuffled, so a value
    that fills most of a column costs no more than others.
    """
    counts = [
        table.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(c).alias("column_name"), F.col("value").isNotNull().alias("filled"), "n")
        for c in table.columns
    ]
    sizes = reduce(DataFrame.unionByName, counts).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("filled"), F.col("n"))).alias("n_filled"),
        F.count_if("filled").alias("n_distinct"),
    )
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return columns.join(sizes, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", zero("n_rows"), zero("n_filled"), zero("n_distinct"))


def load_extracts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the headed CSV extracts of a folder into typed tables that can be queried by name.

    Fields go by their header name, empty ones become NULL, and a value that doesn't fit its
    column's type fails the run, which leaves the tables of the last load in place. Returns
    the profile of every loaded column.
    """
    store = TableStore(spark, root or new_work_dir(spark, "extracts"))
    run_id = store.new_run_id()
    loaded = {name: store.write(run_id, name, read_raw(spark, folder, name, "csv")) for name in EXTRACTS}
    store.publish(run_id)
    store.register_views(EXTRACTS, run_id)
    return reduce(DataFrame.unionByName, [column_profile(name, table) for name, table in loaded.items()])


# ---------------------------------------------------------------- warehouse build


def build_into(store: TableStore, run_id: str, raw: RawTables, as_of) -> dict[str, DataFrame]:
    """Write the four staged tables, then the six reporting tables built from them.

    The reporting models read the staged tables back from storage, so they depend on
    the written silver layer only (never on raw rows) and lineage stays short.
    """
    written: dict[str, DataFrame] = {}
    for name, df in staged_models(raw).items():
        written[name] = store.write(run_id, name, df)
    for name, df in reporting_models({n: written[n] for n in STAGED_NAMES}, as_of).items():
        written[name] = store.write(run_id, name, df)
    return written


def build_warehouse_at(spark: SparkSession, raw: RawTables, root: str, as_of) -> DataFrame:
    """Build, write and publish the ten models; returns (table_name, row_count) per table.

    A failure at any point leaves the previously published tables in place; a rerun
    publishes a complete new set that replaces the old one whole. In this session the
    published tables can then be queried by name.
    """
    store = TableStore(spark, root)
    run_id = store.new_run_id()
    written = build_into(store, run_id, raw, as_of)
    counts = [(name, written[name].count()) for name in MODEL_NAMES]
    store.publish(run_id)
    store.register_views(MODEL_NAMES, run_id)
    return _counts(spark, counts)


def build_warehouse(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "warehouse")
    return build_warehouse_at(spark, RawTables.load(spark, base), root, valuation_date(spark, as_of))


# ---------------------------------------------------------------- data tests and gated publication


@dataclass(frozen=True)
class DataTestOutcome:
    results: DataFrame
    rules_failed: int

    @property
    def passed(self) -> bool:
        return self.rules_failed == 0


def evaluate_rules(spark: SparkSession, store: TableStore, run_id: str) -> DataTestOutcome:
    """Run the seventeen rules on a run's tables and save the results next to them."""
    models = {name: store.read(name, run_id) for name in MODEL_NAMES}
    results = store.write(run_id, "data_test_results", checks.run_rules(models))
    failed = results.where(~F.col("passed")).count()
    return DataTestOutcome(results=results, rules_failed=failed)


def run_data_tests(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataFrame:
    """Build the models, run the declared tests on them and return one row per rule.

    The rows are returned and saved whatever the outcome; ``python -m riskledger
    run-data-tests`` turns failing rules into a non-zero exit status.
    """
    return run_data_tests_at(spark, base, as_of, root).results


def run_data_tests_at(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataTestOutcome:
    store = TableStore(spark, root or new_work_dir(spark, "data-tests"))
    run_id = store.new_run_id()
    build_into(store, run_id, RawTables.load(spark, base), valuation_date(spark, as_of))
    return evaluate_rules(spark, store, run_id)


GATE_SCHEMA = T.StructType(
    [
        T.StructField("rules_run", T.IntegerType()),
        T.StructField("rules_failed", T.IntegerType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def gated_publish_at(spark: SparkSession, raw: RawTables, root: str, as_of) -> DataFrame:
    """Build into a staging run, test it, and publish it only when every rule passes."""
    store = TableStore(spark, root)
    run_id = store.new_run_id()
    build_into(store, run_id, raw, as_of)
    outcome = evaluate_rules(spark, store, run_id)
    if outcome.passed:
        store.publish(run_id)
        store.register_views(MODEL_NAMES, run_id)
    return spark.createDataFrame(
        [(len(checks.RULES), outcome.rules_failed, outcome.passed)], GATE_SCHEMA
    )


def gated_publish(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "gated")
    return gated_publish_at(spark, RawTables.load(spark, base), root, valuation_date(spark, as_of))


# ---------------------------------------------------------------- merging customers


def merge_duplicate_customers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge repeated registrations and point all policies and offers at the surviving customer.

    Publishes the tables ``surviving_ids``, ``customers``, ``policies`` and ``offers`` together and
    returns one row per person with its numbers of records, current policies and offers.
    """
    store = TableStore(spark, root or new_work_dir(spark, "people"))
    run_id = store.new_run_id()
    customers, policies, offers = (read_raw(spark, base, name) for name in ("customers", "policies", "offers"))
    survivors = store.write(run_id, "surviving_ids", people.surviving_ids(customers))
    merged = store.write(run_id, "customers", people.merged_customers(customers, survivors))
    for name, rows in {"policies": policies, "offers": offers}.items():
        store.write(run_id, name, people.with_surviving_customer(rows, survivors))
    store.publish(run_id)
    held = staging.stg_policies(policies).select(F.col("idd_cus_customer").alias("customer_id"))
    quoted = offers.select("offer_id", "customer_id").distinct()
    counts = {"n_policies": held, "n_offers": quoted}
    for name, ids in counts.items():
        merged = merged.join(people.rows_per_person(ids, survivors, name), "customer_id", "left")
    return merged.fillna(0, list(counts)).select(*customers.columns, "n_records", *counts)


# ---------------------------------------------------------------- raw-data audit


def audit_raw_data(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save the five audit counts and both example sets as tables; never fail on findings."""
    store = TableStore(spark, root or new_work_dir(spark, "audit"))
    run_id = store.new_run_id()
    found = quality.audit_findings(
        read_raw(spark, base, "customers"), read_raw(spark, base, "policies"), read_raw(spark, base, "claims")
    )
    summary = store.write(run_id, "audit_summary", quality.audit_summary(found))
    store.write(run_id, "audit_examples", quality.audit_examples(found))
    store.publish(run_id)
    return summary


# ---------------------------------------------------------------- exports


EXPORTED_MODELS = ["dim_customers", "dim_products", "fact_claims", "fct_policy_premium", "mart_claim_ratio_by_product"]


def export_gold(spark: SparkSession, models: dict[str, DataFrame], target: str) -> DataFrame:
    """One headed CSV output per exported model under ``target``, each replaced on rerun."""
    counts = []
    for name in EXPORTED_MODELS:
        path = f"{target.rstrip('/')}/{name}"
        csv_export.write_csv(models[name], path)
        counts.append((name, spark.read.options(**csv_export.CSV_OPTIONS).csv(path).count()))
    return _counts(spark, counts)


def export_gold_csv(spark: SparkSession, base: str, as_of=None, target: str | None = None) -> DataFrame:
    from riskledger.plans.warehouse import build_models

    target = target or new_work_dir(spark, "export")
    models = build_models(RawTables.load(spark, base), valuation_date(spark, as_of)).as_dict()
    return export_gold(spark, models, target)


def flag_and_export_offers(offers: DataFrame, target: str) -> DataFrame:
    """Flag offers and write them as one headed CSV export sorted by customer, hash, time.

    The scan that tells the flags is range-partitioned in that order, so the parts concatenate in order.
    """
    flagged = offer_ops.offers_with_uniqueness(offers, in_order=True)
    csv_export.write_csv(flagged, target)
    return flagged


def flag_offer_uniqueness(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    target = target or f"{new_work_dir(spark, 'offers-export')}/offers_with_uniqueness"
    flag_and_export_offers(read_raw(spark, base, "offers"), target)
    return csv_export.read_csv(spark, target, _flagged_schema(spark, base))


def _flagged_schema(spark: SparkSession, base: str) -> T.StructType:
    raw = read_raw(spark, base, "offers").schema
    flags = [T.StructField(f"is_unique_{n}", T.ByteType()) for n, _ in offer_ops.HORIZONS]
    return T.StructType(list(raw.fields) + flags)


# ---------------------------------------------------------------- claim feed


def ingest_claims(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge newly parsed feed lines into the ingested-claims table under ``root``.

    Claim ids already ingested keep their stored row, so re-reading files that were
    already ingested (or resent under another name) adds nothing. Invalid lines go to
    the quarantine table with file, line number and reason.
    """
    store = TableStore(spark, root)
    previous = store.current_run()
    parsed = claim_feed.parse_claim_feed(lines)
    run_id = store.new_run_id()
    if previous is None:
        merged = parsed.claims
        quarantine = parsed.quarantine
    else:
        stored = store.read("claims", previous)
        fresh = parsed.claims.join(stored.select("claim_id"), "claim_id", "left_anti")
        merged = stored.unionByName(fresh)
        quarantine = store.read("quarantine", previous).unionByName(parsed.quarantine).dropDuplicates(
            ["file_name", "line_no"]
        )
    claims = store.write(run_id, "claims", merged)
    store.write(run_id, "quarantine", quarantine)
    store.publish(run_id)
    return claims


def ingest_claim_feed(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "claim-feed")
    return ingest_claims(spark, read_raw(spark, base, "claim_feed_lines"), root)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "build_warehouse",
    "run_data_tests",
    "gated_publish",
    "merge_duplicate_customers",
    "audit_raw_data",
    "export_gold_csv",
    "flag_offer_uniqueness",
    "ingest_claim_feed",
]
