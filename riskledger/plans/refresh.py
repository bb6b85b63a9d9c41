"""Keeping the published warehouse up to date with what has arrived since the last run.

Next to the ten models a refresh stores what the following one starts from: the current
raw row of each policy, which ranks versions that arrive later, and the raw rows of each
extract that it has taken in. New rows are told by comparing with those of all refreshes, not by
their times, so late files and loads that were incomplete at the last refresh are taken in too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import new_work_dir, today_utc
from riskledger.operators import facts, staging
from riskledger.plans.warehouse import MODEL_NAMES, reporting_models, staged_models
from riskledger.sources.catalog import TableStore
from riskledger.sources.raw import RawTables

# When the rows of each extract arrived.
ARRIVAL = {"customers": "created_at", "policies": "loaded_at", "claims": "loaded_at", "offers": "received_at"}

# Staged tables that only ever gain rows.
GROWING = ["stg_customers", "stg_claims", "stg_offers"]


def changed_rows(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows of ``new`` have no equal in ``old``, and the reverse; repeats count."""
    both = new.withColumn("__n", F.lit(1)).unionByName(old.withColumn("__n", F.lit(-1)))
    left = both.groupBy(*new.columns).agg(F.sum("__n").alias("__n")).agg(
        F.sum(F.greatest("__n", F.lit(0))), F.sum(F.greatest(-F.col("__n"), F.lit(0)))
    ).first()
    return left[0] or 0, left[1] or 0


def on_changed_days(rows: DataFrame, taken: DataFrame, arrival: str) -> tuple[DataFrame, DataFrame]:
    """Both tables without the days of arrival on which they hold the same rows.

    Days are compared by the number of their rows and the sum of the rows' hashes, so only the
    rows of days with news have to be shuffled to tell them apart. Where all news is of days not
    taken in before, ``taken`` isn't read again.
    """
    day = F.to_date(arrival)
    digests = lambda table, *names: table.groupBy(day.alias(names[0])).agg(
        F.count(F.lit(1)).alias(names[1]), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias(names[2]))
    same_day, *same_rows = [F.col(f"__{c}").eqNullSafe(F.col(f"__old_{c}")) for c in ("day", "n", "sum")]
    both = digests(rows, "__day", "__n", "__sum").join(digests(taken, "__old_day", "__old_n", "__old_sum"), same_day, "left")
    changed = both.where(~(same_rows[0] & same_rows[1]))
    # One row per day, however many rows arrive.
    on = lambda table, days: table.join(F.broadcast(days.select("__day")), day.eqNullSafe(F.col("__day")), "left_semi")
    return on(rows, changed), on(taken, changed.where(F.col("__old_n").isNotNull()))


def new_rows(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """The rows that are not among those taken; of repeated rows, as many as there are more of."""
    both = rows.withColumn("__n", F.lit(1)).unionByName(taken.withColumn("__n", F.lit(-1)))
    left = both.groupBy(*rows.columns).agg(F.sum("__n").alias("__n")).where("__n > 0")
    return left.withColumn("__n", F.explode(F.sequence(F.lit(1).cast("long"), "__n"))).drop("__n")


def rekeyed_claims(fact_claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The claim fact with the keys of the given policies; claims of other policies stay as they are."""
    keys = facts.policy_lookup(policies).select("idd_pol_policy", F.struct("idd_cus_customer", "idd_prd_product").alias("keys"))
    moved = fact_claims.join(keys, "idd_pol_policy", "left")
    take = lambda c: F.when(F.col("keys").isNotNull(), F.col(f"keys.{c}")).otherwise(F.col(c)).alias(c)
    return moved.select(*[take(c) if c in {"idd_cus_customer", "idd_prd_product"} else c for c in fact_claims.columns])


def refresh_warehouse_at(spark: SparkSession, raw: RawTables, root: str, as_of) -> DataFrame:
    """Take in the raw rows that arrived since the last refresh and move the valuation date.

    The first refresh of a folder takes in all rows, later ones all rows not taken in before,
    whatever their times. All ten tables are published together, and only
    if one of them changed. Returns table_name, row_count, rows_added and rows_removed.
    """
    store = TableStore(spark, root)
    before, run_id = store.current_run(), store.new_run_id()
    old = (lambda name: store.read(name, before)) if before else None

    arrived = {}
    for name in ARRIVAL:
        rows = getattr(raw, name)
        if old:
            rows = new_rows(*on_changed_days(rows, store.read_all(f"arrived_{name}"), ARRIVAL[name]))
        # Stored before use: an extract may still grow while the refresh runs.
        arrived[name] = store.write(run_id, f"arrived_{name}", rows)

    rows = arrived["policies"].unionByName(old("policy_rows")) if old else arrived["policies"]
    current = store.write(run_id, "policy_rows", staging.current_policy_rows(rows))
    fresh = staged_models(RawTables(**arrived))
    staged = {"stg_policies": store.write(run_id, "stg_policies", staging.rename_policy_columns(current))}
    for name in GROWING:
        staged[name] = store.write(run_id, name, fresh[name].unionByName(old(name)) if old else fresh[name])

    claims = facts.fact_claims(fresh["stg_claims"], staged["stg_policies"])
    if old:
        touched = arrived["policies"].select(F.col("policy_id").alias("idd_pol_policy")).distinct()
        policies = staged["stg_policies"].join(touched, "idd_pol_policy", "left_semi")
        claims = claims.unionByName(rekeyed_claims(old("fact_claims"), policies))
    claims = store.write(run_id, "fact_claims", claims)
    reporting_models(staged, as_of, claims, lambda name, table: store.write(run_id, name, table))

    report = []
    for name in MODEL_NAMES:
        table = store.read(name, run_id)
        count = table.count()
        if not old:
            added, removed = count, 0
        elif name in GROWING:
            added, removed = fresh[name].count(), 0
        else:
            added, removed = changed_rows(old(name), table)
        report.append((name, count, added, removed))
    if not old or any(added or removed for *_, added, removed in report):
        store.publish(run_id)
        store.register_views(MODEL_NAMES, run_id)
    return spark.createDataFrame(report, "table_name string, row_count long, rows_added long, rows_removed long")


def refresh_warehouse(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataFrame:
    """Refresh the warehouse under ``root`` (a new one by default) to today's date unless another is given."""
    root = root or new_work_dir(spark, "warehouse")
    return refresh_warehouse_at(spark, RawTables.load(spark, base), root, as_of or today_utc())


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = ["refresh_warehouse"]
