"""The claim fact stored by month of loss, kept up to date month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import shared_root
from riskledger.functions.expressions import month_start, zero_if_null
from riskledger.operators import facts, staging

STORED = T.StructType([
    T.StructField("claim_id", T.StringType()),
    T.StructField("idd_pol_policy", T.StringType()),
    T.StructField("idd_cus_customer", T.LongType()),
    T.StructField("idd_prd_product", T.StringType()),
    T.StructField("d_claim_date", T.DateType()),
    T.StructField("amt_claim", T.DecimalType(18, 2)),
    T.StructField("claim_month", T.DateType()),
])


def stored_claims(spark: SparkSession, path: str) -> DataFrame:
    """The stored claim fact; a filter on claim_month reads only the files of those months."""
    spark.createDataFrame([], STORED).write.mode("ignore").partitionBy("claim_month").parquet(path)
    return spark.read.schema(STORED).parquet(path)


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and amounts per month in two versions of the claim fact, and whether any row differs.

    Equal rows are counted before they are shuffled. NULL equals NULL, and repeats count.
    """
    side = lambda rows, old, new: rows.withColumn("old", F.lit(old)).withColumn("new", F.lit(new))
    rows = side(before, 1, 0).unionByName(side(after, 0, 1)).groupBy(*STORED.fieldNames()).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    amount = lambda n: zero_if_null(F.sum(F.col("amt_claim") * F.col(n)).cast("decimal(38,2)"))
    return rows.groupBy("claim_month").agg(
        F.sum("old").alias("n_before"), amount("old").alias("amount_before"),
        F.sum("new").alias("n_after"), amount("new").alias("amount_after"), F.bool_or(F.col("old") != F.col("new")).alias("rewritten"))


def restate_claim_months(spark: SparkSession, claims: DataFrame, policies: DataFrame, path: str) -> DataFrame:
    """Brings the claim fact stored under ``path`` up to date with all raw rows.

    Only months with a changed row are written again; the files of the others stay. Gives, per
    month of loss, rows and amounts before and after, and whether it was rewritten. A run that
    was cut off is made good by the next one, and a run without news writes nothing. Claims
    are never withdrawn, so a month that has lost all its rows is taken for an incomplete extract.
    """
    fact = facts.fact_claims(staging.stg_claims(claims), staging.stg_policies(policies))
    after = fact.withColumn("claim_month", month_start("d_claim_date"))
    shared_root(spark)
    # Stored before anything is written, as it reads the files that are about to change.
    months = compare_months(stored_claims(spark, path), after).checkpoint()
    gone = months.where("n_after = 0").first()
    if gone is not None:
        raise ValueError(f"no claims are left of month {gone['claim_month']}; is the extract complete?")
    changed = months.where("rewritten").select(F.col("claim_month").alias("changed"))
    if not changed.isEmpty():
        rows = after.join(changed, F.col("claim_month").eqNullSafe(F.col("changed")), "left_semi")
        writer = rows.hint("rebalance", "claim_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("claim_month").parquet(path)
    return months
