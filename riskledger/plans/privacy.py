"""The stored customers table, from which the details of former customers are removed in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import valuation_date
from riskledger.functions.expressions import as_date
from riskledger.sources.schemas import CUSTOMERS

# The table lies in this many parts, and a run rewrites only those with someone to anonymise.
PARTS = 64

STORED = T.StructType([*CUSTOMERS.fields, T.StructField("anonymised", T.BooleanType()), T.StructField("part", T.IntegerType())])
LOG = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("as_of", T.DateType()), T.StructField("anonymised_at", T.TimestampType())])


def _customers_path(root: str) -> str:
    return f"{root.rstrip('/')}/customers"


def stored_customers(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(_customers_path(root))


def anonymisation_log(spark: SparkSession, root: str) -> DataFrame:
    """Who was anonymised when, and for which day. It holds no personal details."""
    path = f"{root.rstrip('/')}/anonymised"
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(path)
    return spark.read.schema(LOG).parquet(path)


def store_customers(customers: DataFrame, root: str) -> None:
    """Begins a stored customers table under ``root``; fails where there is one."""
    part = F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("int")
    rows = customers.select(*CUSTOMERS.fieldNames(), F.lit(False).alias("anonymised"), part.alias("part"))
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(_customers_path(root))


def last_contacts(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """customer_id and last_contact: registration, end of cover or claim, whichever came last.

    It is NULL while any cover has no end. ``policies`` are staged, ``claims`` are raw.
    """
    losses = claims.groupBy(F.col("policy_id").alias("idd_pol_policy")).agg(F.max("claim_date").alias("loss"))
    covers = policies.join(losses, "idd_pol_policy", "left").groupBy(F.col("idd_cus_customer").alias("customer_id")).agg(
        F.max(F.greatest("d_cov_end", "loss")).alias("last"), F.bool_or(F.col("d_cov_end").isNull()).alias("running"))
    last = F.when(~F.coalesce("running", F.lit(False)), F.greatest(F.to_date("created_at"), "last"))
    return customers.join(covers, "customer_id", "left").select("customer_id", last.alias("last_contact"))


def anonymise_former_customers(
    spark: SparkSession, root: str, policies: DataFrame, claims: DataFrame, as_of: dt.date | str | None = None, keep_years: int = 2
) -> DataFrame:
    """Removes names and days of birth of everyone without contact for ``keep_years`` years.

    Works on the table that ``store_customers`` began under ``root``, and gives it as it is then.
    The year of birth stays, so ages and every report by age, city or product stay the same. New
    files replace the old ones in the parts concerned, and no copy of these is written anywhere.
    The log is written first: a run that was cut off is made good by the next, and a run without
    news writes nothing. Spark swaps whole part folders at the end; should it be killed right then, take
    the part concerned from the customer extract again. Who returns after being anonymised stays so, as the details are gone.
    """
    as_of = valuation_date(spark, as_of)
    table = stored_customers(spark, root)
    limit = F.add_months(as_date(as_of), -12 * keep_years)
    open_rows = table.where("NOT anonymised")
    due = last_contacts(open_rows, policies, claims).where(F.col("last_contact") < limit).select("customer_id")
    log = anonymisation_log(spark, root)
    news = due.join(log.select("customer_id"), "customer_id", "left_anti")
    news.select("customer_id", as_date(as_of).alias("as_of"), F.current_timestamp().alias("anonymised_at")).write.mode("append").parquet(
        f"{root.rstrip('/')}/anonymised")

    logged = anonymisation_log(spark, root).select(F.col("customer_id").alias("gone")).distinct()
    # At most PARTS numbers reach the driver.
    parts = [r["part"] for r in open_rows.join(logged, F.col("customer_id") == F.col("gone"), "left_semi").select("part").distinct().collect()]
    if parts:
        former = F.col("gone").isNotNull()
        kept = lambda c, otherwise: F.when(former, otherwise).otherwise(F.col(c)).alias(c)
        changed = {"first_name": F.lit(None), "last_name": F.lit(None), "birth_date": F.trunc("birth_date", "year"), "anonymised": F.lit(True)}
        rows = table.where(F.col("part").isin(parts)).join(logged, F.col("customer_id") == F.col("gone"), "left").select(
            *[kept(c, changed[c]) if c in changed else c for c in STORED.fieldNames()])
        writer = rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part").parquet(_customers_path(root))
    return stored_customers(spark, root).drop("part")
