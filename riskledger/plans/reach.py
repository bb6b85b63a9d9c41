"""How many different customers asked for quotes, from one stored sketch per day.

A sketch (HyperLogLog) holds a day's customers in at most 16 KB. Sketches merge without counting anyone
twice, so any span of days is answered from them, and offers that come later only add sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.config import new_work_dir
from riskledger.sources.raw import read_raw

SPANS = (1, 7, 30, 365)

# With 2**14 registers the standard error is 0.8 percent, so results stay within 5 percent.
REGISTERS_LOG2 = 14


def add_quotes(offers: DataFrame, path: str) -> None:
    """Adds the customers of these offers to the daily sketches under ``path``.

    Offers without customer or time don't count; offers that were added before change nothing.
    """
    known = offers.where(F.col("customer_id").isNotNull() & F.col("offer_datetime").isNotNull())
    daily = known.groupBy(F.to_date("offer_datetime").alias("day")).agg(
        F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("sketch"))
    daily.write.mode("append").parquet(path)


def customer_reach(spark: SparkSession, path: str, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Distinct customers in the ``n_days`` up to each day with a quote, within 5 percent.

    Only the sketches are read. The window runs over one row per calendar day.
    """
    daily = spark.read.parquet(path).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    ordered = Window.orderBy(F.unix_date("day"))
    merged = lambda n: F.hll_union_agg("sketch").over(ordered.rangeBetween(1 - n, 0))
    sketches = daily.select("day", *[merged(n).alias(f"last_{n}") for n in spans])
    # Merged with itself, a sketch gives the same estimate however many pieces it came in.
    count = lambda n: F.hll_sketch_estimate(F.hll_union(f"last_{n}", f"last_{n}"))
    rows = F.array(*[F.struct(F.lit(n).alias("n_days"), count(n).alias("n_customers")) for n in spans])
    return sketches.select(F.col("day").alias("day_to"), F.inline(rows))


def customer_reach_any_period(spark: SparkSession, base: str) -> DataFrame:
    """Builds the daily sketches from all offers and answers every span from them."""
    path = new_work_dir(spark, "customer-reach")
    add_quotes(read_raw(spark, base, "offers"), path)
    return customer_reach(spark, path)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = ["customer_reach_any_period"]
