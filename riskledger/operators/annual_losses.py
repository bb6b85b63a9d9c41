"""How bad a year of claims can get: many possible years drawn from the claims of one year."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import zero_if_null

# With this many years the 99.5 percent quantile drawn lies within 0.1 percent of the true one
# in all but one of 100,000 cases.
YEARS = 100_000

# Years drawn at once; with MAX_AMOUNTS amounts this takes about 30 MB.
BLOCK = 1000

# Products with more different amounts than this have amounts joined that agree in their first
# LEADING_BITS bits. Each then counts as their mean, which changes a year's spread by less than 0.001 percent.
MAX_AMOUNTS = 2000
LEADING_BITS = 8


def amounts(claims: DataFrame, most: int = MAX_AMOUNTS) -> DataFrame:
    """product_code, cents and n: how many claims of a product have which amount."""
    cents = (F.col("claim_amount") * 100).cast("long").alias("cents")
    exact = claims.groupBy("product_code", cents).agg(F.count(F.lit(1)).alias("n"))
    kinds = exact.groupBy(F.col("product_code").alias("of")).agg(F.count(F.lit(1)).alias("kinds"))
    size = F.abs("cents")
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)))) - (LEADING_BITS - 1), F.lit(0)))
    joined = F.when(F.col("kinds") > most, F.signum("cents") * F.floor(size / step) * step).otherwise(F.col("cents"))
    total = F.sum(F.col("cents").cast("decimal(19,0)") * F.col("n"))
    return exact.join(kinds, F.col("product_code").eqNullSafe(F.col("of"))).groupBy("product_code", joined.alias("level")).agg(
        (total.cast("double") / F.sum("n")).alias("cents"), F.sum("n").alias("n")).drop("level")


def possible_years(counted: DataFrame, years: int = YEARS) -> DataFrame:
    """product_code, year and cents: the claims total of every product in every drawn year.

    In a drawn year each amount comes up a Poisson-distributed number of times, with its count
    as the mean. That is the same as a Poisson-distributed number of claims with amounts drawn
    from all. The draws follow from product and year, so results don't depend on how rows are split.
    """
    lists = counted.groupBy("product_code").agg(F.array_sort(F.collect_list(F.struct("cents", "n"))).alias("amounts"))
    blocks = lists.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit((years - 1) // BLOCK)))).repartition("product_code", "block")
    rows = blocks.select("product_code", "block", F.xxhash64("product_code", "block"), "amounts.cents", "amounts.n")

    def draw(batches):
        for batch in batches:
            for code, block, seed, cents, n in zip(*(column.to_pylist() for column in batch.columns)):
                first, size = block * BLOCK, min(BLOCK, years - block * BLOCK)
                times = np.random.default_rng(seed % 2**64).poisson(n, (size, len(n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(code, pa.string()), size), pa.array(np.arange(first, first + size)), pa.array(np.rint(times @ np.array(cents)))],
                    names=["product_code", "year", "cents"])

    return rows.mapInArrow(draw, "product_code string, year long, cents double")


def annual_loss_distribution(claims: DataFrame, years: int = YEARS) -> DataFrame:
    """Expected claims of a year per product and in total, and what one year in 10 and in 200 exceeds.

    ``claims`` has product_code and claim_amount, one row per claim of the year looked at. Claims
    without a product are a group of their own. Without any claims the total is the only row, and 0.
    """
    known = claims.where("claim_amount IS NOT NULL")
    count, loss = F.count(F.lit(1)).alias("n_claims"), zero_if_null(F.sum("claim_amount")).alias("expected_loss")
    sums = known.groupBy(F.lit("product").alias("scope"), "product_code").agg(count, loss).unionByName(
        known.agg(count, loss).select(F.lit("total").alias("scope"), F.lit(None).cast("string").alias("product_code"), "n_claims", "expected_loss"))
    drawn = possible_years(amounts(known), years)
    # A year has one row per product, so the total over all products is added up beside them.
    per_year = drawn.groupBy("year").agg(
        F.collect_list(F.struct(F.lit("product").alias("of_scope"), F.col("product_code").alias("of"), "cents")).alias("products"),
        F.struct(F.lit("total").alias("of_scope"), F.lit(None).cast("string").alias("of"), F.sum("cents").alias("cents")).alias("total"))
    losses = per_year.select(F.inline(F.concat("products", F.array("total"))))
    quantile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY cents)") / 100
    limits = losses.groupBy("of_scope", "of").agg(quantile(0.9).alias("in_10"), quantile(0.995).alias("in_200"))
    return sums.join(limits, (F.col("scope") == F.col("of_scope")) & F.col("product_code").eqNullSafe(F.col("of")), "left").select(
        "scope", "product_code", "n_claims", "expected_loss",
        F.coalesce("in_10", F.lit(0.0)).alias("loss_1_in_10"), F.coalesce("in_200", F.lit(0.0)).alias("loss_1_in_200"))
