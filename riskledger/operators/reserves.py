"""Reserves for claims not yet reported, projected per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import as_date, utc_date
from riskledger.operators.analytics import MONEY, claims_with_policy_product


def completed_years(since: Column | str, as_of) -> Column:
    """Full years from a date to ``as_of``, counted like a person's age."""
    now = as_date(as_of)
    in_year = lambda day: F.month(day) * 100 + F.dayofmonth(day)
    return F.year(now) - F.year(since) - (in_year(now) < in_year(since)).cast("int")


def ibnr_by_product(claims: DataFrame, stg_policies: DataFrame, as_of) -> DataFrame:
    """Reported, ultimate and unreported claim amounts per product code, by chain ladder.

    Claims are grouped by the full years since the loss (their origin) and by the full years
    that they took to arrive. A development factor compares what all older origins had
    reported one year later; an origin's ultimate is its reported amount times the factors of
    the years still ahead of it. Claims of unknown policies form the NULL product. The claims
    are summed to (product, origin, delay) cells first; all later steps run on those.
    """
    known = claims_with_policy_product(claims, stg_policies).where(
        F.col("claim_amount").isNotNull() & (F.col("claim_date") <= as_date(as_of)) & (utc_date("loaded_at") <= as_date(as_of))
    )
    origin = completed_years("claim_date", as_of)
    cells = (
        known.select(
            "product_code", "claim_amount", origin.alias("origin"),
            F.greatest(origin - completed_years(utc_date("loaded_at"), as_of), F.lit(0)).alias("delay"),
        )
        .groupBy("product_code", "origin", "delay").agg(F.sum("claim_amount").cast(MONEY).alias("amount"))
    )

    # A cell counts in the factor of year k if its origin is older than k: below the line if it
    # had arrived by then, above it if it had arrived a year later.
    years = F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("origin") - 1)
    reported = F.sum(F.when(F.col("delay") <= F.col("year"), F.col("amount")))
    factors = (
        cells.where("origin > 0 AND delay <= origin").select("*", F.explode(years).alias("year"))
        .groupBy("product_code", "year").agg(F.sum("amount").cast("double").alias("later"), reported.cast("double").alias("by_then"))
        .select("product_code", "year", F.when(F.col("by_then") != 0, F.col("later") / F.col("by_then")).otherwise(1.0).alias("factor"))
        .groupBy(F.col("product_code").alias("of")).agg(F.array_sort(F.collect_list(F.struct("year", "factor"))).alias("factors"))
    )
    ahead = F.filter(F.coalesce("factors", F.array().cast("array<struct<year:int,factor:double>>")), lambda f: f["year"] >= F.col("origin"))
    growth = F.aggregate(ahead, F.lit(1.0), lambda product, f: product * f["factor"])
    totals = (
        cells.groupBy("product_code", "origin").agg(F.sum("amount").alias("amount"))
        .join(factors, F.col("product_code").eqNullSafe(F.col("of")), "left")
        .groupBy("product_code").agg(
            F.sum("amount").cast(MONEY).alias("reported_amount"),
            F.round(F.sum(F.col("amount").cast("double") * growth), 2).alias("ultimate_amount"),
        )
    )
    unreported = F.round(F.col("ultimate_amount") - F.col("reported_amount").cast("double"), 2)
    return totals.withColumn("ibnr_amount", unreported)
