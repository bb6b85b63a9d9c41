"""How far claim ratios can be trusted: ranges by resampling, and ratios of small segments."""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import ratio, zero_if_null

DRAWS = 4000

# Policies weighed at once; with DRAWS columns this takes about 30 MB.
BLOCK = 1000

# How often a policy is drawn follows a Poisson distribution with mean one.
_CHANCES = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_LIMITS = (_CHANCES * 2**32).astype(np.uint32)


def policy_results(premiums: DataFrame, claims: DataFrame) -> DataFrame:
    """Each row of ``premiums`` with ``claimed``, the sum of its policy's claims; 0 without any."""
    sums = claims.groupBy("idd_pol_policy").agg(F.sum("amt_claim").alias("claimed"))
    return premiums.join(sums, "idd_pol_policy", "left").withColumn("claimed", zero_if_null("claimed"))


def weights(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each draw takes each policy: a function of the policy's key and the draw's number."""
    mix = (keys.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    mix = (mix ^ mix >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mix = (mix ^ mix >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_LIMITS, (mix >> np.uint64(32)).astype(np.uint32).ravel(), side="right").reshape(mix.shape)


def claim_ratio_confidence(policies: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Each product's claim ratio with the range that chance alone explains in 95 of 100 cases.

    ``policies`` has idd_pol_policy, product_code, amt_earned_premium and claimed. Policies are
    drawn anew ``draws`` times, all in one pass: the number of times a draw takes a policy
    comes from a hash, and sums are exact cents, so results don't depend on how rows are
    split. Draws without premium don't count.
    """
    cents = lambda c: F.round(F.coalesce(F.col(c), F.lit(0)) * 100).cast("long")
    rows = policies.select("product_code", F.xxhash64("idd_pol_policy").alias("key"), cents("amt_earned_premium"), cents("claimed"))

    def draw(batches):
        for batch in batches:
            codes = np.array(batch.column(0).to_pylist(), object)
            key, premium, claimed = (c.to_numpy() for c in batch.columns[1:])
            for code in dict.fromkeys(codes):
                of = np.flatnonzero(codes == code)
                total = np.zeros((2, draws), np.int64)
                for at in range(0, len(of), BLOCK):
                    part = of[at : at + BLOCK]
                    # Sums of cents below 2**53 are exact in doubles.
                    total += (np.array([premium[part], claimed[part]], float) @ weights(key[part], draws).astype(float)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(code, pa.string()), draws), pa.array(np.arange(draws)), pa.array(total[0]), pa.array(total[1])],
                    names=["product_code", "draw", "premium", "claimed"])

    drawn = rows.mapInArrow(draw, "product_code string, draw long, premium long, claimed long")
    ratios = drawn.groupBy("product_code", "draw").agg(ratio(F.sum("claimed"), F.sum("premium")).alias("ratio"))
    ranges = ratios.groupBy(F.col("product_code").alias("of")).agg(F.percentile("ratio", F.array(F.lit(0.025), F.lit(0.975))).alias("range"))
    totals = policies.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_policies"),
        ratio(F.sum("claimed"), F.sum(F.col("amt_earned_premium").cast("decimal(18,2)"))).alias("claim_ratio"))
    known = lambda i: F.when(F.col("claim_ratio").isNotNull(), F.col("range")[i])
    return totals.join(ranges, F.col("product_code").eqNullSafe(F.col("of")), "left").select(
        "product_code", "n_policies", "claim_ratio", known(0).alias("ratio_low"), known(1).alias("ratio_high"))


def credible_claim_ratio(policies: DataFrame) -> DataFrame:
    """Claim ratios per product and city, drawn towards the product's as far as chance rules them.

    ``policies`` has product_code, city, amt_earned_premium and claimed; those without earned
    premium don't count. The credibility of a city (Buehlmann-Straub) weighs how much ratios
    differ between cities against how much they differ between policies of one city.
    """
    w, c = F.col("amt_earned_premium").cast("double"), F.col("claimed").cast("double")
    segments = policies.where("amt_earned_premium > 0").groupBy("product_code", "city").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amt_earned_premium").cast("decimal(18,2)")).alias("premium"),
        F.sum("claimed").alias("claims"), F.sum(c * c / w).alias("squares"),
    ).withColumn("weight", F.col("premium").cast("double")).withColumn("ratio", F.col("claims").cast("double") / F.col("weight"))
    within = F.when(F.col("n") > 1, F.greatest(F.col("squares") - F.col("weight") * F.col("ratio") ** 2, F.lit(0.0))).otherwise(0.0)
    products = segments.groupBy(F.col("product_code").alias("of")).agg(
        F.count(F.lit(1)).alias("cities"), (F.sum("claims").cast("double") / F.sum("premium").cast("double")).alias("mean"),
        F.sum("weight").alias("total"), F.sum(F.col("weight") ** 2).alias("total_squares"), F.sum(F.col("weight") * F.col("ratio") ** 2).alias("spread"),
        F.try_divide(F.sum(within), F.sum(F.col("n") - 1)).alias("noise"),
    )
    between = (F.col("spread") - F.col("total") * F.col("mean") ** 2 - (F.col("cities") - 1) * F.col("noise")) / (
        F.col("total") - F.col("total_squares") / F.col("total"))
    products = products.withColumn("between", F.when((F.col("cities") > 1) & F.col("noise").isNotNull(), F.greatest(between, F.lit(0.0))).otherwise(0.0))
    trust = F.when(F.col("between") > 0, F.col("between") * F.col("weight") / (F.col("between") * F.col("weight") + F.col("noise"))).otherwise(0.0)
    return segments.join(products, F.col("product_code").eqNullSafe(F.col("of"))).withColumn("credibility", trust).select(
        "product_code", "city", F.col("n").alias("n_policies"), F.col("premium").cast("decimal(38,2)").alias("earned_premium"),
        F.col("ratio").alias("claim_ratio"), "credibility",
        (F.col("credibility") * F.col("ratio") + (1 - F.col("credibility")) * F.col("mean")).alias("credible_ratio"))
