"""Reporting marts: product claim ratios and age-band averages.

Every mart aggregates each fact on its own key first (partial + final aggregation) and
joins only the small aggregated results, so no fact row is ever multiplied by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import money_sum, round_half_away, zero_if_null


def claims_by_product(fact_claims: DataFrame) -> DataFrame:
    """Total claim amount and claim row count per product key (NULL key is one group)."""
    return fact_claims.groupBy("idd_prd_product").agg(
        F.sum("amt_claim").cast("decimal(38,2)").alias("amt_total_claims"),
        F.count(F.lit(1)).alias("n_claim_rows"),
    )


def premium_by_product(fct_policy_premium: DataFrame) -> DataFrame:
    """Earned (cents, summed exactly) and written premium and policy count per product key."""
    return fct_policy_premium.groupBy("idd_prd_product").agg(
        money_sum("amt_earned_premium").alias("amt_total_earned_premium"),
        F.sum("amt_written_premium").cast("decimal(38,2)").alias("amt_total_written_premium"),
        F.count(F.lit(1)).alias("n_policies"),
    )


def mart_claim_ratio_by_product(
    dim_products: DataFrame, fact_claims: DataFrame, fct_policy_premium: DataFrame
) -> DataFrame:
    """Per product row: total claims, earned and written premium and the rounded claim ratio.

    Facts with a NULL key appear nowhere. The ratio is NULL when earned premium is zero
    or when no claim amount was summed (the displayed claim total is still zero-filled).
    """
    claims = claims_by_product(fact_claims.where(F.col("idd_prd_product").isNotNull()))
    premium = premium_by_product(fct_policy_premium.where(F.col("idd_prd_product").isNotNull()))
    joined = dim_products.join(claims, "idd_prd_product", "left").join(premium, "idd_prd_product", "left")
    total_claims = zero_if_null("amt_total_claims")
    earned = zero_if_null("amt_total_earned_premium")
    claim_ratio = F.when(
        F.col("amt_total_claims").isNotNull() & (earned != 0),
        round_half_away(F.col("amt_total_claims").cast("double") / earned.cast("double"), 4),
    )
    return joined.select(
        "idd_prd_product",
        "product_code",
        "product_variant",
        total_claims.alias("amt_total_claims"),
        earned.alias("amt_total_earned_premium"),
        zero_if_null("amt_total_written_premium").alias("amt_total_written_premium"),
        claim_ratio.alias("claim_ratio"),
    )


def policy_claim_pairs(fct_policy_premium: DataFrame, fact_claims: DataFrame) -> DataFrame:
    """Every policy paired with each of its claim rows, unmatched rows of both sides kept.

    The premium fact has one row per policy, so the result has one row per claim plus one
    per policy without claims: linear in the inputs. The marts do not materialise it;
    ``mart_avg_by_age_group`` reproduces its weighting from per-policy claim counts.
    """
    p = fct_policy_premium.select(
        F.col("idd_pol_policy").alias("__p_policy"), F.col("idd_cus_customer").alias("policy_customer"),
        "amt_written_premium",
    )
    c = fact_claims.select(
        "claim_id", F.col("idd_pol_policy").alias("__c_policy"), F.col("idd_cus_customer").alias("claim_customer"),
        "amt_claim",
    )
    joined = p.join(c, p["__p_policy"] == c["__c_policy"], "full")
    return joined.select(
        F.coalesce("__p_policy", "__c_policy").alias("idd_pol_policy"),
        "policy_customer", "amt_written_premium", "claim_id", "claim_customer", "amt_claim",
    )


def _band_of(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    bands = dim_customers.select("idd_cus_customer", "age_group")
    return fact.join(bands, "idd_cus_customer", "left")


def _mean(total: str, count: str, scale: int = 2):
    """Mean of money as a double: the exact sum in cents over count x 100, divided once.

    Both operands are exact integers below 2^53, so the one IEEE division rounds the exact
    quotient; casting the sum to a double first and then dividing would round twice.
    """
    cents = (F.col(total) * F.lit(10**scale)).cast("long").cast("double")
    return F.when(F.col(count) > 0, cents / (F.col(count).cast("double") * F.lit(float(10**scale))))


def mart_avg_by_age_group(
    fct_policy_premium: DataFrame,
    fact_claims: DataFrame,
    dim_customers: DataFrame,
    weighting: str = "pairs",
) -> DataFrame:
    """Average written premium and average claim per age band, sorted with NULL last.

    ``weighting="pairs"`` reproduces pairing every policy with each of its claim rows
    (full outer join on the policy id): a policy's premium then weighs as many times as
    it has claim rows, at least once. Instead of materialising those pairs, claims are
    first reduced to one count per policy and the premium is weighted by it.
    ``weighting="policy"`` counts every policy once. Claims whose customer is unknown
    form a NULL band, separate from ``Unknown``.
    """
    policies = _band_of(
        fct_policy_premium.select("idd_pol_policy", "idd_cus_customer", "amt_written_premium"), dim_customers
    )
    claims = _band_of(fact_claims.select("idd_pol_policy", "idd_cus_customer", "amt_claim"), dim_customers)

    if weighting == "pairs":
        claim_rows = (
            fact_claims.where(F.col("idd_pol_policy").isNotNull())
            .groupBy("idd_pol_policy")
            .agg(F.count(F.lit(1)).alias("__rows"))
        )
        policies = policies.join(claim_rows, "idd_pol_policy", "left").withColumn(
            "__w", F.greatest(F.coalesce(F.col("__rows"), F.lit(0)), F.lit(1)).cast("long")
        )
    elif weighting == "policy":
        policies = policies.withColumn("__w", F.lit(1).cast("long"))
    else:
        raise ValueError(f"unknown weighting {weighting!r}")

    premium = policies.groupBy("age_group").agg(
        F.sum(F.col("amt_written_premium") * F.col("__w")).alias("__p_sum"),
        F.sum(F.when(F.col("amt_written_premium").isNotNull(), F.col("__w"))).alias("__p_n"),
    )
    claim = claims.groupBy("age_group").agg(
        F.sum("amt_claim").alias("__c_sum"),
        F.count("amt_claim").alias("__c_n"),
    )
    joined = premium.alias("p").join(
        claim.alias("c"), F.col("p.age_group").eqNullSafe(F.col("c.age_group")), "full"
    )
    return joined.select(
        F.coalesce(F.col("p.age_group"), F.col("c.age_group")).alias("age_group"),
        _mean("__p_sum", "__p_n").alias("avg_premium_per_policy"),
        _mean("__c_sum", "__c_n").alias("avg_claim_per_claim"),
    ).orderBy(F.asc_nulls_last("age_group"))
