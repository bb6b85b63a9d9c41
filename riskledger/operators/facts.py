"""Fact tables: claims and policy premium."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import (
    coverage_days,
    earned_premium,
    elapsed_days,
    product_key,
)


def policy_lookup(stg_policies: DataFrame) -> DataFrame:
    """Per current policy: its customer and product key, the columns claims take from it."""
    return stg_policies.select(
        "idd_pol_policy",
        "idd_cus_customer",
        product_key("product_code", "product_variant").alias("idd_prd_product"),
    )


def fact_claims(stg_claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Each staged claim with the customer and product key of its current policy.

    A left equi-join on the exact policy id: orphan claims and claims with a NULL id
    keep NULL keys. Both sides grow with the data, so no broadcast is forced; adaptive
    execution broadcasts the policy side only when its measured size is small, and
    splits a hot policy id (one policy with very many claims) as a skewed partition.
    """
    return stg_claims.join(policy_lookup(stg_policies), "idd_pol_policy", "left").select(
        "claim_id",
        "idd_pol_policy",
        "idd_cus_customer",
        "idd_prd_product",
        "d_claim_date",
        "amt_claim",
    )


def fct_policy_premium(stg_policies: DataFrame, as_of, *more: Column) -> DataFrame:
    """One row per current policy: written premium, term days and premium earned at ``as_of``.

    ``more`` columns of the policy follow. Status and currency are ignored. Pure projection: no shuffle beyond staging.
    """
    total = coverage_days("d_cov_start", "d_cov_end")
    elapsed = elapsed_days("d_cov_start", "d_cov_end", as_of)
    return stg_policies.select(
        "idd_pol_policy",
        "idd_cus_customer",
        product_key("product_code", "product_variant").alias("idd_prd_product"),
        "d_cov_start",
        "d_cov_end",
        "amt_written_premium",
        total.alias("cov_days_total"),
        elapsed.alias("cov_days_elapsed"),
        earned_premium(F.col("amt_written_premium"), elapsed, total).alias("amt_earned_premium"),
        *more,
    )
