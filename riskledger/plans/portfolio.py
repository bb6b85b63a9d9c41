"""Portfolio questions: double and lasting cover, and how far claim ratios can be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import valuation_date
from riskledger.operators import analytics, annual_losses, cover, credibility, facts, shifts, staging
from riskledger.sources.raw import read_raw


def _policies(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_policies(read_raw(spark, base, "policies"))


def _results(spark: SparkSession, base: str, as_of, *more: str) -> DataFrame:
    premiums = facts.fct_policy_premium(_policies(spark, base), valuation_date(spark, as_of), *map(F.col, more))
    return credibility.policy_results(premiums, staging.stg_claims(read_raw(spark, base, "claims")))


def double_insured_days(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return cover.double_insured_days(_policies(spark, base), valuation_date(spark, as_of))


def policy_survival_by_channel(spark: SparkSession, base: str, as_of=None, max_gap_days: int = 31) -> DataFrame:
    return cover.survival(cover.cover_stretches(_policies(spark, base), valuation_date(spark, as_of), max_gap_days))


def claim_ratio_confidence(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return credibility.claim_ratio_confidence(_results(spark, base, as_of, "product_code"))


def credible_claim_ratio(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """City names count as equal whatever their case and surrounding blanks; unknown ones are one city."""
    cities = read_raw(spark, base, "customers").select(
        F.col("customer_id").alias("idd_cus_customer"), F.lower(F.trim("city")).alias("city"))
    return credibility.credible_claim_ratio(_results(spark, base, as_of, "product_code").join(cities, "idd_cus_customer", "left"))


def claim_level_shifts(spark: SparkSession, base: str, as_of=None, penalty: float = 3.0) -> DataFrame:
    """Without ``as_of``, weeks count up to the last Sunday before or on the valuation date."""
    if as_of is None:
        as_of = valuation_date(spark)
        as_of -= dt.timedelta(as_of.isoweekday() % 7)
    claims = analytics.distinct_claims(read_raw(spark, base, "claims"))
    return shifts.claim_level_shifts(shifts.weekly_claims(_policies(spark, base), claims, valuation_date(spark, as_of)), penalty)


def annual_loss_distribution(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Draws possible years from the claims of the 365 days that end on the valuation date."""
    as_of = valuation_date(spark, as_of)
    year = F.col("claim_date").between(F.lit(as_of - dt.timedelta(364)), F.lit(as_of))
    claims = analytics.claims_with_policy_product(read_raw(spark, base, "claims").where(year), _policies(spark, base))
    return annual_losses.annual_loss_distribution(claims)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "double_insured_days", "policy_survival_by_channel", "claim_ratio_confidence", "credible_claim_ratio", "claim_level_shifts",
    "annual_loss_distribution",
]
