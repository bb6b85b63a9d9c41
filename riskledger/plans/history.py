"""Policy history queries: version diffs, SCD2 history and renewal chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import valuation_date
from riskledger.operators import analytics, history, staging
from riskledger.sources.raw import read_raw


def policy_version_changes(spark: SparkSession, base: str) -> DataFrame:
    return history.policy_version_changes(read_raw(spark, base, "policies"))


def policy_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    return history.policy_history_scd2(read_raw(spark, base, "policies"))


def renewal_chains(spark: SparkSession, base: str, max_gap_days: int = 31) -> DataFrame:
    current = staging.stg_policies(read_raw(spark, base, "policies"))
    return history.renewal_chains(spark, current, max_gap_days)


def retention_by_channel(spark: SparkSession, base: str, as_of=None, max_gap_days: int = 31) -> DataFrame:
    current = staging.stg_policies(read_raw(spark, base, "policies"))
    return history.retention(current, valuation_date(spark, as_of), max_gap_days)


def claims_with_terms_at_loss(spark: SparkSession, base: str) -> DataFrame:
    claims = analytics.distinct_claims(read_raw(spark, base, "claims"))
    return history.claims_with_terms_at_loss(claims, read_raw(spark, base, "policies"))


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "policy_version_changes",
    "policy_history_scd2",
    "renewal_chains",
    "retention_by_channel",
    "claims_with_terms_at_loss",
]
