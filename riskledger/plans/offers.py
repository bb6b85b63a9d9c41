"""Offer queries: uniqueness flags, daily unique counts, quote chains and conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators import offers as ops
from riskledger.operators import staging
from riskledger.sources.raw import read_raw


def offers_with_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    return ops.offers_with_uniqueness(read_raw(spark, base, "offers"))


def unique_offer_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.unique_offer_counts(offers_with_uniqueness(spark, base))


def offer_chains(spark: SparkSession, base: str) -> DataFrame:
    return ops.offer_chains(read_raw(spark, base, "offers"))


def offer_to_policy_conversion(spark: SparkSession, base: str, window_days: int = 30) -> DataFrame:
    policies = staging.stg_policies(read_raw(spark, base, "policies"))
    return ops.offer_to_policy_conversion(read_raw(spark, base, "offers"), policies, window_days)


def offer_premium_spread(spark: SparkSession, base: str) -> DataFrame:
    return ops.offer_premium_spread(read_raw(spark, base, "offers"))


def quote_repricing_by_source(spark: SparkSession, base: str) -> DataFrame:
    return ops.quote_repricing_by_source(read_raw(spark, base, "offers"))


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "offers_with_uniqueness",
    "unique_offer_counts",
    "offer_chains",
    "offer_to_policy_conversion",
    "offer_premium_spread",
    "quote_repricing_by_source",
]
