"""Analytical report queries over the raw extracts and the warehouse models."""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import valuation_date
from riskledger.operators import analytics, facts, reserves, staging
from riskledger.sources.raw import read_raw


def _policies(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_policies(read_raw(spark, base, "policies"))


def _claims(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "claims")


def claims_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claims_deduplicated(_claims(spark, base))


def claims_monthly_by_product(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claims_monthly_by_product(_claims(spark, base), _policies(spark, base))


def claim_reporting_delay_by_product(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claim_reporting_delay_by_product(_claims(spark, base), _policies(spark, base))


def claim_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claim_amount_quantiles(_claims(spark, base), _policies(spark, base))


def claim_amount_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claim_amount_quantiles_approx(_claims(spark, base), _policies(spark, base))


def distinct_customers_by_product(spark: SparkSession, base: str) -> DataFrame:
    return analytics.distinct_customers_by_product(_policies(spark, base), read_raw(spark, base, "offers"))


def distinct_customers_by_product_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    return analytics.distinct_customers_by_product(
        _policies(spark, base), read_raw(spark, base, "offers"), approx_rsd=rsd
    )


def claims_per_policy_histogram(spark: SparkSession, base: str) -> DataFrame:
    return analytics.claims_per_policy_histogram(_policies(spark, base), _claims(spark, base))


def cumulative_claims_per_policy(spark: SparkSession, base: str) -> DataFrame:
    return analytics.cumulative_claims_per_policy(_claims(spark, base), _policies(spark, base))


def top_customers_by_claims(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    fact = facts.fact_claims(staging.stg_claims(_claims(spark, base)), _policies(spark, base))
    return analytics.top_customers_by_claims(fact, k)


def largest_claims_per_product(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return analytics.largest_claims_per_product(_claims(spark, base), _policies(spark, base), n)


def loss_development_triangle(spark: SparkSession, base: str) -> DataFrame:
    return analytics.loss_development_triangle(_claims(spark, base))


def chain_ladder_ultimates(spark: SparkSession, base: str) -> DataFrame:
    cells = analytics.loss_development_triangle(_claims(spark, base))
    # Two scalars of the triangle: the latest calendar year and the longest delay seen.
    bounds = cells.agg(
        F.max(F.col("accident_year") + F.col("development_year")), F.max("development_year")
    ).first()
    last_calendar_year, max_dev = (bounds[0] or 0), (bounds[1] or 0)
    return analytics.chain_ladder_ultimates(cells, int(last_calendar_year), int(max_dev))


def ibnr_by_product(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return reserves.ibnr_by_product(_claims(spark, base), _policies(spark, base), valuation_date(spark, as_of))


def earned_premium_by_month(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return analytics.earned_premium_by_month(_policies(spark, base), valuation_date(spark, as_of))


def in_force_policies_monthly(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return analytics.in_force_policies_monthly(_policies(spark, base), valuation_date(spark, as_of))


def _month_end(d: _dt.date) -> _dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def claim_ratio_history_monthly(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    policies = _policies(spark, base)
    # The series starts at the month of the earliest policy start: one scalar aggregate.
    earliest = policies.agg(F.min("d_cov_start")).first()[0]
    as_of = valuation_date(spark, as_of)
    first = _month_end(earliest) if earliest is not None else _month_end(as_of)
    claims = staging.stg_claims(_claims(spark, base))
    return analytics.claim_ratio_history_monthly(policies, claims, first, as_of)


def customer_360(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    as_of = valuation_date(spark, as_of)
    policies = _policies(spark, base)
    return analytics.customer_360(
        staging.stg_customers(read_raw(spark, base, "customers")),
        facts.fct_policy_premium(policies, as_of),
        facts.fact_claims(staging.stg_claims(_claims(spark, base)), policies),
        read_raw(spark, base, "offers"),
    )


def customer_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return analytics.customer_duplicates(read_raw(spark, base, "customers"))


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "claims_deduplicated",
    "claims_monthly_by_product",
    "claim_amount_quantiles",
    "claim_amount_quantiles_approx",
    "distinct_customers_by_product",
    "distinct_customers_by_product_approx",
    "claims_per_policy_histogram",
    "cumulative_claims_per_policy",
    "top_customers_by_claims",
    "largest_claims_per_product",
    "loss_development_triangle",
    "earned_premium_by_month",
    "in_force_policies_monthly",
    "claim_ratio_history_monthly",
    "customer_360",
    "customer_duplicates",
    "claim_reporting_delay_by_product",
    "chain_ladder_ultimates",
    "ibnr_by_product",
]
