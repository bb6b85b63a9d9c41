"""The star-schema warehouse: staged models, dimensions, facts and marts.

``build_models`` wires the operators into the ten published models for one valuation
date. The functions below it are the runnable queries: each takes a session and the
folder holding the raw extracts and returns one model as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import valuation_date
from riskledger.operators import dimensions, facts, marts, staging
from riskledger.sources.raw import RawTables, read_raw


@dataclass(frozen=True)
class Models:
    """The warehouse models for one valuation date, as lazy DataFrames."""

    stg_customers: DataFrame
    stg_policies: DataFrame
    stg_claims: DataFrame
    stg_offers: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_claims: DataFrame
    fct_policy_premium: DataFrame
    mart_claim_ratio_by_product: DataFrame
    mart_avg_by_age_group: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MODEL_NAMES}


MODEL_NAMES = [
    "stg_customers",
    "stg_policies",
    "stg_claims",
    "stg_offers",
    "dim_customers",
    "dim_products",
    "fact_claims",
    "fct_policy_premium",
    "mart_claim_ratio_by_product",
    "mart_avg_by_age_group",
]
STAGED_NAMES = MODEL_NAMES[:4]


def staged_models(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(raw.customers),
        "stg_policies": staging.stg_policies(raw.policies),
        "stg_claims": staging.stg_claims(raw.claims),
        "stg_offers": staging.stg_offers(raw.offers),
    }


def reporting_models(
    staged: dict[str, DataFrame],
    as_of,
    fact_claims: DataFrame | None = None,
    keep: Callable[[str, DataFrame], DataFrame] = lambda name, table: table,
) -> dict[str, DataFrame]:
    """The six reporting models, built from the staged models only; a claim fact at hand is used as it is.

    ``keep`` may store each model by its name and return it as stored; the marts are then
    built from the stored dimensions and facts, which so are computed once.
    """
    dim_customers = keep("dim_customers", dimensions.dim_customers(staged["stg_customers"], as_of))
    dim_products = keep("dim_products", dimensions.dim_products(staged["stg_policies"]))
    if fact_claims is None:
        fact_claims = keep("fact_claims", facts.fact_claims(staged["stg_claims"], staged["stg_policies"]))
    fct = keep("fct_policy_premium", facts.fct_policy_premium(staged["stg_policies"], as_of))
    ratios = marts.mart_claim_ratio_by_product(dim_products, fact_claims, fct)
    averages = marts.mart_avg_by_age_group(fct, fact_claims, dim_customers)
    return {
        "dim_customers": dim_customers,
        "dim_products": dim_products,
        "fact_claims": fact_claims,
        "fct_policy_premium": fct,
        "mart_claim_ratio_by_product": keep("mart_claim_ratio_by_product", ratios),
        "mart_avg_by_age_group": keep("mart_avg_by_age_group", averages),
    }


def build_models(raw: RawTables, as_of) -> Models:
    staged = staged_models(raw)
    return Models(**staged, **reporting_models(staged, as_of))


def _models(spark: SparkSession, base: str, as_of=None) -> Models:
    return build_models(RawTables.load(spark, base), valuation_date(spark, as_of))


def _policies(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_policies(read_raw(spark, base, "policies"))


def _claims(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_claims(read_raw(spark, base, "claims"))


def stg_customers(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_customers(read_raw(spark, base, "customers"))


def stg_policies(spark: SparkSession, base: str) -> DataFrame:
    return _policies(spark, base)


def stg_claims(spark: SparkSession, base: str) -> DataFrame:
    return _claims(spark, base)


def stg_offers(spark: SparkSession, base: str) -> DataFrame:
    return staging.stg_offers(read_raw(spark, base, "offers"))


def dim_customers(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return dimensions.dim_customers(stg_customers(spark, base), valuation_date(spark, as_of))


def dim_products(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.dim_products(_policies(spark, base))


def dim_policies(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return dimensions.dim_policies(_policies(spark, base), valuation_date(spark, as_of))


def fact_claims(spark: SparkSession, base: str) -> DataFrame:
    return facts.fact_claims(_claims(spark, base), _policies(spark, base))


def fct_policy_premium(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return facts.fct_policy_premium(_policies(spark, base), valuation_date(spark, as_of))


def claims_by_product(spark: SparkSession, base: str) -> DataFrame:
    return marts.claims_by_product(fact_claims(spark, base))


def premium_by_product(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return marts.premium_by_product(fct_policy_premium(spark, base, as_of))


def mart_claim_ratio_by_product(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    m = _models(spark, base, as_of)
    return m.mart_claim_ratio_by_product


def mart_avg_by_age_group(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return _models(spark, base, as_of).mart_avg_by_age_group


def mart_avg_by_age_group_per_policy(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    m = _models(spark, base, as_of)
    return marts.mart_avg_by_age_group(m.fct_policy_premium, m.fact_claims, m.dim_customers, weighting="policy")


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "stg_customers",
    "stg_policies",
    "stg_claims",
    "stg_offers",
    "dim_customers",
    "dim_products",
    "dim_policies",
    "fact_claims",
    "fct_policy_premium",
    "claims_by_product",
    "premium_by_product",
    "mart_claim_ratio_by_product",
    "mart_avg_by_age_group",
    "mart_avg_by_age_group_per_policy",
]
