"""Report queries over the star: KPI cards, slicers, rollups, cubes and exposure."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import valuation_date
from riskledger.operators import dimensions, measures, movement, staging
from riskledger.sources.raw import read_raw


def star(spark: SparkSession, base: str, as_of=None, *attributes: str) -> measures.Star:
    """The star of a raw folder with the attributes a report groups or slices by."""
    as_of = valuation_date(spark, as_of)
    policies = staging.stg_policies(read_raw(spark, base, "policies"))
    claims = staging.stg_claims(read_raw(spark, base, "claims"))
    customers = dimensions.dim_customers(staging.stg_customers(read_raw(spark, base, "customers")), as_of)
    return measures.build_star(policies, claims, customers, as_of, attributes)


def kpi_totals(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return measures.kpi_totals(star(spark, base, as_of))


# Slicer selection of the published dashboard view: two product codes, two age bands.
DEFAULT_SLICE = {"product_codes": ["HOME", "AUTO"], "age_groups": ["25-34", "35-44"]}


def kpi_sliced(
    spark: SparkSession,
    base: str,
    as_of=None,
    policies: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    age_groups: Sequence[str] | None = DEFAULT_SLICE["age_groups"],
    product_codes: Sequence[str] | None = DEFAULT_SLICE["product_codes"],
) -> DataFrame:
    lists = {"city": cities, "age_group": age_groups, "key_product_code": product_codes}
    needed = [name for name, chosen in lists.items() if chosen is not None]
    sliced = measures.slice_star(star(spark, base, as_of, *needed), policies, cities, age_groups, product_codes)
    return measures.kpi_totals(sliced)


def claim_ratio_by_product_code(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    out = measures.measures(star(spark, base, as_of, "key_product_code"), ["key_product_code"])
    return out.withColumnRenamed("key_product_code", "product_code")


def kpi_by_sales_channel(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return measures.measures(star(spark, base, as_of, "sales_channel"), ["sales_channel"])


def claim_ratio_by_age_group(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return measures.by_age_group(star(spark, base, as_of, "age_group"))


def kpi_rollup_by_product(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return measures.rollup_by_product(star(spark, base, as_of, "product_code", "product_variant"))


def kpi_cube_city_age_product(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return measures.cube_city_age_product(star(spark, base, as_of, "city", "age_group", "product_code"))


def loss_ratio_by_underwriting_year(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Written, earned and claimed amounts and claim ratio per policy start year and product code.

    Each policy and each claim counts in the cohort of its current policy's start year;
    claims without a known policy form the NULL cohort.
    """
    by = ["underwriting_year", "product_code"]
    out = measures.measures(star(spark, base, as_of, *by), by)
    return out.withColumn("underwriting_year", F.col("underwriting_year").cast("int"))


def exposure_counts(spark: SparkSession, base: str) -> DataFrame:
    current = staging.current_policy_rows(read_raw(spark, base, "policies"))
    return measures.exposure_counts(current, read_raw(spark, base, "product_rules"))


def quarter_before(as_of: _dt.date) -> _dt.date:
    """The last day of the month three months before a date."""
    months = as_of.year * 12 + as_of.month - 3
    return _dt.date(months // 12, months % 12 + 1, 1) - _dt.timedelta(days=1)


def claim_ratio_movement(spark: SparkSession, base: str, previous=None, as_of=None) -> DataFrame:
    """What moved each product's claim ratio since the previous report, a quarter earlier by default."""
    as_of = valuation_date(spark, as_of)
    previous = quarter_before(as_of) if previous is None else valuation_date(spark, previous)
    return movement.claim_ratio_movement(read_raw(spark, base, "policies"), read_raw(spark, base, "claims"), previous, as_of)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "kpi_totals",
    "kpi_sliced",
    "claim_ratio_by_product_code",
    "kpi_by_sales_channel",
    "claim_ratio_by_age_group",
    "kpi_rollup_by_product",
    "kpi_cube_city_age_product",
    "exposure_counts",
    "loss_ratio_by_underwriting_year",
    "claim_ratio_movement",
]
