"""Reporting dimensions: customers, products and policies at a valuation date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import (
    age_group,
    age_years,
    as_date,
    coverage_days,
    elapsed_days,
    surrogate_key,
)


def dim_customers(stg_customers: DataFrame, as_of) -> DataFrame:
    """Staged customers plus calendar-year age and age band at ``as_of``. No shuffle."""
    age = age_years("d_birth_date", as_of)
    return stg_customers.select(
        "idd_cus_customer",
        "first_name",
        "last_name",
        "gender",
        "city",
        "segment",
        "d_created",
        "country",
        "d_birth_date",
        age.alias("age_years"),
        age_group(age).alias("age_group"),
    )


def dim_products(stg_policies: DataFrame) -> DataFrame:
    """Distinct (code, variant) pairs of the current policies with their hashed key.

    NULL and the empty string are distinct values here, yet hash to the same key.
    """
    pairs = stg_policies.select("product_code", "product_variant").distinct()
    return pairs.select(
        surrogate_key("product_code", "product_variant").alias("idd_prd_product"),
        "product_code",
        "product_variant",
    )


def dim_policies(stg_policies: DataFrame, as_of) -> DataFrame:
    """Current policies with term length, elapsed days and days to expiry at ``as_of``."""
    return stg_policies.select(
        "idd_pol_policy",
        "idd_cus_customer",
        "product_code",
        "product_variant",
        "d_cov_start",
        "d_cov_end",
        "policy_status",
        "sales_channel",
        "currency",
        coverage_days("d_cov_start", "d_cov_end").cast("long").alias("total_policy_term_days"),
        elapsed_days("d_cov_start", "d_cov_end", as_of).alias("elapsed_policy_days"),
        F.datediff("d_cov_end", as_date(as_of)).cast("long").alias("days_till_policy_expiry"),
    )
