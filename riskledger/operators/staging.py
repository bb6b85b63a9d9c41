"""Staging ("silver") models: rename, type and de-version the raw extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import col_or_name


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Keep one row per key: the row that is greatest by ``order``, NULLs ranking lowest.

    Written as ``max(struct(order..., every other column))`` per key rather than a ranked
    window: the maximum is a partial aggregate, so each task reduces its own rows for a key
    before the shuffle and a hot key (a policy with many versions or repeats) never has to
    fit one task. The remaining columns inside the struct break ties deterministically.
    """
    order_cols = [col_or_name(c) for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)


def stg_customers(customers: DataFrame) -> DataFrame:
    """One row per raw customer: key renamed, birth and registration given as dates."""
    return customers.select(
        F.col("customer_id").alias("idd_cus_customer"),
        "first_name",
        "last_name",
        F.col("birth_date").cast("date").alias("d_birth_date"),
        "gender",
        "city",
        "segment",
        F.col("created_at").cast("date").alias("d_created"),
        "country",
    )


def current_policy_rows(policies: DataFrame) -> DataFrame:
    """The raw row that represents each policy id now: highest version, then latest load."""
    return latest_version(policies, ["policy_id"], ["policy_version", "loaded_at"])


# Raw policy columns the staged model keeps, plus the two that rank versions.
STAGED_POLICY_COLUMNS = [
    "policy_id",
    "customer_id",
    "product_code",
    "product_variant",
    "start_date",
    "end_date",
    "policy_status",
    "written_premium",
    "sum_insured",
    "currency",
    "sales_channel",
    "policy_version",
    "loaded_at",
]


def stg_policies(policies: DataFrame) -> DataFrame:
    """One row per policy id (the current version), renamed and typed.

    Only the kept columns enter the version ranking, so the scan reads no more; rows
    that tie on everything kept are interchangeable for this model. Policy ids are never
    NULL in the extract; stating it lets every use of this model (facts, dimensions)
    share one plan, so Spark computes the ranking once per query and reuses it.
    """
    kept = policies.select(*STAGED_POLICY_COLUMNS).where(F.col("policy_id").isNotNull())
    return rename_policy_columns(current_policy_rows(kept))


def rename_policy_columns(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("policy_id").alias("idd_pol_policy"),
        F.col("customer_id").alias("idd_cus_customer"),
        "product_code",
        "product_variant",
        F.col("start_date").cast("date").alias("d_cov_start"),
        F.col("end_date").cast("date").alias("d_cov_end"),
        "policy_status",
        F.col("written_premium").cast("decimal(18,2)").alias("amt_written_premium"),
        F.col("sum_insured").cast("decimal(18,2)").alias("amt_sum_insured"),
        "currency",
        "sales_channel",
    )


def stg_claims(claims: DataFrame) -> DataFrame:
    """One row per raw claim row (repeats kept), policy key renamed, date and amount typed."""
    return claims.select(
        "claim_id",
        F.col("policy_id").alias("idd_pol_policy"),
        F.col("claim_date").cast("date").alias("d_claim_date"),
        F.col("claim_amount").cast("decimal(18,2)").alias("amt_claim"),
    )


def stg_offers(offers: DataFrame) -> DataFrame:
    """One row per raw offer row, customer key renamed, time and money typed."""
    return offers.select(
        "offer_id",
        F.col("customer_id").alias("idd_cus_customer"),
        "product_code",
        "product_variant",
        F.col("offer_datetime").cast("timestamp_ntz").alias("dt_offer"),
        F.col("premium_offered").cast("decimal(18,2)").alias("amt_premium_offered"),
        "sales_source",
        F.col("sum_insured").cast("decimal(18,2)").alias("amt_sum_insured"),
        "coverage_hash",
    )
