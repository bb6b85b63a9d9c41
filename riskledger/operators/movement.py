"""Why claim ratios moved between two reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import (
    as_date,
    coverage_days,
    earned_premium,
    elapsed_days,
    money_sum,
    ratio,
    utc_date,
    zero_if_null,
)
from riskledger.operators.staging import STAGED_POLICY_COLUMNS

EARNED = ["earned_previous", "earned_corrected", "earned_new"]
CLAIMED = ["claims_previous", "claims_late", "claims_new"]


def _earned(row: str, at) -> Column:
    """Premium of a policy row earned at a date, 0 where the row or its premium is missing."""
    start, end = f"{row}.start_date", f"{row}.end_date"
    earned = earned_premium(F.col(f"{row}.written_premium"), elapsed_days(start, end, at), coverage_days(start, end))
    return zero_if_null(earned.cast("decimal(18,2)"), "decimal(18,2)")


def claim_ratio_movement(policies: DataFrame, claims: DataFrame, previous, as_of) -> DataFrame:
    """Earned premium and claims per product code, split by what changed since the previous report.

    A raw row is known at a date when it was loaded up to that day. Both reports' current row
    of a policy come from one grouping, as two maxima. Claims are summed per policy id before
    they meet the policies, so a policy with very many claims is one row there.
    """
    version = ["policy_version", "loaded_at"]
    rest = [c for c in STAGED_POLICY_COLUMNS if c not in {"policy_id", *version}]
    row, loaded = F.struct(*version, *rest), utc_date("loaded_at")
    known = policies.where(loaded <= as_date(as_of)).groupBy("policy_id").agg(
        F.max(row).alias("now"), F.max(F.when(loaded <= as_date(previous), row)).alias("then")
    )
    then, restated, now = _earned("then", previous), _earned("now", previous), _earned("now", as_of)
    premium = known.select(
        "policy_id", F.col("now.product_code").alias("product_code"),
        then.alias(EARNED[0]), (restated - then).alias(EARNED[1]), (now - restated).alias(EARNED[2]),
    )

    early, past = loaded <= as_date(previous), F.coalesce(F.col("claim_date") <= as_date(previous), F.lit(True))
    parts = zip(CLAIMED, [early, ~early & past, ~early & ~past])
    claimed = claims.where(loaded <= as_date(as_of)).groupBy("policy_id").agg(
        *[money_sum(F.when(part, F.col("claim_amount"))).alias(name) for name, part in parts]
    )
    by_code = claimed.join(premium.select("policy_id", "product_code"), "policy_id", "left").drop("policy_id")
    sums = premium.drop("policy_id").unionByName(by_code, allowMissingColumns=True).groupBy("product_code").agg(
        *[zero_if_null(F.sum(c).cast("decimal(38,2)")).alias(c) for c in EARNED + CLAIMED]
    )
    total = lambda names: sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return sums.select(
        "*",
        ratio(CLAIMED[0], EARNED[0]).alias("ratio_previous"),
        ratio(total(CLAIMED), total(EARNED)).alias("ratio_now"),
    )
