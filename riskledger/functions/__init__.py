"""Column expressions used across the models (ages, terms, earned premium, keys)."""

from riskledger.functions.expressions import (
    age_group,
    age_years,
    as_date,
    coverage_days,
    earned_premium,
    elapsed_days,
    gap_days,
    money_sum,
    product_key,
    ratio,
    round_half_away,
    surrogate_key,
    term_days,
)

__all__ = [
    "age_group",
    "age_years",
    "as_date",
    "coverage_days",
    "earned_premium",
    "elapsed_days",
    "gap_days",
    "money_sum",
    "product_key",
    "ratio",
    "round_half_away",
    "surrogate_key",
    "term_days",
]
