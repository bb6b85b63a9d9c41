"""Weeks in which the claims of a product moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.expressions import as_date


def weekly_claims(policies: DataFrame, claims: DataFrame, as_of) -> DataFrame:
    """Claims and covered days per product code and week (by its Monday), up to ``as_of``.

    Policies are reduced to the number of terms that begin and end on each day. ``claims`` has
    one row per claim; a claim counts when its policy covers the day of loss.
    """
    last = F.least(F.coalesce("d_cov_end", as_date(as_of)), as_date(as_of))
    terms = policies.select("idd_pol_policy", "product_code", F.col("d_cov_start").alias("first"), last.alias("last")).where("first <= last")
    step = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("step"))
    changes = terms.select("product_code", F.inline(F.array(step(F.col("first"), 1), step(F.date_add("last", 1), -1)))).groupBy(
        "product_code", "day").agg(F.sum("step").alias("step"))
    by_day = Window.partitionBy("product_code").orderBy("day")
    spans = changes.select("product_code", "day", F.sum("step").over(by_day).alias("n"), F.lead("day").over(by_day).alias("until")).where("n > 0")
    week = lambda day: F.date_trunc("week", day).cast("date").alias("week")
    days = spans.select("product_code", "n", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    exposure = days.groupBy("product_code", week("day")).agg(F.sum("n").alias("exposure_days"))
    losses = claims.join(terms, claims["policy_id"] == terms["idd_pol_policy"]).where(F.col("claim_date").between(F.col("first"), F.col("last")))
    counts = losses.groupBy("product_code", week("claim_date")).agg(F.count_distinct("claim_id").alias("n_claims"))
    return exposure.join(counts, ["product_code", "week"], "left").fillna(0, ["n_claims"])


def level_runs(claims: np.ndarray, exposure: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of weeks with one claim level start, 0 included.

    The cut with the smallest sum of penalty * ln(weeks) - 2 * Y * ln(Y / E) over its runs, found by
    dynamic programming; of equal ones that with the fewest runs, then the earliest cuts.
    """
    n = len(claims)
    y, e = np.append(0, np.cumsum(claims)), np.append(0, np.cumsum(exposure))
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, n + 1):
        count, days = y[end] - y[:end], e[end] - e[:end]
        gain = 2 * count * np.log(np.maximum(count, 1) / days)
        sums = np.array([b[0] for b in best]) + penalty * np.log(n) - gain
        ties = np.flatnonzero(sums <= sums.min() + 1e-9)
        runs, cuts = min((best[i][1] + 1, [*best[i][2], int(i)]) for i in ties)
        best.append((float(sums.min()), runs, cuts))
    return best[n][2]


def claim_level_shifts(weekly: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Each product's runs of weeks with one claim level; a product without a shift has one run.

    A task holds one product's weeks, which are few however many claims there are.
    """

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("week")
        starts = level_runs(frame["n_claims"].to_numpy(), frame["exposure_days"].to_numpy(), penalty)
        run = np.searchsorted(starts, np.arange(len(frame)), side="right")
        out = frame.groupby(run).agg(
            product_code=("product_code", "first"), first_week=("week", "first"), last_week=("week", "last"),
            n_claims=("n_claims", "sum"), exposure_days=("exposure_days", "sum"))
        out["claims_per_year"] = 365 * out["n_claims"] / out["exposure_days"]
        return out

    return weekly.groupBy("product_code").applyInPandas(
        cut, "product_code string, first_week date, last_week date, n_claims long, exposure_days long, claims_per_year double")
