"""Ridge-penalized logistic regression on one numeric feature and categorical factors.

The rows stay in Spark: each Newton step is one grouped aggregation to a handful of sums
per combination of factor levels, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linear(beta: dict[str, float], feature: str, factors: Sequence[str]):
    """The log-odds of a row under the given coefficients."""
    out = F.lit(beta["intercept"]) + F.lit(beta[feature]) * F.col(feature)
    for factor in factors:
        steps = [(term.split("=", 1)[1], value) for term, value in beta.items() if term.startswith(f"{factor}=")]
        if steps:
            levels = F.create_map(*[F.lit(x) for step in steps for x in step])
            out += F.coalesce(levels[F.col(factor)], F.lit(0.0))
    return out


def _sums(rows: DataFrame, beta: dict[str, float], feature: str, factors: Sequence[str]) -> list[dict]:
    """Loss, gradient and curvature of each combination of levels, in a fixed order."""
    x, y = F.col(feature), F.col("y").cast("double")
    scored = rows.withColumn("z", _linear(beta, feature, factors)).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
    z, p = F.col("z"), F.col("p")
    weight = p * (1 - p)
    cells = scored.groupBy(*factors).agg(
        # log(1 + e^z) - y z, written so that large z don't overflow.
        F.sum(F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - y * z).alias("loss"),
        F.sum(p - y).alias("g"), F.sum((p - y) * x).alias("gx"),
        F.sum(weight).alias("w"), F.sum(weight * x).alias("wx"), F.sum(weight * x * x).alias("wxx"),
    )
    return sorted((r.asDict() for r in cells.collect()), key=lambda c: [c[f] for f in factors])


def fit(
    rows: DataFrame, feature: str, factors: Sequence[str], penalty: float, tolerance: float = 1e-10
) -> list[tuple[str, float]]:
    """Coefficients (term, value) of the log-odds of ``y`` = 1.

    They minimize the summed log loss plus ``penalty`` times the squares of all but the
    intercept; each factor's first level by code point has no term. ``rows`` are read once
    per step, so they should be stored. The number of factor levels must be small. Without
    rows there are no terms; where all outcomes are alike the intercept is infinite and the
    rest is 0, the limit of the minimum.
    """
    counts = rows.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("hits")).collect()
    n, hits = sum(c["n"] for c in counts), sum(c["hits"] for c in counts)
    if n == 0:
        return []
    levels = {f: sorted({c[f] for c in counts})[1:] for f in factors}
    terms = ["intercept", feature, *[f"{f}={level}" for f in factors for level in levels[f]]]
    if hits in (0, n):
        return [(t, 0.0 if t != "intercept" else float("inf") if hits else float("-inf")) for t in terms]
    shrink = np.array([0.0] + [penalty] * (len(terms) - 1))

    def at(beta: np.ndarray):
        value, grad, hess = float(shrink @ beta**2), 2 * shrink * beta, np.diag(2 * shrink)
        for c in _sums(rows, dict(zip(terms, map(float, beta))), feature, factors):
            on = np.array([1.0, 0.0] + [float(c[f] == level) for f in factors for level in levels[f]])
            slope = np.eye(len(terms))[1]
            value += c["loss"]
            grad = grad + c["g"] * on + c["gx"] * slope
            cross = np.outer(on, slope)
            hess = hess + c["w"] * np.outer(on, on) + c["wx"] * (cross + cross.T) + c["wxx"] * np.outer(slope, slope)
        return value, grad, hess

    beta = np.zeros(len(terms))
    beta[0] = np.log(hits / (n - hits))
    value, grad, hess = at(beta)
    while True:
        step = np.linalg.solve(hess, grad)
        if np.max(np.abs(step)) < tolerance:
            return list(zip(terms, map(float, beta - step)))
        # Near the minimum the loss no longer resolves progress, so tiny steps are taken whole.
        size = 1.0
        while True:
            after = at(beta - size * step)
            if after[0] <= value or size * np.max(np.abs(step)) < 1e-6:
                break
            size /= 2
        beta, (value, grad, hess) = beta - size * step, after
