"""Generalized linear models on categorical rating factors (log link, ridge penalty).

With only categorical factors, every row of a cell (one level of each factor) shares
its linear predictor, so the penalized deviance depends on the data only through
per-cell sums. Spark reduces the training rows to those sums (a grouped aggregation,
partial before the shuffle); the Newton iterations then run on the cell table, whose
size is bounded by the product of the factor level counts, not by the data.

Objectives (n = training rows, lambda = ``penalty``, beta without the intercept):

* Poisson with exposure offset: (2/n) sum[y log(y/mu) - (y - mu)] + lambda |beta|^2,
  mu = exposure * exp(eta);
* Gamma: (2/n) sum[(y - mu)/mu - log(y/mu)] + lambda |beta|^2, mu = exp(eta).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COEFFICIENTS_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
)


def cell_statistics(rows: DataFrame, factors: Sequence[str], y: str, exposure: str | None = None) -> DataFrame:
    """Per cell: row count, sum of y and (for Poisson) sum of exposure."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("double")).alias("sum_y")]
    if exposure is not None:
        aggs.append(F.sum(F.col(exposure).cast("double")).alias("sum_exposure"))
    return rows.groupBy(*factors).agg(*aggs)


def _design(cells: list[dict], factors: Sequence[str]) -> tuple[np.ndarray, list[str]]:
    terms = ["intercept"]
    columns = []
    for f in factors:
        levels = sorted({c[f] for c in cells})
        for level in levels[1:]:
            terms.append(f"{f}={level}")
            columns.append((f, level))
    x = np.zeros((len(cells), len(terms)))
    x[:, 0] = 1.0
    for j, (f, level) in enumerate(columns, start=1):
        x[:, j] = [1.0 if c[f] == level else 0.0 for c in cells]
    return x, terms


def _newton(objective, x: np.ndarray, beta: np.ndarray, penalty: float, max_iter: int = 100, tol: float = 1e-12):
    d = np.ones(x.shape[1])
    d[0] = 0.0
    value, grad, hess = objective(beta)
    for _ in range(max_iter):
        v = value + penalty * np.sum(d * beta**2)
        g = grad + 2.0 * penalty * d * beta
        h = hess + 2.0 * penalty * np.diag(d)
        step = np.linalg.solve(h + 1e-12 * np.eye(len(beta)), g)
        t = 1.0
        while True:
            candidate = beta - t * step
            cv, cg, ch = objective(candidate)
            if cv + penalty * np.sum(d * candidate**2) <= v - 1e-4 * t * float(g @ step) or t < 1e-10:
                break
            t *= 0.5
        beta, value, grad, hess = candidate, cv, cg, ch
        if float(np.max(np.abs(t * step))) < tol:
            break
    return beta


def fit_poisson(cells: list[dict], factors: Sequence[str], penalty: float) -> list[tuple[str, float]]:
    x, terms = _design(cells, factors)
    n = float(sum(c["n"] for c in cells))
    sy = np.array([c["sum_y"] for c in cells])
    se = np.array([c["sum_exposure"] for c in cells])

    def objective(beta):
        eta = x @ beta
        mu = se * np.exp(eta)
        value = (2.0 / n) * float(np.sum(mu - sy * eta))
        grad = (2.0 / n) * (x.T @ (mu - sy))
        hess = (2.0 / n) * (x.T @ (x * mu[:, None]))
        return value, grad, hess

    beta = np.zeros(len(terms))
    if sy.sum() > 0 and se.sum() > 0:
        beta[0] = np.log(sy.sum() / se.sum())
    beta = _newton(objective, x, beta, penalty)
    return list(zip(terms, map(float, beta)))


def fit_gamma(cells: list[dict], factors: Sequence[str], penalty: float) -> list[tuple[str, float]]:
    x, terms = _design(cells, factors)
    counts = np.array([float(c["n"]) for c in cells])
    n = float(counts.sum())
    sy = np.array([c["sum_y"] for c in cells])

    def objective(beta):
        eta = x @ beta
        w = sy * np.exp(-eta)
        value = (2.0 / n) * float(np.sum(w + counts * eta))
        grad = (2.0 / n) * (x.T @ (counts - w))
        hess = (2.0 / n) * (x.T @ (x * w[:, None]))
        return value, grad, hess

    beta = np.zeros(len(terms))
    beta[0] = np.log(sy.sum() / n)
    beta = _newton(objective, x, beta, penalty)
    return list(zip(terms, map(float, beta)))


def coefficients(spark: SparkSession, fitted: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(fitted, COEFFICIENTS_SCHEMA)


def _collect_cells(stats: DataFrame, factors: Sequence[str]) -> list[dict]:
    # The cell table has one row per combination of factor levels: small by construction.
    # Sorting fixes the summation order, so the fitted coefficients repeat exactly.
    return sorted((r.asDict() for r in stats.collect()), key=lambda c: tuple(str(c[f]) for f in factors))


def poisson_glm(spark: SparkSession, rows: DataFrame, factors: Sequence[str], y: str, exposure: str,
                penalty: float = 0.001) -> DataFrame:
    cells = _collect_cells(cell_statistics(rows, factors, y, exposure), factors)
    return coefficients(spark, fit_poisson(cells, factors, penalty))


def gamma_glm(spark: SparkSession, rows: DataFrame, factors: Sequence[str], y: str, penalty: float = 0.001) -> DataFrame:
    cells = _collect_cells(cell_statistics(rows, factors, y), factors)
    return coefficients(spark, fit_gamma(cells, factors, penalty))
