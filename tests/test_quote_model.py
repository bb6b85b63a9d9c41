"""The quote conversion model against its objective, and odd outcomes."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskledger.operators import logistic

SCHEMA = "y int, price double, product string, source string"


def test_fit_is_the_minimum(spark):
    rng = np.random.default_rng(3)
    rows = [
        (int(rng.random() < 0.3 + 0.2 * (p == "B")), float(rng.normal()), p, s)
        for p in "ABC" for s in ("", "Web") for _ in range(40)
    ]
    fitted = logistic.fit(spark.createDataFrame(rows, SCHEMA), "price", ["product", "source"], 0.1)
    assert [t for t, _ in fitted] == ["intercept", "price", "product=B", "product=C", "source=Web"]
    x = np.array([[1, price, p == "B", p == "C", s == "Web"] for _, price, p, s in rows], float)
    beta = np.array([b for _, b in fitted])
    chance = 1 / (1 + np.exp(-x @ beta))
    slope = x.T @ (chance - np.array([r[0] for r in rows])) + 0.2 * np.array([0, 1, 1, 1, 1]) * beta
    assert np.max(np.abs(slope)) < 1e-8


@pytest.mark.parametrize("y, intercept", [(0, -math.inf), (1, math.inf)])
def test_outcomes_that_are_all_alike(spark, y, intercept):
    rows = spark.createDataFrame([(y, 0.5, "A", "Web"), (y, -0.5, "B", "Web")], SCHEMA)
    assert logistic.fit(rows, "price", ["product", "source"], 0.1) == [("intercept", intercept), ("price", 0.0), ("product=B", 0.0)]


def test_no_quotes(spark):
    assert logistic.fit(spark.createDataFrame([], SCHEMA), "price", ["product", "source"], 0.1) == []
