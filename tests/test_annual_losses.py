"""Possible years of claims against exact and plainly drawn distributions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from riskledger.operators.annual_losses import amounts, annual_loss_distribution, possible_years
from riskledger.plans import portfolio

CLAIMS = "product_code string, claim_amount decimal(18,2)"


def _by_group(rows):
    return {(r["scope"], r["product_code"]): r for r in rows}


def test_equal_amounts_give_multiples_of_them(spark):
    rows = [("PET", Decimal("100.10"))] * 4 + [(None, Decimal("-7.00"))] + [("PET", None)]
    got = _by_group(annual_loss_distribution(spark.createDataFrame(rows, CLAIMS)).collect())
    # A Poisson-distributed number with mean 4 is at most 7 in 90 percent and at most 10 in 99.5 percent of cases.
    pet = got["product", "PET"]
    assert (pet["n_claims"], pet["expected_loss"]) == (4, Decimal("400.40"))
    assert (pet["loss_1_in_10"], pet["loss_1_in_200"]) == (700.70, 1001.0)
    assert got["product", None]["loss_1_in_200"] == 0.0
    assert got["total", None]["n_claims"] == 5 and got["total", None]["expected_loss"] == Decimal("393.40")


def test_no_claims(spark):
    assert [tuple(r) for r in annual_loss_distribution(spark.createDataFrame([], CLAIMS)).collect()] == [("total", None, 0, 0, 0.0, 0.0)]


def test_limits_agree_with_plain_draws(spark):
    rng = np.random.default_rng(5)
    losses = {"CAR": np.round(rng.lognormal(7, 1.5, 300), 2), "HOME": np.round(rng.normal(500, 400, 150), 2)}
    rows = [(code, Decimal(str(x))) for code, values in losses.items() for x in values]
    got = _by_group(annual_loss_distribution(spark.createDataFrame(rows, CLAIMS)).collect())
    plain = {("product", c): np.array([rng.choice(v, k).sum() for k in rng.poisson(len(v), 100_000)]) for c, v in losses.items()}
    plain["total", None] = plain["product", "CAR"] + plain["product", "HOME"]
    for group, years in plain.items():
        # Both sides are drawn, so each may be off by its share of the allowed error.
        for column, low, high in (("loss_1_in_10", 0.895, 0.905), ("loss_1_in_200", 0.9935, 0.9965)):
            assert np.quantile(years, low) <= got[group][column] <= np.quantile(years, high), (group, column)


def test_joined_amounts_keep_sum_and_spread(spark):
    rng = np.random.default_rng(6)
    values = np.round(rng.lognormal(6, 1, 4000) * rng.choice([1, -1], 4000, p=[0.9, 0.1]), 2)
    table = spark.createDataFrame([("CAR", Decimal(str(x))) for x in values], CLAIMS)
    exact, joined = (np.array([(r["cents"], r["n"]) for r in amounts(table, most).collect()]) for most in (5000, 100))
    assert len(joined) < len(exact) / 2 and joined[:, 1].sum() == 4000
    assert abs(joined.prod(axis=1).sum() - exact.prod(axis=1).sum()) < 1
    squares = [(a[:, 0] ** 2 * a[:, 1]).sum() for a in (exact, joined)]
    assert abs(squares[1] / squares[0] - 1) < 1e-5


def test_years_do_not_depend_on_the_split(spark):
    counted = amounts(spark.createDataFrame([("A", Decimal(i)) for i in range(50)] + [("B", Decimal(3))], CLAIMS))
    assert sorted(possible_years(counted.repartition(7), 1500).collect()) == sorted(possible_years(counted.coalesce(1), 1500).collect())


def test_claims_of_the_last_365_days_once_each(spark, odd):
    as_of = dt.date(2025, 6, 30)
    claims = spark.read.parquet(f"{odd}/claims.parquet").where("claim_amount IS NOT NULL").select("claim_id", "claim_date", "claim_amount").distinct()
    year = [r for r in claims.collect() if r["claim_date"] and 0 <= (as_of - r["claim_date"]).days < 365]
    total = portfolio.annual_loss_distribution(spark, odd, as_of).where("scope = 'total'").first()
    assert (total["n_claims"], total["expected_loss"]) == (len(year), sum(r["claim_amount"] for r in year))
