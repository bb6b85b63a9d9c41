"""Quantiles, GLMs and renewal chains against brute-force answers on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from riskledger.operators import analytics, glm, history, staging
from riskledger.sources.schemas import POLICIES

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def brute_quantile(values, q):
    xs = sorted(values)
    n = len(xs)
    k = math.ceil(Decimal(str(q)) * n)
    return xs[k - 1]


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        g = "BIG" if i < 3000 else rnd.choice(["A", "B", None])
        amount = Decimal(rnd.choice([rnd.randint(-500, 500), rnd.randint(0, 10**7), 100])) / 100
        rows.append((g, amount if i % 97 else None))
    df = spark.createDataFrame(rows, "g string, x decimal(18,2)")
    got = {r["g"]: r for r in analytics.exact_quantiles(df, "g", "x", analytics.QUANTILES).collect()}
    for g in {r[0] for r in rows}:
        values = [x for gg, x in rows if gg == g and x is not None]
        assert got[g]["n"] == len(values)
        for name, q in analytics.QUANTILES.items():
            assert got[g][name] == brute_quantile(values, q), (g, name)


def _row_objective_gradient(x, y, exposure, beta, penalty, family):
    eta = x @ beta + (np.log(exposure) if exposure is not None else 0.0)
    mu = np.exp(eta)
    n = len(y)
    d = np.ones_like(beta)
    d[0] = 0.0
    if family == "poisson":
        g = (2.0 / n) * x.T @ (mu - y)
    else:
        g = (2.0 / n) * x.T @ (1.0 - y / mu)
    return g + 2.0 * penalty * d * beta


@pytest.mark.parametrize("family", ["poisson", "gamma"])
def test_glm_is_optimal_for_the_row_level_objective(spark, family):
    rnd = random.Random(11)
    rows = []
    for _ in range(2000):
        prod, band = rnd.choice(["AUTO|CASCO", "HOME|", "PET|Cat"]), rnd.choice(["18-24", "35-44", "Missing"])
        expo = rnd.uniform(0.1, 1.0)
        y = float(np.random.default_rng(rnd.randint(0, 10**6)).poisson(expo * 0.8)) if family == "poisson" \
            else rnd.gammavariate(2.0, 300.0)
        rows.append((prod, band, expo, y))
    df = spark.createDataFrame(rows, "product string, age_group string, exposure double, y double")
    if family == "poisson":
        fitted = glm.poisson_glm(spark, df, ["product", "age_group"], "y", "exposure", 0.001)
    else:
        fitted = glm.gamma_glm(spark, df, ["product", "age_group"], "y", 0.001)
    coef = {r["term"]: r["coefficient"] for r in fitted.collect()}
    terms = ["intercept", "product=HOME|", "product=PET|Cat", "age_group=35-44", "age_group=Missing"]
    assert set(coef) == set(terms)
    x = np.array([[1.0, p == "HOME|", p == "PET|Cat", b == "35-44", b == "Missing"] for p, b, _, _ in rows], float)
    y = np.array([r[3] for r in rows])
    expo = np.array([r[2] for r in rows]) if family == "poisson" else None
    grad = _row_objective_gradient(x, y, expo, np.array([coef[t] for t in terms]), 0.001, family)
    assert np.max(np.abs(grad)) < 1e-8


def _policy(pid, customer, start, end, code="HOME", variant="HomeBasic"):
    return (pid, customer, code, variant, start, end, "Active", Decimal("1.00"), Decimal("1.00"), "EUR",
            "Online", 1, None, None, LOAD)


def _brute_chains(rows, gap=31):
    links = []
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1:4] == b[1:4] and a[5] + dt.timedelta(days=1) <= b[4] <= a[5] + dt.timedelta(days=gap):
                links.append((a[0], b[0]))
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {(v, min(m), len(m)) for m in groups.values() if len(m) > 1 for v in m}


def test_renewal_chains_match_all_pairs_union_find(spark):
    rnd = random.Random(5)
    base = dt.date(2022, 1, 1)
    rows = []
    # A fleet customer renewing many policies on overlapping dates, and ordinary customers.
    for i in range(60):
        start = base + dt.timedelta(days=rnd.randint(0, 900))
        rows.append(_policy(f"F-{i:03d}", 1, start, start + dt.timedelta(days=rnd.choice([29, 90, 364, -5]))))
    for c in range(2, 30):
        start = base + dt.timedelta(days=rnd.randint(0, 100))
        for k in range(rnd.randint(1, 4)):
            end = start + dt.timedelta(days=364)
            rows.append(_policy(f"P-{c}-{k}", c, start, end, variant=rnd.choice(["HomeBasic", "HomePlus"])))
            start = end + dt.timedelta(days=rnd.choice([1, 15, 31, 32, 60]))
    stg = staging.stg_policies(spark.createDataFrame(rows, POLICIES))
    got = {(r["idd_pol_policy"], r["chain_id"], r["chain_size"]) for r in history.renewal_chains(spark, stg).collect()}
    assert got == _brute_chains(rows)


def test_chain_ladder_matches_a_direct_computation(spark):
    from riskledger.sources.schemas import CLAIMS

    # Incremental amounts per (accident year, years of delay) for three accident years.
    triangle = {2020: [100, 50, 10], 2021: [200, 80], 2022: [300]}
    rows, n = [], 0
    for year, amounts in triangle.items():
        for dev, amount in enumerate(amounts):
            n += 1
            rows.append((f"C-{n}", "P-1", dt.date(year, 6, 1), Decimal(amount),
                         dt.datetime(year + dev, 7, 1, tzinfo=dt.timezone.utc)))
    rows.append(rows[0])  # a repeated delivery counts once
    cells = analytics.loss_development_triangle(spark.createDataFrame(rows, CLAIMS))
    got = {r["accident_year"]: r for r in analytics.chain_ladder_ultimates(cells, 2022, 2).collect()}
    cum = {y: [sum(a[: i + 1]) for i in range(len(a))] for y, a in triangle.items()}
    f0 = (cum[2020][1] + cum[2021][1]) / (cum[2020][0] + cum[2021][0])
    f1 = cum[2020][2] / cum[2020][1]
    want = {2020: cum[2020][2], 2021: cum[2021][1] * f1, 2022: cum[2022][0] * f0 * f1}
    for year, ultimate in want.items():
        assert got[year]["ultimate_amount"] == pytest.approx(ultimate, rel=1e-12)
        assert got[year]["reserve"] == pytest.approx(ultimate - cum[year][-1], rel=1e-9, abs=1e-9)
    assert got[2022]["latest_development_year"] == 0 and got[2020]["latest_development_year"] == 2


def test_premium_adequacy_scores_every_policy_with_both_models(spark, sf0001):
    from riskledger.plans import models

    as_of = dt.date(2025, 6, 30)
    out = models.premium_adequacy_by_segment(spark, sf0001, as_of=as_of)
    freq = {r["term"]: r["coefficient"] for r in models.claim_frequency_glm(spark, sf0001, as_of=as_of).collect()}
    sev = {r["term"]: r["coefficient"] for r in models.claim_severity_glm(spark, sf0001, as_of=as_of).collect()}
    rows = models.frequency_rows(spark, sf0001, as_of).collect()

    def eta(coef, r):
        return coef["intercept"] + coef.get(f"product={r['product']}", 0.0) + coef.get(f"age_group={r['age_group']}", 0.0)

    expected = sum(r["exposure"] * math.exp(eta(freq, r)) * math.exp(eta(sev, r)) for r in rows)
    totals = out.agg({"expected_loss": "sum", "n_policies": "sum"}).first()
    assert totals["sum(n_policies)"] == len(rows)
    assert totals["sum(expected_loss)"] == pytest.approx(expected, rel=1e-9)


def test_retention_counts_policies_with_a_renewal_in_their_window(spark):
    rnd = random.Random(9)
    base = dt.date(2022, 1, 1)
    rows = []
    for i in range(80):
        customer = rnd.randint(1, 6)
        start = base + dt.timedelta(days=rnd.randint(0, 700))
        rows.append(_policy(f"P-{i:03d}", customer, start, start + dt.timedelta(days=rnd.choice([30, 90, 364, -3])),
                            variant=rnd.choice(["HomeBasic", "HomePlus"])))
    as_of = dt.date(2024, 1, 31)
    stg = staging.stg_policies(spark.createDataFrame(rows, POLICIES))
    got = {(r["product_code"], r["expiry_month"]): (r["n_expiring"], r["n_renewed"])
           for r in history.retention(stg, as_of).collect()}
    want = {}
    for a in rows:
        if a[5] + dt.timedelta(days=31) > as_of:
            continue
        renewed = any(b[0] != a[0] and b[1:4] == a[1:4] and a[5] + dt.timedelta(days=1) <= b[4] <= a[5] + dt.timedelta(days=31)
                      for b in rows)
        key = (a[2], a[5].replace(day=1))
        n, r = want.get(key, (0, 0))
        want[key] = (n + 1, r + int(renewed))
    assert got == want


def test_exact_quantiles_of_large_negative_amounts(spark):
    from riskledger.operators.analytics import exact_quantiles

    amounts = [-30_000_000 - 333 * i for i in range(3001)] + [-100_000_000_000]
    rows = spark.createDataFrame([("A", float(x)) for x in amounts], "code string, x double").selectExpr(
        "code", "cast(x as decimal(18,2)) x")
    got = exact_quantiles(rows, "code", "x", {"p50": 0.5}).first()
    assert int(got["p50"]) == sorted(amounts)[1500]
