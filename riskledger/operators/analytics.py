"""Analytical reports on claims, policies, offers and customers.

Groups here can be very uneven (a handful of product codes share all claims; fleet and
portal customers hold many policies and quotes), so ordered computations use the
two-level scans of ``riskledger.operators.sequences`` and rankings keep per-task top-n
before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.expressions import (
    as_date,
    coverage_days,
    earned_premium,
    month_start,
    ratio,
    term_days,
    utc_date,
)
from riskledger.operators.sequences import running_sum

MONEY = "decimal(38,2)"


# ---------------------------------------------------------------- claim de-duplication


def claims_deduplicated(claims: DataFrame) -> DataFrame:
    """One row per claim id with its columns and the number of raw copies.

    Copies of a claim are identical, so any copy's values serve; ``max(struct)`` makes
    the choice deterministic and is reduced per task before the shuffle, so a claim
    delivered very many times costs no more than one delivered twice.
    """
    rest = [c for c in claims.columns if c != "claim_id"]
    return (
        claims.groupBy("claim_id")
        .agg(F.max(F.struct(*rest)).alias("__row"), F.count(F.lit(1)).alias("copies"))
        .select("claim_id", *[F.col(f"__row.{c}").alias(c) for c in rest], "copies")
    )


def distinct_claims(claims: DataFrame) -> DataFrame:
    """One row per claim id (raw columns only)."""
    return claims_deduplicated(claims).drop("copies")


def claims_with_policy_product(claims: DataFrame, stg_policies: DataFrame, how: str = "left") -> DataFrame:
    """Distinct claims with the product code and variant of the current policy of their id."""
    p = stg_policies.select(
        F.col("idd_pol_policy").alias("policy_id"), "product_code", "product_variant"
    )
    return distinct_claims(claims).join(p, "policy_id", how)


# ---------------------------------------------------------------- quantiles


def _asinh_bucket(value: Column) -> Column:
    """A monotone bucket of a number: 64 buckets per e-fold of magnitude, sign kept.

    Money is in cents, so a bucket spans at most about 1.6% of its magnitude in distinct
    values, whatever the distribution of amounts.
    """
    x = value.cast("double")
    # asinh of a large negative number loses its precision, so the sign is put back after.
    return F.floor(F.signum(x) * F.asinh(F.abs(x)) * F.lit(64.0)).cast("long")


def exact_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and, for each q, the smallest value with at least q*n values <= it.

    Values are first counted per distinct (group, value); the running count over values
    is computed in two levels (inside magnitude buckets, then across them), so a group
    holding most rows never gathers in a single task. The target rank ceil(q*n) is
    computed in exact decimal arithmetic.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(group).alias("__g"), F.col(value).alias("__x"))
    hist = rows.groupBy("__g", "__x").agg(F.count(F.lit(1)).alias("__cnt"))
    sizes = rows.groupBy("__g").agg(F.count(F.lit(1)).alias("n"))
    # Running counts need a non-NULL group key to carry across buckets.
    hist = hist.withColumn("__gk", F.coalesce(F.col("__g"), F.lit("\u0000null")))
    cum = running_sum(hist, ["__gk"], [F.col("__x")], {"__cum": F.col("__cnt")}, _asinh_bucket(F.col("__x")))
    with_n = cum.join(sizes, cum["__g"].eqNullSafe(sizes["__g"]), "inner").drop(sizes["__g"])
    aggs = []
    for name, q in qs.items():
        target = F.ceil(F.lit(Decimal(str(q))).cast("decimal(12,8)") * F.col("n"))
        aggs.append(F.min(F.when(F.col("__cum") >= target, F.col("__x"))).alias(name))
    return with_n.groupBy("__g").agg(F.first("n").alias("n"), *aggs).withColumnRenamed("__g", group)


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def claim_amount_quantiles(claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of distinct claim amounts per product code."""
    c = claims_with_policy_product(claims, stg_policies)
    q = exact_quantiles(c, "product_code", "claim_amount", QUANTILES)
    return q.select(
        "product_code",
        F.col("n").alias("n_claims"),
        *[F.col(k).cast("decimal(18,2)").alias(k) for k in QUANTILES],
    )


def claim_amount_quantiles_approx(claims: DataFrame, stg_policies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most n/``accuracy`` (mergeable sketches)."""
    c = claims_with_policy_product(claims, stg_policies).where(F.col("claim_amount").isNotNull())
    pq = F.percentile_approx("claim_amount", list(QUANTILES.values()), accuracy)
    out = c.groupBy("product_code").agg(F.count(F.lit(1)).alias("n_claims"), pq.alias("__q"))
    return out.select(
        "product_code",
        "n_claims",
        *[F.col("__q")[i].cast("decimal(18,2)").alias(k) for i, k in enumerate(QUANTILES)],
    )


def claim_reporting_delay_by_product(claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Days from loss to arrival per product code: count, mean and exact median and 90th percentile.

    Claims count once per claim id, with a known loss date; the delay is the UTC calendar
    date of ``loaded_at`` minus the loss date. Claims without a current policy form the
    NULL code.
    """
    c = claims_with_policy_product(claims, stg_policies).where(F.col("claim_date").isNotNull())
    c = c.withColumn("delay_days", F.datediff(utc_date("loaded_at"), F.col("claim_date")).cast("long"))
    q = exact_quantiles(c, "product_code", "delay_days", {"p50_delay_days": 0.5, "p90_delay_days": 0.9})
    means = c.groupBy(F.col("product_code").alias("__code")).agg(
        F.avg(F.col("delay_days").cast("double")).alias("mean_delay_days")
    )
    joined = q.join(means, q["product_code"].eqNullSafe(means["__code"]))
    return joined.select(
        "product_code",
        F.col("n").alias("n_claims"),
        "mean_delay_days",
        F.col("p50_delay_days").cast("long").alias("p50_delay_days"),
        F.col("p90_delay_days").cast("long").alias("p90_delay_days"),
    )


# ---------------------------------------------------------------- distinct counts


def distinct_customers_by_product(stg_policies: DataFrame, offers: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct policy holders and distinct quoted customers per exact product code.

    With ``approx_rsd`` the counts come from HyperLogLog++ sketches of that relative
    standard deviation instead of exact distinct aggregation.
    """

    def count(c: str) -> Column:
        if approx_rsd is None:
            return F.count_distinct(F.col(c))
        return F.approx_count_distinct(F.col(c), approx_rsd)

    holders = stg_policies.groupBy("product_code").agg(count("idd_cus_customer").alias("h")).select(
        "product_code", F.col("h").cast("long").alias("h"), F.lit(0).cast("long").alias("q")
    )
    quoted = offers.groupBy("product_code").agg(count("customer_id").alias("q")).select(
        "product_code", F.lit(0).cast("long").alias("h"), F.col("q").cast("long").alias("q")
    )
    return (
        holders.unionByName(quoted)
        .groupBy("product_code")
        .agg(F.sum("h").alias("n_policy_holders"), F.sum("q").alias("n_quoted_customers"))
    )


# ---------------------------------------------------------------- monthly claims


def claims_monthly_by_product(claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Distinct claims and their amount per product code, variant and month of loss."""
    c = claims_with_policy_product(claims, stg_policies)
    return c.groupBy("product_code", "product_variant", month_start("claim_date").alias("claim_month")).agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.coalesce(F.sum("claim_amount"), F.lit(0)).cast(MONEY).alias("total_amount"),
    )


# ---------------------------------------------------------------- per-policy claim views


def claims_per_policy_histogram(stg_policies: DataFrame, claims: DataFrame) -> DataFrame:
    """How many current policies have 0, 1, 2, ... distinct claims, per product code."""
    per_policy = (
        claims.where(F.col("policy_id").isNotNull())
        .groupBy(F.col("policy_id").alias("idd_pol_policy"))
        .agg(F.count_distinct("claim_id").alias("__n"))
    )
    joined = stg_policies.select("idd_pol_policy", "product_code").join(per_policy, "idd_pol_policy", "left")
    return (
        joined.groupBy("product_code", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("n_claims"))
        .agg(F.count(F.lit(1)).alias("n_policies"))
    )


def cumulative_claims_per_policy(claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """Running claim count and amount per current policy in loss-date order (then claim id)."""
    known = stg_policies.select(F.col("idd_pol_policy").alias("policy_id"))
    c = (
        distinct_claims(claims)
        .where(F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull())
        .join(known, "policy_id", "left_semi")
        .select(
            "claim_id",
            F.col("policy_id").alias("idd_pol_policy"),
            F.col("claim_date").alias("d_claim_date"),
            F.col("claim_amount").alias("amt_claim"),
        )
    )
    scanned = running_sum(
        c,
        ["idd_pol_policy"],
        [F.col("d_claim_date"), F.col("claim_id")],
        {"claim_seq": F.lit(1).cast("long"), "cumulative_amount": F.col("amt_claim").cast(MONEY)},
        "d_claim_date",
    )
    return scanned.select(
        "claim_id",
        "idd_pol_policy",
        "d_claim_date",
        "amt_claim",
        F.col("claim_seq").cast("int").alias("claim_seq"),
        F.col("cumulative_amount").cast(MONEY).alias("cumulative_amount"),
    )


# ---------------------------------------------------------------- rankings


def top_customers_by_claims(fact_claims: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest distinct-claim totals (ties by customer id)."""
    per_claim = fact_claims.where(F.col("idd_cus_customer").isNotNull()).dropDuplicates(
        ["idd_cus_customer", "claim_id"]
    )
    totals = (
        per_claim.groupBy("idd_cus_customer")
        .agg(F.sum("amt_claim").cast(MONEY).alias("total_claims"), F.count_distinct("claim_id").alias("n_claims"))
        .where(F.col("total_claims").isNotNull())
    )
    order = [F.col("total_claims").desc(), F.col("idd_cus_customer").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "idd_cus_customer",
        "total_claims",
        "n_claims",
    )


def largest_claims_per_product(claims: DataFrame, stg_policies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct claims of each product code (ties by claim id).

    ``row_number() <= n`` lets Spark keep only n rows per code in every task before the
    shuffle, so a product holding most claims still ships n rows per task.
    """
    c = claims_with_policy_product(claims, stg_policies, how="inner").where(F.col("claim_amount").isNotNull())
    w = Window.partitionBy("product_code").orderBy(F.col("claim_amount").desc(), F.col("claim_id").asc())
    ranked = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "product_code", F.col("rank").cast("int").alias("rank"), "claim_id", "policy_id", "claim_amount"
    )


# ---------------------------------------------------------------- development and time series


def loss_development_triangle(claims: DataFrame) -> DataFrame:
    """Amounts per accident year and development year (UTC load year minus accident year)."""
    c = distinct_claims(claims).where(F.col("claim_date").isNotNull() & F.col("claim_amount").isNotNull())
    acc = F.year("claim_date")
    dev = F.year(utc_date("loaded_at")) - acc
    cells = c.groupBy(acc.cast("int").alias("accident_year"), dev.cast("int").alias("development_year")).agg(
        F.count(F.lit(1)).alias("n_claims"), F.sum("claim_amount").cast(MONEY).alias("incremental_amount")
    )
    # One row per (accident year, development year): a tiny table, windowed per year.
    w = Window.partitionBy("accident_year").orderBy("development_year").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("cumulative_amount", F.sum("incremental_amount").over(w).cast(MONEY))


def chain_ladder_ultimates(cells: DataFrame, last_calendar_year: int, max_development_year: int) -> DataFrame:
    """Chain-ladder projection of ultimate claims and reserves per accident year.

    ``cells`` is the development triangle (``loss_development_triangle``). It is completed
    with zero cells up to each year's latest observed development year: the latest
    calendar year seen minus the accident year, capped at the largest development year
    seen. Volume-weighted factors f_j = sum C(i, j+1) / sum C(i, j) over accident years
    observed at j+1; a year's ultimate is its latest cumulative amount times the product
    of the remaining factors (a factor with a zero base counts as 1). Everything runs on
    the (accident year x development year) table, which the triangle has already reduced.
    """
    # Claims dated after the year they were loaded in have negative development years.
    first_dev = F.least(F.col("first_dev"), F.lit(0))
    latest_dev = F.greatest(
        F.least(F.lit(last_calendar_year) - F.col("accident_year"), F.lit(max_development_year)), F.col("first_dev")
    )
    grid = cells.groupBy("accident_year").agg(F.min("development_year").alias("first_dev")).select(
        "accident_year",
        latest_dev.alias("latest_dev"),
        F.explode(F.sequence(F.least(first_dev, latest_dev), latest_dev)).alias("development_year"),
    )
    cells = cells.select("accident_year", "development_year", "incremental_amount")
    w = Window.partitionBy("accident_year").orderBy("development_year").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.join(cells, ["accident_year", "development_year"], "left").withColumn(
        "cum", F.sum(F.coalesce("incremental_amount", F.lit(0).cast(MONEY))).over(w).cast(MONEY)
    )
    a = cum.select("accident_year", F.col("development_year").alias("j"), F.col("cum").alias("__from"))
    b = cum.select("accident_year", (F.col("development_year") - 1).alias("j"), F.col("cum").alias("__to"))
    factors = a.join(b, ["accident_year", "j"]).groupBy("j").agg(
        F.sum("__to").cast("double").alias("__to"), F.sum("__from").cast("double").alias("__from")
    ).select("j", F.when(F.col("__from") != 0, F.col("__to") / F.col("__from")).otherwise(F.lit(1.0)).alias("f"))
    tail_w = Window.orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tails = factors.select(F.col("j").alias("latest_dev"), F.product("f").over(tail_w).alias("cdf"))
    latest = cum.where(F.col("development_year") == F.col("latest_dev"))
    out = latest.join(tails, "latest_dev", "left").withColumn("cdf", F.coalesce("cdf", F.lit(1.0)))
    ultimate = F.col("cum").cast("double") * F.col("cdf")
    return out.select(
        F.col("accident_year").cast("int").alias("accident_year"),
        F.col("latest_dev").cast("int").alias("latest_development_year"),
        F.col("cum").alias("reported_amount"),
        F.col("cdf").alias("development_factor"),
        ultimate.alias("ultimate_amount"),
        (ultimate - F.col("cum").cast("double")).alias("reserve"),
    )


def _months_between_starts(first: Column, last: Column) -> Column:
    """First days of every month from ``first``'s month to ``last``'s month (empty if reversed)."""
    a, b = month_start(first), month_start(last)
    return F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def last_month_end_on_or_before(as_of) -> Column:
    d = as_date(as_of)
    return F.when(F.last_day(d) == d, d).otherwise(F.date_sub(month_start(d), 1))


def earned_premium_by_month(stg_policies: DataFrame, as_of) -> DataFrame:
    """Premium earned per calendar month, spreading each premium evenly over covered days.

    Each policy expands to the months of its term up to ``as_of`` (bounded by the term
    length), and the counted days of each month earn written / term days.
    """
    d = as_date(as_of)
    p = stg_policies.where(
        F.col("d_cov_start").isNotNull()
        & F.col("d_cov_end").isNotNull()
        & F.col("amt_written_premium").isNotNull()
        & (F.col("d_cov_end") >= F.col("d_cov_start"))
        & (F.col("d_cov_start") <= d)
    )
    last = F.least(F.col("d_cov_end"), d)
    months = p.select(
        "product_code",
        "product_variant",
        "d_cov_start",
        "amt_written_premium",
        term_days("d_cov_start", "d_cov_end").alias("__total"),
        last.alias("__last"),
        F.explode(_months_between_starts(F.col("d_cov_start"), last)).alias("month"),
    )
    days = F.datediff(F.least(F.last_day("month"), F.col("__last")), F.greatest(F.col("month"), F.col("d_cov_start"))) + 1
    earned = F.col("amt_written_premium").cast("double") * days.cast("double") / F.col("__total").cast("double")
    return months.groupBy("product_code", "product_variant", "month").agg(F.sum(earned).alias("earned_premium"))


def in_force_policies_monthly(stg_policies: DataFrame, as_of) -> DataFrame:
    """Policies in force and their insured sum at each month end up to ``as_of``, per code.

    Each policy expands to the month ends it is in force at (bounded by its term).
    """
    last_d = last_month_end_on_or_before(as_of)
    p = stg_policies.where(F.col("d_cov_start").isNotNull())
    upper = F.least(F.coalesce(F.col("d_cov_end"), last_d), last_d)
    months = p.select(
        "product_code",
        "amt_sum_insured",
        "d_cov_start",
        upper.alias("__upper"),
        F.explode(_months_between_starts(F.col("d_cov_start"), upper)).alias("__m"),
    ).withColumn("month_end", F.last_day("__m"))
    in_force = months.where((F.col("month_end") >= F.col("d_cov_start")) & (F.col("month_end") <= F.col("__upper")))
    return in_force.groupBy("month_end", "product_code").agg(
        F.count(F.lit(1)).alias("n_in_force"),
        F.sum("amt_sum_insured").cast(MONEY).alias("sum_insured_in_force"),
    )


def claim_ratio_history_monthly(
    stg_policies: DataFrame, stg_claims: DataFrame, first_month_end: _dt.date, as_of
) -> DataFrame:
    """Claim ratio per product code re-evaluated at every month end up to ``as_of``.

    Earned premium at a month end d is written x elapsed(d) / term days, rounded to cents
    per policy. A policy contributes a varying amount only at month ends inside its term
    (one row per such month), and its full earned premium from the first month end on or
    after its end; the latter and the claims are carried forward with running sums over
    a (code x month) table, never by pairing every policy with every month.
    ``first_month_end`` is the month end of the earliest policy start.
    """
    last_d = last_month_end_on_or_before(as_of)
    first = F.lit(first_month_end)
    pol = stg_policies.select(
        "idd_pol_policy",
        "product_code",
        "d_cov_start",
        "d_cov_end",
        "amt_written_premium",
        coverage_days("d_cov_start", "d_cov_end").alias("__total"),
    ).where(
        F.col("d_cov_start").isNotNull() & F.col("d_cov_end").isNotNull() & F.col("__total").isNotNull()
        & F.col("amt_written_premium").isNotNull()
    )
    # Month ends strictly inside the term: start <= d < end.
    running_upper = F.least(F.date_sub(F.col("d_cov_end"), 1), last_d)
    running = pol.select(
        "product_code",
        "d_cov_start",
        "amt_written_premium",
        "__total",
        running_upper.alias("__upper"),
        F.explode(_months_between_starts(F.col("d_cov_start"), running_upper)).alias("__m"),
    ).withColumn("month_end", F.last_day("__m")).where(
        (F.col("month_end") >= F.col("d_cov_start")) & (F.col("month_end") <= F.col("__upper"))
    )
    elapsed = (F.datediff(F.col("month_end"), F.col("d_cov_start")) + 1).cast("long")
    running_earned = running.groupBy("product_code", "month_end").agg(
        F.sum(earned_premium(F.col("amt_written_premium"), elapsed, F.col("__total")).cast("decimal(18,2)")).alias("__run")
    )
    full_from = F.greatest(F.last_day(F.greatest(F.col("d_cov_start"), F.col("d_cov_end"))), first)
    full = (
        pol.select(
            "product_code",
            full_from.alias("month_end"),
            earned_premium(
                F.col("amt_written_premium"), term_days("d_cov_start", "d_cov_end"), F.col("__total")
            ).cast("decimal(18,2)").alias("__full"),
        )
        .where(F.col("month_end") <= last_d)
        .groupBy("product_code", "month_end")
        .agg(F.sum("__full").alias("__full"))
    )
    codes = stg_policies.select("idd_pol_policy", "product_code")
    claims = (
        stg_claims.where(F.col("d_claim_date").isNotNull())
        .join(codes, "idd_pol_policy", "left")
        .select("product_code", F.greatest(F.last_day("d_claim_date"), first).alias("month_end"), "amt_claim")
        .where(F.col("month_end") <= last_d)
        .groupBy("product_code", "month_end")
        .agg(F.sum("amt_claim").alias("__claims"), F.count(F.lit(1)).alias("__nclaims"))
    )
    # Every policy code is present at every month end (unstarted policies earn 0);
    # the NULL code (claims without a policy) appears once such a claim has occurred.
    grid = (
        stg_policies.select("product_code")
        .distinct()
        .unionByName(claims.where(F.col("product_code").isNull()).select("product_code").distinct())
        .select(
            "product_code",
            F.explode(F.transform(_months_between_starts(first, last_d), lambda m: F.last_day(m))).alias("month_end"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    # The NULL code is a group of its own, so the cells are joined on a NULL-safe key.
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("__k", F.coalesce(F.col("product_code"), F.lit("\u0000"))).drop("product_code")

    cells = (
        grid.withColumn("__k", F.coalesce(F.col("product_code"), F.lit("\u0000")))
        .join(keyed(running_earned), ["__k", "month_end"], "left")
        .join(keyed(full), ["__k", "month_end"], "left")
        .join(keyed(claims), ["__k", "month_end"], "left")
    )
    w = Window.partitionBy("product_code").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    out = cells.select(
        "month_end",
        "product_code",
        (F.coalesce(F.col("__run"), zero) + F.coalesce(F.sum("__full").over(w), zero)).cast(MONEY).alias("earned_premium"),
        F.coalesce(F.sum("__claims").over(w), zero).cast(MONEY).alias("total_claims"),
        F.coalesce(F.sum("__nclaims").over(w), F.lit(0)).alias("__seen_claims"),
    )
    out = out.where(F.col("product_code").isNotNull() | (F.col("__seen_claims") > 0)).drop("__seen_claims")
    return out.withColumn("claim_ratio", ratio("total_claims", "earned_premium"))


# ---------------------------------------------------------------- customers


def customer_360(
    stg_customers: DataFrame, fct_policy_premium: DataFrame, fact_claims: DataFrame, offers: DataFrame
) -> DataFrame:
    """One summary row per staged customer: policies, premium, claims and offers.

    Each source is aggregated per customer on its own (partially, before the shuffle),
    then the small per-customer results are joined to the customer list.
    """
    zero = F.lit(0).cast(MONEY)
    pol = fct_policy_premium.groupBy("idd_cus_customer").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("amt_written_premium").cast(MONEY).alias("total_written_premium"),
        F.sum(F.col("amt_earned_premium").cast("decimal(18,2)")).cast(MONEY).alias("total_earned_premium"),
    )
    clm = (
        fact_claims.where(F.col("idd_cus_customer").isNotNull())
        .dropDuplicates(["idd_cus_customer", "claim_id"])
        .groupBy("idd_cus_customer")
        .agg(F.count_distinct("claim_id").alias("n_claims"), F.sum("amt_claim").cast(MONEY).alias("total_claims"))
    )
    off = (
        offers.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("idd_cus_customer"))
        .agg(F.count_distinct("offer_id").alias("n_offers"), F.max("offer_datetime").alias("last_offer_at"))
    )
    joined = (
        stg_customers.select("idd_cus_customer")
        .join(pol, "idd_cus_customer", "left")
        .join(clm, "idd_cus_customer", "left")
        .join(off, "idd_cus_customer", "left")
    )
    return joined.select(
        "idd_cus_customer",
        F.coalesce("n_policies", F.lit(0)).cast("long").alias("n_policies"),
        F.coalesce("total_written_premium", zero).alias("total_written_premium"),
        F.coalesce("total_earned_premium", zero).alias("total_earned_premium"),
        F.coalesce("n_claims", F.lit(0)).cast("long").alias("n_claims"),
        F.coalesce("total_claims", zero).alias("total_claims"),
        F.coalesce("n_offers", F.lit(0)).cast("long").alias("n_offers"),
        "last_offer_at",
    )


def normalized_name(c: str) -> Column:
    """Trim Unicode white space at both ends and lower-case (letters with marks stay distinct)."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """Customers registered more than once: same normalized first and last name and birth date.

    Group sizes and master ids are aggregated per match key and joined back, so a large
    group is reduced before the shuffle rather than windowed in one task.
    """
    keyed = customers.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull()
    ).select("customer_id", normalized_name("first_name").alias("__f"), normalized_name("last_name").alias("__l"), "birth_date")
    keys = ["__f", "__l", "birth_date"]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("customer_id").alias("master_customer_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    return keyed.join(groups, keys, "inner").select("customer_id", "master_customer_id", "group_size")
