"""Headline figures (written, earned, claims, claim ratio) over the two-fact star.

The premium fact and the claim fact are never joined to each other: each is reduced on
its own to the requested grouping, the two small results are stacked and summed again.
This keeps every fact row counted exactly once at any grain and avoids the
policy x claim fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.functions.expressions import product_key, ratio
from riskledger.operators.facts import fct_policy_premium

MONEY = "decimal(38,2)"
MEASURES = ["total_written_premium", "total_earned_premium", "total_claims", "claim_ratio"]


@dataclass(frozen=True)
class Star:
    """Premium and claim fact rows, each carrying the attributes a report slices by.

    Possible attributes: ``product_code``, ``product_variant``, ``sales_channel`` and
    ``underwriting_year`` (start year of the current policy), ``key_product_code`` (the
    code behind the fact's product key, NULL when the key is NULL), ``city`` and
    ``age_group`` (of the customer; NULL when unknown).
    """

    premiums: DataFrame
    claims: DataFrame


CUSTOMER_ATTRIBUTES = ("city", "age_group")
POLICY_ATTRIBUTES = ("product_code", "product_variant", "sales_channel", "underwriting_year", "key_product_code")


def _policy_attribute(name: str) -> Column:
    if name == "underwriting_year":
        return F.year("d_cov_start").alias(name)
    if name == "key_product_code":
        has_key = product_key("product_code", "product_variant").isNotNull()
        return F.when(has_key, F.col("product_code")).alias(name)
    return F.col(name)


def build_star(
    stg_policies: DataFrame,
    stg_claims: DataFrame,
    dim_customers: DataFrame,
    as_of,
    attributes: Sequence[str] = (*POLICY_ATTRIBUTES, *CUSTOMER_ATTRIBUTES),
) -> Star:
    """Both facts with the named attributes; nothing is joined that none of them needs.

    Premium rows carry their policy's attributes from the policy row itself. Claims look
    their policy up only for an attribute of it or of its customer.
    """
    unknown = set(attributes) - {*POLICY_ATTRIBUTES, *CUSTOMER_ATTRIBUTES}
    if unknown:
        raise ValueError(f"unknown attributes {sorted(unknown)}")
    of_policy = [_policy_attribute(name) for name in POLICY_ATTRIBUTES if name in attributes]
    of_customer = [name for name in CUSTOMER_ATTRIBUTES if name in attributes]

    premiums = fct_policy_premium(stg_policies, as_of, *of_policy)
    claims = stg_claims
    if of_policy or of_customer:
        claims = claims.join(stg_policies.select("idd_pol_policy", "idd_cus_customer", *of_policy), "idd_pol_policy", "left")
    if of_customer:
        customers = dim_customers.select("idd_cus_customer", *of_customer)
        premiums = premiums.join(customers, "idd_cus_customer", "left")
        claims = claims.join(customers, "idd_cus_customer", "left")
    return Star(premiums=premiums, claims=claims)


def _stacked(star: Star, by: Sequence[str]) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    p = star.premiums.groupBy(*by).agg(
        F.sum("amt_written_premium").cast(MONEY).alias("w"),
        F.sum(F.col("amt_earned_premium").cast("decimal(18,2)")).cast(MONEY).alias("e"),
        F.count(F.lit(1)).alias("np"),
    ).select(*by, "w", "e", zero.alias("c"), "np", F.lit(0).cast("long").alias("nc"))
    c = star.claims.groupBy(*by).agg(
        F.sum("amt_claim").cast(MONEY).alias("c"),
        F.count(F.lit(1)).alias("nc"),
    ).select(*by, zero.alias("w"), zero.alias("e"), "c", F.lit(0).cast("long").alias("np"), "nc")
    return p.unionByName(c)


def _finish(df: DataFrame, leading: Sequence[str]) -> DataFrame:
    zero = F.lit(0).cast(MONEY)
    return df.select(
        *leading,
        F.coalesce("w", zero).cast(MONEY).alias("total_written_premium"),
        F.coalesce("e", zero).cast(MONEY).alias("total_earned_premium"),
        F.coalesce("c", zero).cast(MONEY).alias("total_claims"),
        ratio(F.coalesce("c", zero), F.coalesce("e", zero)).alias("claim_ratio"),
    )


def _sum_stacked(stacked: DataFrame, by: Sequence[str]) -> DataFrame:
    return stacked.groupBy(*by).agg(
        F.sum("w").alias("w"), F.sum("e").alias("e"), F.sum("c").alias("c"),
        F.sum("np").alias("np"), F.sum("nc").alias("nc"),
    )


def measures(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """The four headline figures per ``by`` group (one row when ``by`` is empty).

    A group exists when either fact has a row in it; NULL is a group of its own. The
    claim ratio is a ratio of sums, unrounded, NULL when earned premium is zero.
    """
    summed = _sum_stacked(_stacked(star, by), by)
    return _finish(summed, list(by))


def kpi_totals(star: Star) -> DataFrame:
    return measures(star, ())


def slice_star(
    star: Star,
    policies: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
    age_groups: Sequence[str] | None = None,
    product_codes: Sequence[str] | None = None,
) -> Star:
    """Keep fact rows whose attributes are in every given list (AND across, OR within).

    A NULL or unmatched attribute fails an active list. The lists are report slicer
    selections, so they are inlined as ``IN`` predicates that Spark pushes below the
    attribute joins.
    """
    conds = []
    if policies is not None:
        conds.append(F.col("idd_pol_policy").isin(list(policies)))
    if cities is not None:
        conds.append(F.col("city").isin(list(cities)))
    if age_groups is not None:
        conds.append(F.col("age_group").isin(list(age_groups)))
    if product_codes is not None:
        conds.append(F.col("key_product_code").isin(list(product_codes)))
    if not conds:
        return star
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    keep = F.coalesce(cond, F.lit(False))
    return Star(premiums=star.premiums.where(keep), claims=star.claims.where(keep))


def by_age_group(star: Star) -> DataFrame:
    """Per customer age band: policy and claim row counts, sums and claim ratio."""
    summed = _sum_stacked(_stacked(star, ["age_group"]), ["age_group"])
    out = _finish(summed, ["age_group", "np", "nc"])
    return out.select(
        "age_group",
        F.col("np").cast("long").alias("n_policies"),
        F.col("nc").cast("long").alias("n_claim_rows"),
        *MEASURES,
    )


def rollup_by_product(star: Star) -> DataFrame:
    """Rows for each (code, variant), each code and the grand total, labelled by level.

    Facts are first reduced to (code, variant); the rollup then runs over that small
    result, using ``grouping_id`` to tell a rolled-up column from a NULL value.
    """
    fine = _sum_stacked(_stacked(star, ["product_code", "product_variant"]), ["product_code", "product_variant"])
    rolled = fine.rollup("product_code", "product_variant").agg(
        F.sum("w").alias("w"), F.sum("e").alias("e"), F.sum("c").alias("c"), F.grouping_id().alias("__gid")
    )
    level = F.when(F.col("__gid") == 0, "variant").when(F.col("__gid") == 1, "code").otherwise("total")
    return _finish(rolled.withColumn("grouping_level", level), ["grouping_level", "product_code", "product_variant"])


def cube_city_age_product(star: Star) -> DataFrame:
    """Figures for every subset of (city, age_group, product_code), subtotals included."""
    dims = ["city", "age_group", "product_code"]
    fine = _sum_stacked(_stacked(star, dims), dims)
    cubed = fine.cube(*dims).agg(
        F.sum("w").alias("w"), F.sum("e").alias("e"), F.sum("c").alias("c"), F.grouping_id().alias("__gid")
    )
    # grouping_id has bit (n-1-i) set when dims[i] is rolled up.
    names = [F.when((F.col("__gid").bitwiseAND(1 << (len(dims) - 1 - i))) == 0, F.lit(d)) for i, d in enumerate(dims)]
    grouped_by = F.concat_ws(",", *names)
    return _finish(cubed.withColumn("grouped_by", grouped_by), ["grouped_by", *dims])


def exposure_counts(current_policies: DataFrame, rules: DataFrame) -> DataFrame:
    """Exposure per product code by its counting rule: vehicles, risks or policies.

    ``current_policies`` holds one raw row per policy id (with ``vehicles`` and
    ``risks``). Codes without a rule count policies; a NULL quantity adds 0. The rule
    table has one row per product, so Spark broadcasts it after measuring it.
    """
    r = rules.select(F.col("product_code").alias("__rule_code"), "count_rule")
    joined = current_policies.join(r, current_policies["product_code"] == r["__rule_code"], "left")
    rule = F.coalesce(F.col("count_rule"), F.lit("policies"))
    unit = (
        F.when(rule == "vehicles", F.coalesce(F.col("vehicles"), F.lit(0)))
        .when(rule == "risks", F.coalesce(F.col("risks"), F.lit(0)))
        .otherwise(F.lit(1))
    ).cast("long")
    return (
        joined.withColumn("count_rule", rule)
        .groupBy("product_code", "count_rule")
        .agg(F.sum(unit).alias("exposure_count"), F.count(F.lit(1)).alias("n_policies"))
        .select("product_code", "count_rule", "exposure_count", "n_policies")
    )
