"""Cover over time: days insured twice, and how long customers stay insured.

Both sweep over the days on which terms begin or end instead of comparing terms with each
other. A customer's days are scanned in buckets, so one with very many policies is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.expressions import as_date
from riskledger.operators.sequences import next_value, running_extreme, running_sum

FOREVER = "9999-12-31"


def _with_month(days: DataFrame) -> DataFrame:
    return days.withColumn("month", F.trunc("day", "month"))


def double_insured_days(policies: DataFrame, as_of) -> DataFrame:
    """Customers who hold several policies for one product at once, and on how many days.

    A term covers the days from its start to its end, both included, and none after
    ``as_of``; an open term runs on until then. A day counts once, however many policies
    cover it. The product is code and variant, a NULL variant being one of its own.
    """
    last = F.least(F.coalesce("d_cov_end", as_date(as_of)), as_date(as_of))
    terms = policies.select(
        F.struct("idd_cus_customer", "product_code", "product_variant").alias("held"),
        F.col("d_cov_start").alias("first"), last.alias("last"),
    ).where("first <= last")
    step = lambda day, by: F.struct(day.alias("day"), F.lit(by).alias("step"))
    steps = terms.select("held", F.inline(F.array(step(F.col("first"), 1), step(F.date_add("last", 1), -1))))
    changes = _with_month(steps.groupBy("held", "day").agg(F.sum("step").alias("step")))
    counted = running_sum(changes, ["held"], [F.col("day")], {"policies": F.col("step")}, "month")
    spans = next_value(counted, ["held"], ["day"], "day", "month", "until").where("policies > 1")
    return spans.groupBy("held").agg(
        F.sum(F.datediff("until", "day")).cast("long").alias("double_days"), F.min("day").alias("first_day"),
        F.date_sub(F.max("until"), 1).alias("last_day"), F.max("policies").cast("long").alias("most_policies"),
    ).select("held.*", "double_days", "first_day", "last_day", "most_policies")


def cover_stretches(policies: DataFrame, as_of, max_gap_days: int = 31) -> DataFrame:
    """Unbroken stretches of cover per customer and product code, renewals included.

    A term that starts at most ``max_gap_days`` after the latest end so far continues a
    stretch. Gives product_code, the sales_channel of the stretch's first term (of several the
    smallest policy id), its length in days up to ``as_of``, and whether it has ended.
    """
    end = F.coalesce("d_cov_end", F.lit(FOREVER).cast("date"))
    terms = policies.where((F.col("d_cov_start") <= as_date(as_of)) & (end >= F.col("d_cov_start"))).select(
        F.struct("idd_cus_customer", "product_code").alias("held"), F.col("d_cov_start").alias("first"), end.alias("last"),
        F.struct("idd_pol_policy", "sales_channel").alias("term"))
    event = lambda day, opened, last, term: F.struct(
        day.alias("day"), F.lit(int(opened)).alias("opened"), F.lit(int(not opened)).alias("closed"), last.alias("last"), term.alias("term"))
    opened = event(F.col("first"), True, F.col("last"), F.col("term"))
    lapsed = F.date_add(F.least("last", F.date_sub(F.lit(FOREVER).cast("date"), max_gap_days + 1)), max_gap_days + 1)
    closed = event(lapsed, False, F.lit(None).cast("date"), F.lit(None).cast(terms.schema["term"].dataType))
    days = _with_month(terms.select("held", F.inline(F.array(opened, closed))).groupBy("held", "day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.max("last").alias("last"), F.min("term").alias("term")))
    running = running_sum(days, ["held"], [F.col("day")], {"live": F.col("opened") - F.col("closed")}, "month")
    # Terms that have lapsed by a day no longer count when others begin on it.
    begins = F.when((F.col("opened") > 0) & (F.col("live") == F.col("opened")), F.col("day"))
    numbered = running_extreme(running, ["held"], [F.col("day")], {"stretch": begins}, "month").where("opened > 0")
    stretches = numbered.groupBy("held", "stretch").agg(F.max("last").alias("last"), F.min_by("term", "day").alias("term"))
    return stretches.select(
        "held.product_code", "term.sales_channel",
        (F.datediff(F.least("last", as_date(as_of)), "stretch") + 1).cast("long").alias("days"),
        (F.datediff(as_date(as_of), "last") >= max_gap_days).alias("ended"),
    )


def survival(stretches: DataFrame) -> DataFrame:
    """Share of stretches that last longer than each length at which one ended (Kaplan-Meier).

    Stretches that still run count as long as they have been observed. The windows run over
    one row per length, so their size is bounded by days and not by customers.
    """
    group = ["product_code", "sales_channel"]
    lengths = stretches.groupBy(*group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    longer = Window.partitionBy(*group).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy(*group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer))
    lasting = F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(shorter)
    return at_risk.withColumn("share_lasting", lasting).where("n_ended > 0").select(
        *group, "days", "n_at_risk", "n_ended", "share_lasting")
