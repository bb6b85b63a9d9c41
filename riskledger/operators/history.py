"""Policy history: version changes, SCD2 validity intervals and renewal chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions.expressions import as_date, month_start, utc_date
from riskledger.operators.components import connected_components
from riskledger.operators.sequences import next_value, running_extreme
from riskledger.operators.staging import latest_version

# Columns compared between consecutive versions, in ascending name order.
TRACKED_COLUMNS = sorted(
    [
        "customer_id",
        "product_code",
        "product_variant",
        "start_date",
        "end_date",
        "policy_status",
        "written_premium",
        "sum_insured",
        "currency",
        "sales_channel",
        "vehicles",
        "risks",
    ]
)


def versions(policies: DataFrame) -> DataFrame:
    """One raw row per (policy id, version): the latest loaded; NULL versions are dropped."""
    return latest_version(
        policies.where(F.col("policy_version").isNotNull()), ["policy_id", "policy_version"], ["loaded_at"]
    )


# Versions of one policy are split into buckets of this many version numbers, so even a
# policy with an enormous number of versions is scanned by many tasks.
VERSION_BUCKET = 1024


def with_next_version(v: DataFrame) -> DataFrame:
    """Adds ``__next``: the next higher version's row (number, load time, tracked columns).

    A two-level scan (see ``riskledger.operators.sequences``): versions are unique per
    policy after de-duplication, so ordering by the struct orders by version number.
    """
    packed = v.withColumn("__v", F.struct("policy_version", "loaded_at", *TRACKED_COLUMNS)).withColumn(
        "__vb", F.floor(F.col("policy_version") / F.lit(VERSION_BUCKET)).cast("long")
    )
    return next_value(packed, ["policy_id"], ["__v"], "__v", "__vb", "__next").drop("__v", "__vb")


def policy_version_changes(policies: DataFrame) -> DataFrame:
    """One row per pair of consecutive versions with the names of the columns that changed."""
    pairs = with_next_version(versions(policies)).where(F.col("__next").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__next.{c}")), F.lit(c)) for c in TRACKED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return pairs.select(
        "policy_id",
        F.col("policy_version").alias("from_version"),
        F.col("__next.policy_version").alias("to_version"),
        changed.alias("changed_columns"),
        (F.col("__next.written_premium") - F.col("written_premium")).cast("decimal(18,2)").alias("premium_change"),
    )


# What decides between the rows of a policy, in this order; later columns are of no use here.
TERMS = [
    "policy_version", "loaded_at", "customer_id", "product_code", "product_variant", "start_date", "end_date",
    "policy_status", "written_premium", "sum_insured",
]


def claims_with_terms_at_loss(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Each claim with the policy terms that were on file on the day of loss.

    ``claims`` holds one row per claim. Policy rows and claims are merged into one stream
    per policy, ordered by day, and a claim takes the greatest row loaded up to its day: a
    running maximum in two levels, so neither a policy with very many claims nor one with
    very many versions is paired up or gathered in one task. Claims without a policy id or
    date have no terms.
    """
    dated = F.col("policy_id").isNotNull() & F.col("claim_date").isNotNull()
    wanted = claims.select("claim_id", "policy_id", "claim_date", "claim_amount")
    loads = policies.select("policy_id", utc_date("loaded_at").alias("__day"), F.struct(*TERMS).alias("__row"))
    losses = wanted.where(dated).select("policy_id", F.col("claim_date").alias("__day"), F.struct(*wanted.columns).alias("__claim"))
    found = running_extreme(
        losses.unionByName(loads, allowMissingColumns=True),
        ["policy_id"],
        [F.col("__day"), F.col("__row").isNull()],
        {"__terms": F.col("__row")},
        "__day",
    ).where(F.col("__claim").isNotNull()).select("__claim.*", "__terms")
    rows = found.unionByName(wanted.where(~dated), allowMissingColumns=True)
    start, end, insured = (F.col(f"__terms.{c}") for c in ("start_date", "end_date", "sum_insured"))
    covered = F.coalesce((F.col("claim_date") >= start) & (end.isNull() | (F.col("claim_date") <= end)), F.lit(False))
    above = F.greatest(F.col("claim_amount") - insured, F.lit(0)).cast("decimal(18,2)")
    return rows.select(
        *wanted.columns,
        "__terms.policy_version",
        "__terms.start_date",
        "__terms.end_date",
        "__terms.sum_insured",
        F.when(F.col("__terms").isNotNull(), covered).alias("in_cover"),
        F.when(F.col("__terms").isNotNull() & F.col("claim_amount").isNotNull(), above).alias("amount_above_insured"),
    )


def policy_history_scd2(policies: DataFrame) -> DataFrame:
    """One row per policy version with its validity interval and a current flag."""
    v = with_next_version(versions(policies))
    return v.select(
        "policy_id",
        "policy_version",
        "customer_id",
        "product_code",
        "product_variant",
        "start_date",
        "end_date",
        "policy_status",
        "written_premium",
        F.col("loaded_at").alias("valid_from"),
        F.col("__next.loaded_at").alias("valid_to"),
        F.col("__next").isNull().alias("is_current"),
    )


# ---------------------------------------------------------------- renewal chains

GROUP = ["__cust", "__code", "__variant"]


def _day(c: Column) -> Column:
    """A date as its own bucket: monotone in date order, fine enough to split a fleet."""
    return c


def _renewal_policies(stg_policies: DataFrame) -> DataFrame:
    """Current policies that can take part in a renewal: customer, product and both dates set."""
    return stg_policies.where(
        F.col("idd_cus_customer").isNotNull()
        & F.col("product_code").isNotNull()
        & F.col("product_variant").isNotNull()
        & F.col("d_cov_start").isNotNull()
        & F.col("d_cov_end").isNotNull()
    ).select(
        F.col("idd_pol_policy").alias("__id"),
        F.col("idd_cus_customer").alias("__cust"),
        F.col("product_code").alias("__code"),
        F.col("product_variant").alias("__variant"),
        F.col("d_cov_start").alias("__s"),
        F.col("d_cov_end").alias("__e"),
    )


def _first_renewals(p: DataFrame, with_next: DataFrame, max_gap_days: int) -> DataFrame:
    """(src, dst): each policy and the first other policy starting inside its renewal window.

    The first start on or after end + 1 comes from a running minimum over the descending
    date order of merged end and start events; when that start is the policy's own
    (an inverted term), the next start after it is taken instead.
    """
    start_key = F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"))
    starts_type = with_next.schema["__sk"].dataType
    queries = p.select(*GROUP, "__id", "__e", (F.date_add("__e", 1)).alias("__d"), F.lit(1).alias("__kind"),
                       F.lit(None).cast(starts_type).alias("__v"))
    events = p.select(*GROUP, F.col("__id"), F.col("__e"), F.col("__s").alias("__d"), F.lit(0).alias("__kind"),
                      start_key.alias("__v"))
    firsts = running_extreme(
        queries.unionByName(events),
        GROUP,
        [F.col("__d").desc(), F.col("__kind").asc()],
        {"__first": F.col("__v")},
        _day(F.col("__d")),
        kind="min",
        bucket_descending=True,
    ).where(F.col("__kind") == 1)
    own_next = with_next.select(F.col("__id").alias("__self"), F.col("__nsk").alias("__self_next"))
    firsts = firsts.join(own_next, firsts["__id"] == own_next["__self"], "left")
    candidate = F.when(F.col("__first.id") == F.col("__id"), F.col("__self_next")).otherwise(F.col("__first"))
    first_links = firsts.select(F.col("__id").alias("src"), candidate.alias("__c"), "__e").where(
        F.col("__c").isNotNull() & (F.col("__c.s") <= F.date_add("__e", max_gap_days))
    ).select("src", F.col("__c.id").alias("dst"))
    return first_links


def renewal_links(stg_policies: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """A sparse set of (src, dst) links with the same connected components as renewals.

    Policy B renews A when they share customer and product and B starts 1 to
    ``max_gap_days`` days after A ends. The starts inside A's window form one run in
    start order, so instead of emitting every (A, B) pair (quadratic for a fleet that
    renews many policies at once) it suffices to link A to the first start in its window
    and to link consecutive starts whenever some policy's window covers both. All
    look-ups are running minima/maxima over date-ordered streams per (customer, product).
    """
    p = _renewal_policies(stg_policies)
    start_key = F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"))
    # Next start after each start (in (start, id) order), for the consecutive-start links
    # and for a policy whose own start is the first one inside its window.
    starts = p.select(*GROUP, "__id", "__s", "__e", start_key.alias("__sk"))
    with_next = next_value(starts, GROUP, [F.col("__s"), F.col("__id")], "__sk", _day(F.col("__s")), "__nsk")

    # (1) Each policy linked to the first start inside its window.
    first_links = _first_renewals(p, with_next, max_gap_days)

    # (2) Consecutive starts s_i, s_j are covered by one window when the latest end on or
    # before s_i - 1 is at least s_j - max_gap_days.
    ends = p.select(*GROUP, F.col("__e").alias("__d"), F.lit(0).alias("__kind"), F.col("__e").alias("__v"),
                    F.lit(None).cast("string").alias("__id"), F.lit(None).cast(starts.schema["__sk"].dataType).alias("__nsk"))
    asks = with_next.where(F.col("__nsk").isNotNull()).select(
        *GROUP, F.date_sub("__s", 1).alias("__d"), F.lit(1).alias("__kind"), F.lit(None).cast("date").alias("__v"),
        "__id", "__nsk",
    )
    covered = running_extreme(
        ends.unionByName(asks),
        GROUP,
        [F.col("__d").asc(), F.col("__kind").asc()],
        {"__last_end": F.col("__v")},
        _day(F.col("__d")),
        kind="max",
    ).where(F.col("__kind") == 1)
    run_links = covered.where(
        F.col("__last_end").isNotNull() & (F.col("__last_end") >= F.date_sub("__nsk.s", max_gap_days))
    ).select(F.col("__id").alias("src"), F.col("__nsk.id").alias("dst"))
    return first_links.unionByName(run_links).where(F.col("src") != F.col("dst"))


def renewal_chains(spark: SparkSession, stg_policies: DataFrame, max_gap_days: int = 31) -> DataFrame:
    """Policies in renewal chains of two or more, with chain id (smallest id) and size."""
    labels = connected_components(spark, renewal_links(stg_policies, max_gap_days))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("idd_pol_policy"), F.col("label").alias("chain_id"), "chain_size"
    )



def retention(stg_policies: DataFrame, as_of, max_gap_days: int = 31) -> DataFrame:
    """Share of expiring policies renewed, per sales channel, product code and expiry month.

    A policy expires in the month of its end date and counts once its renewal window has
    closed (end + ``max_gap_days`` on or before ``as_of``); it is renewed when another
    policy of the same customer, code and variant starts inside that window, the same
    link ``renewal_chains`` uses.
    """
    p = _renewal_policies(stg_policies)
    start_key = F.struct(F.col("__s").alias("s"), F.col("__id").alias("id"))
    starts = p.select(*GROUP, "__id", "__s", "__e", start_key.alias("__sk"))
    with_next = next_value(starts, GROUP, [F.col("__s"), F.col("__id")], "__sk", _day(F.col("__s")), "__nsk")
    renewed = _first_renewals(p, with_next, max_gap_days).select(F.col("src").alias("idd_pol_policy")).distinct()
    closed = stg_policies.where(
        F.col("d_cov_end").isNotNull() & (F.date_add("d_cov_end", max_gap_days) <= as_date(as_of))
    ).select("idd_pol_policy", "sales_channel", "product_code", month_start("d_cov_end").alias("expiry_month"))
    flagged = closed.join(renewed.withColumn("__renewed", F.lit(1)), "idd_pol_policy", "left")
    return (
        flagged.groupBy("sales_channel", "product_code", "expiry_month")
        .agg(F.count(F.lit(1)).alias("n_expiring"), F.count("__renewed").alias("n_renewed"))
        .withColumn("retention_rate", F.col("n_renewed").cast("double") / F.col("n_expiring").cast("double"))
    )
