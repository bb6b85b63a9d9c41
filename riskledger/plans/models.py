"""Claim frequency and severity by product and customer age band, and how price moves quotes to policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import new_work_dir, valuation_date
from riskledger.functions.expressions import as_date
from riskledger.operators import dimensions, facts, glm, logistic, staging
from riskledger.operators import offers as offer_ops
from riskledger.sources.raw import read_raw

FACTORS = ["product", "age_group"]
# Factor level for policies whose customer is missing from the customer dimension.
MISSING_CUSTOMER = "Missing"


def _factors(spark: SparkSession, base: str, as_of):
    policies = staging.stg_policies(read_raw(spark, base, "policies"))
    customers = dimensions.dim_customers(staging.stg_customers(read_raw(spark, base, "customers")), as_of)
    per_policy = policies.join(customers.select("idd_cus_customer", "age_group"), "idd_cus_customer", "left").select(
        "idd_pol_policy",
        F.concat_ws("|", F.coalesce("product_code", F.lit("")), F.coalesce("product_variant", F.lit(""))).alias(
            "product"
        ),
        F.coalesce("age_group", F.lit(MISSING_CUSTOMER)).alias("age_group"),
    )
    return policies, per_policy


def frequency_rows(spark: SparkSession, base: str, as_of) -> DataFrame:
    """Per policy with positive term and elapsed days: exposure in years and claim count."""
    policies, per_policy = _factors(spark, base, as_of)
    fct = facts.fct_policy_premium(policies, as_of).where(
        (F.col("cov_days_total") > 0) & (F.col("cov_days_elapsed") > 0)
    )
    claims = facts.fact_claims(staging.stg_claims(read_raw(spark, base, "claims")), policies)
    window = fct.select("idd_pol_policy", "d_cov_start", "d_cov_end")
    counted = (
        claims.join(window, "idd_pol_policy", "inner")
        .where(
            (F.col("d_claim_date") >= F.col("d_cov_start"))
            & (F.col("d_claim_date") <= F.least(F.col("d_cov_end"), as_date(as_of)))
        )
        .groupBy("idd_pol_policy")
        .agg(F.count_distinct("claim_id").alias("y"))
    )
    return (
        fct.select("idd_pol_policy", (F.col("cov_days_elapsed") / F.lit(365.25)).alias("exposure"))
        .join(counted, "idd_pol_policy", "left")
        .join(per_policy, "idd_pol_policy", "inner")
        .select(*FACTORS, "exposure", F.coalesce("y", F.lit(0)).alias("y"))
    )


def severity_rows(spark: SparkSession, base: str, as_of) -> DataFrame:
    """One row per distinct positive claim on a known policy: its amount and factors."""
    policies, per_policy = _factors(spark, base, as_of)
    claims = facts.fact_claims(staging.stg_claims(read_raw(spark, base, "claims")), policies)
    positive = claims.where(F.col("amt_claim") > 0).dropDuplicates(["claim_id"])
    return positive.join(per_policy, "idd_pol_policy", "inner").select(*FACTORS, F.col("amt_claim").alias("y"))


def _coefficient_lookup(coefficients: DataFrame, factor: str):
    """Map from a factor's levels to coefficients (levels without a term get 0: the reference)."""
    pairs = [
        (r["term"].split("=", 1)[1], r["coefficient"])
        for r in coefficients.collect()
        if r["term"].startswith(f"{factor}=")
    ]
    if not pairs:
        return lambda level: F.lit(0.0)
    mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return lambda level: F.coalesce(mapping[level], F.lit(0.0))


def _intercept(coefficients: DataFrame) -> float:
    return next(r["coefficient"] for r in coefficients.collect() if r["term"] == "intercept")


def premium_adequacy_by_segment(spark: SparkSession, base: str, as_of=None, penalty: float = 0.001) -> DataFrame:
    """Earned premium against the losses the rating models expect, per customer segment and product code.

    Both models are fitted as in ``claim_frequency_glm`` and ``claim_severity_glm``; each
    policy's expected loss is its expected claim count (exposure x frequency) times the
    expected severity of its cell. Coefficient tables have one row per factor level and
    are applied as literal maps inside Spark expressions.
    """
    as_of = valuation_date(spark, as_of)
    freq = glm.poisson_glm(spark, frequency_rows(spark, base, as_of), FACTORS, "y", "exposure", penalty)
    sev = glm.gamma_glm(spark, severity_rows(spark, base, as_of), FACTORS, "y", penalty)
    f_prod, f_age = _coefficient_lookup(freq, "product"), _coefficient_lookup(freq, "age_group")
    s_prod, s_age = _coefficient_lookup(sev, "product"), _coefficient_lookup(sev, "age_group")
    f0, s0 = _intercept(freq), _intercept(sev)

    policies, per_policy = _factors(spark, base, as_of)
    customers = staging.stg_customers(read_raw(spark, base, "customers")).select("idd_cus_customer", "segment")
    fct = facts.fct_policy_premium(policies, as_of).where(
        (F.col("cov_days_total") > 0) & (F.col("cov_days_elapsed") > 0)
    )
    rows = (
        fct.join(per_policy, "idd_pol_policy", "inner")
        .join(policies.select("idd_pol_policy", "product_code"), "idd_pol_policy", "inner")
        .join(customers, "idd_cus_customer", "left")
    )
    exposure = F.col("cov_days_elapsed") / F.lit(365.25)
    frequency = F.exp(F.lit(f0) + f_prod(F.col("product")) + f_age(F.col("age_group")))
    severity = F.exp(F.lit(s0) + s_prod(F.col("product")) + s_age(F.col("age_group")))
    scored = rows.select(
        F.coalesce("segment", F.lit(MISSING_CUSTOMER)).alias("segment"),
        "product_code",
        F.col("amt_earned_premium").cast("decimal(18,2)").alias("earned"),
        (exposure * frequency * severity).alias("expected_loss"),
    )
    return scored.groupBy("segment", "product_code").agg(
        F.count(F.lit(1)).alias("n_policies"),
        F.sum("earned").cast("decimal(38,2)").alias("earned_premium"),
        F.sum("expected_loss").alias("expected_loss"),
    ).withColumn(
        "adequacy_ratio",
        F.when(F.col("expected_loss") > 0, F.col("earned_premium").cast("double") / F.col("expected_loss")),
    )


def claim_frequency_glm(spark: SparkSession, base: str, as_of=None, penalty: float = 0.001) -> DataFrame:
    rows = frequency_rows(spark, base, valuation_date(spark, as_of))
    return glm.poisson_glm(spark, rows, FACTORS, "y", "exposure", penalty)


def claim_severity_glm(spark: SparkSession, base: str, as_of=None, penalty: float = 0.001) -> DataFrame:
    rows = severity_rows(spark, base, valuation_date(spark, as_of))
    return glm.gamma_glm(spark, rows, FACTORS, "y", penalty)


def quote_rows(offers: DataFrame, stg_policies: DataFrame, window_days: int = 30) -> DataFrame:
    """Per priced quote: ``y`` (1 when a policy followed), relative log price, product and source.

    The price is set against the mean quote for the same coverage.
    """
    judged = offer_ops.with_conversion(
        offers.select("offer_id", "customer_id", "product_code", "product_variant", "offer_datetime",
                      "premium_offered", "sales_source", "coverage_hash")
        .where(F.col("coverage_hash").isNotNull() & (F.col("premium_offered") > 0)),
        stg_policies, window_days,
    )
    usual = judged.groupBy("coverage_hash").agg(
        (F.sum("premium_offered").cast("double") / F.count(F.lit(1))).alias("usual")
    )
    return judged.join(usual, "coverage_hash").select(
        F.col("converts").cast("int").alias("y"),
        F.log(F.col("premium_offered").cast("double") / F.col("usual")).alias("price"),
        F.coalesce("product_code", F.lit("")).alias("product"),
        F.coalesce("sales_source", F.lit("")).alias("source"),
    )


def quote_conversion_model(spark: SparkSession, base: str, window_days: int = 30, penalty: float = 0.1) -> DataFrame:
    """How a quote's chance of becoming a policy depends on its price, product and sales source."""
    policies = staging.stg_policies(read_raw(spark, base, "policies"))
    path = new_work_dir(spark, "quotes")
    quote_rows(read_raw(spark, base, "offers"), policies, window_days).write.parquet(path)
    fitted = logistic.fit(spark.read.parquet(path), "price", ["product", "source"], penalty)
    return glm.coefficients(spark, fitted)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "claim_frequency_glm",
    "claim_severity_glm",
    "premium_adequacy_by_segment",
    "quote_conversion_model",
]
