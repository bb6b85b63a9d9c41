"""The seventeen declared data tests on the staged and reporting models.

Rules are declared as data (``RULES``) and evaluated by the generic checks of
``riskledger.operators.quality``; ``run_rules`` reduces each rule to one failure count.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import valuation_date
from riskledger.operators import quality
from riskledger.plans.warehouse import build_models, staged_models
from riskledger.sources.raw import RawTables


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str
    values: tuple[str, ...] = field(default=())
    parent_model: str = ""
    parent_column: str = ""


# Accepted codes for the customer attributes with a fixed vocabulary.
ACCEPTED_GENDERS = ("M", "F")
ACCEPTED_SEGMENTS = ("Retail", "SME", "Corporate")

NOT_NULL_RULES = [
    Rule("stg_customers", "idd_cus_customer", "not_null"),
    Rule("stg_policies", "idd_pol_policy", "not_null"),
    Rule("stg_policies", "idd_cus_customer", "not_null"),
    Rule("stg_claims", "claim_id", "not_null"),
    Rule("dim_customers", "idd_cus_customer", "not_null"),
    Rule("dim_products", "idd_prd_product", "not_null"),
]
UNIQUE_RULES = [
    Rule("stg_customers", "idd_cus_customer", "unique"),
    Rule("stg_policies", "idd_pol_policy", "unique"),
    Rule("stg_claims", "claim_id", "unique"),
    Rule("dim_customers", "idd_cus_customer", "unique"),
    Rule("dim_products", "idd_prd_product", "unique"),
]
ACCEPTED_RULES = [
    Rule("stg_customers", "gender", "accepted_values", ACCEPTED_GENDERS),
    Rule("stg_customers", "segment", "accepted_values", ACCEPTED_SEGMENTS),
]
RELATIONSHIP_RULES = [
    Rule("stg_policies", "idd_cus_customer", "relationships", (), "stg_customers", "idd_cus_customer"),
    Rule("stg_claims", "idd_pol_policy", "relationships", (), "stg_policies", "idd_pol_policy"),
    Rule("fact_claims", "idd_cus_customer", "relationships", (), "dim_customers", "idd_cus_customer"),
]
EXPRESSION_RULES = [Rule("dim_customers", "age_years", "expression_is_true")]
RULES = NOT_NULL_RULES + UNIQUE_RULES + ACCEPTED_RULES + RELATIONSHIP_RULES + EXPRESSION_RULES


def _models(spark: SparkSession, base: str, as_of=None) -> dict[str, DataFrame]:
    return build_models(RawTables.load(spark, base), valuation_date(spark, as_of)).as_dict()


def not_null_counts(models: dict[str, DataFrame]) -> DataFrame:
    """One row per not-null rule with its NULL row count (0 included).

    Rules on the same model share one aggregate (one scan of the model), whose single
    result row is then unpivoted into one row per rule.
    """
    parts = []
    for model in dict.fromkeys(r.model for r in NOT_NULL_RULES):
        columns = [r.column for r in NOT_NULL_RULES if r.model == model]
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
        )
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                      for i, c in enumerate(columns)])
        )
        parts.append(counts.select(pairs.alias("p")).select(
            F.lit(model).alias("model"), "p.column_name", F.col("p.null_rows").cast("long").alias("null_rows")
        ))
    return _union(parts)


def _with_rule(df: DataFrame, r: Rule) -> DataFrame:
    return df.select(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), "value", "n_records")


def unique_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([_with_rule(quality.unique(models[r.model], r.column), r) for r in UNIQUE_RULES])


def accepted_value_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [_with_rule(quality.accepted_values(models[r.model], r.column, r.values), r) for r in ACCEPTED_RULES]
    )


def relationship_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            _with_rule(
                quality.relationships(models[r.model], r.column, models[r.parent_model], r.parent_column), r
            )
            for r in RELATIONSHIP_RULES
        ]
    )


def negative_ages(models: dict[str, DataFrame]) -> DataFrame:
    dim = models["dim_customers"]
    return quality.expression_is_true(dim, F.col("age_years") >= 0).select(
        "idd_cus_customer", "d_birth_date", "age_years"
    )


def _failure_counts(totals: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule from a single row whose columns f0, f1, ... count the rules' failures."""
    rows = F.array(*[
        F.struct(
            F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
            F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("long").alias("failures"),
        )
        for i, r in enumerate(rules)
    ])
    return totals.select(F.inline(rows))


def _key_and_row_failures(model: DataFrame, key: Rule) -> DataFrame:
    """Failures of a model's unique key and of its row-level rules, counted in one pass.

    Rows are first reduced per key value, which every task does for its own rows before the shuffle.
    """
    rows = [r for r in NOT_NULL_RULES + EXPRESSION_RULES if r.model == key.model]
    fails = [F.col(r.column).isNull() if r.rule == "not_null" else F.col(r.column) < 0 for r in rows]
    per_value = model.groupBy(F.col(key.column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(fail).alias(f"n{i}") for i, fail in enumerate(fails, 1)]
    )
    repeated = F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("f0")
    totals = per_value.agg(repeated, *[F.sum(f"n{i}").alias(f"f{i}") for i in range(1, len(rows) + 1)])
    return _failure_counts(totals, [key, *rows])


def _unaccepted_counts(model: DataFrame, rules: list[Rule]) -> DataFrame:
    """How many different values outside the accepted ones each of a model's columns has, in one pass."""
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(~F.col(r.column).isin(list(r.values)), F.col(r.column)).alias("value"))
        for i, r in enumerate(rules)
    ])
    bad = model.select(F.inline(cells)).where(F.col("value").isNotNull()).distinct()
    return _failure_counts(bad.agg(*[F.count_if(F.col("i") == i).alias(f"f{i}") for i in range(len(rules))]), rules)


def run_rules(models: dict[str, DataFrame]) -> DataFrame:
    """Seventeen rows: model, column_name, rule, failures, passed.

    Rules of one model share its passes; only relationships, which join two models, have their own.
    """
    parts = [_key_and_row_failures(models[r.model], r) for r in UNIQUE_RULES]
    for model in dict.fromkeys(r.model for r in ACCEPTED_RULES):
        parts.append(_unaccepted_counts(models[model], [r for r in ACCEPTED_RULES if r.model == model]))
    for r in RELATIONSHIP_RULES:
        bad = quality.relationships(models[r.model], r.column, models[r.parent_model], r.parent_column)
        parts.append(_failure_counts(bad.agg(F.sum("n_records").alias("f0")), [r]))
    return _union(parts).withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return not_null_counts(_models(spark, base, as_of))


def check_unique(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return unique_violations(_models(spark, base, as_of))


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables.load(spark, base)
    return accepted_value_violations(staged_models(raw))


def check_relationships(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return relationship_violations(_models(spark, base, as_of))


def check_age_nonnegative(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return negative_ages(_models(spark, base, as_of))


def check_suite(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return run_rules(_models(spark, base, as_of))


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_age_nonnegative",
    "check_suite",
]
