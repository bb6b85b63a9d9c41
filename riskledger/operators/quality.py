"""Data-quality operators: audits of the raw extracts and the declared model tests.

Every check returns the offending rows (or per-value counts) as a DataFrame; nothing
raises on findings and nothing is collected to the driver. Audits run on raw rows,
every policy version included; model tests run on the staged and reporting models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.expressions import age_years, as_date, col_or_name

# ---------------------------------------------------------------- raw-data audits


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows, the first occurrence included.

    Key counts are aggregated (partially, before the shuffle) and joined back, so a key
    held by a very large number of rows is counted without gathering its rows in a task.
    """
    repeated = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .drop("__n")
    )
    cond = [df[k].eqNullSafe(repeated[k]) for k in keys]
    return df.join(repeated, cond, "left_semi")


def inverted_periods(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows whose period ends strictly before it starts; equal or NULL dates pass."""
    return df.where(F.col(end) < F.col(start))


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key exactly (NULL matches a NULL parent key)."""
    keys = parent.select(F.col(parent_key).alias("__pk")).distinct()
    return child.join(keys, child[child_key].eqNullSafe(keys["__pk"]), "left_anti")


def claims_outside_coverage(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims dated before the start or after the end of a policy row with their policy id.

    One row per (claim row, policy row) pair that does not cover the claim, so a claim
    appears once per version or repeat of its policy. Orphans and NULL dates never
    qualify, which makes this an inner equi-join with a residual date filter.
    """
    p = policies.select(
        F.col("policy_id").alias("__pid"), F.col("start_date"), F.col("end_date")
    ).where(F.col("__pid").isNotNull())
    joined = claims.join(p, claims["policy_id"] == p["__pid"], "inner")
    outside = (F.col("claim_date") < F.col("start_date")) | (F.col("claim_date") > F.col("end_date"))
    return joined.where(outside).select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "start_date", "end_date"
    )


def claims_outside_latest_coverage(claims: DataFrame, stg_policies: DataFrame) -> DataFrame:
    """As ``claims_outside_coverage`` against the current version only: at most once per claim row."""
    current = stg_policies.select(
        F.col("idd_pol_policy").alias("policy_id"),
        F.col("d_cov_start").alias("start_date"),
        F.col("d_cov_end").alias("end_date"),
    )
    renamed = current.withColumnRenamed("policy_id", "__pid")
    joined = claims.join(renamed, claims["policy_id"] == renamed["__pid"], "inner")
    outside = (F.col("claim_date") < F.col("start_date")) | (F.col("claim_date") > F.col("end_date"))
    return joined.where(outside).select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "start_date", "end_date"
    )


def missing_values(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def implausible_birth_dates(customers: DataFrame, as_of, max_age: int = 120) -> DataFrame:
    """Customers born after ``as_of`` ('future') or older than ``max_age`` ('too_old')."""
    age = age_years("birth_date", as_of)
    reason = F.when(F.col("birth_date") > as_date(as_of), F.lit("future")).when(age > max_age, F.lit("too_old"))
    return (
        customers.where(F.col("birth_date").isNotNull())
        .select("customer_id", "birth_date", age.alias("age_years"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


AUDIT_LABELS = [
    "Duplicate policy_id rows",
    "Policies with end_date < start_date",
    "Claims with unknown policy_id",
    "Claims outside policy coverage window",
    "Customers with missing birth_date",
]


@dataclass(frozen=True)
class AuditFindings:
    """The five raw-data findings, each as the DataFrame of offending rows."""

    duplicate_policies: DataFrame
    inverted_periods: DataFrame
    orphan_claims: DataFrame
    claims_outside_coverage: DataFrame
    missing_birth_dates: DataFrame

    def labelled(self) -> list[tuple[str, DataFrame]]:
        frames = [
            self.duplicate_policies,
            self.inverted_periods,
            self.orphan_claims,
            self.claims_outside_coverage,
            self.missing_birth_dates,
        ]
        return list(zip(AUDIT_LABELS, frames))


def audit_findings(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> AuditFindings:
    return AuditFindings(
        duplicate_policies=duplicate_rows(policies, ["policy_id"]),
        inverted_periods=inverted_periods(policies),
        orphan_claims=orphans(claims, policies, "policy_id", "policy_id"),
        claims_outside_coverage=claims_outside_coverage(claims, policies),
        missing_birth_dates=missing_values(customers, "birth_date"),
    )


def audit_summary(findings: AuditFindings) -> DataFrame:
    """Exactly five labelled counts, zeros included (a global aggregate always yields a row)."""
    parts = [
        frame.agg(F.count(F.lit(1)).alias("failing_rows")).select(F.lit(label).alias("check"), "failing_rows")
        for label, frame in findings.labelled()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order (ascending, NULLs last) with 1-based ``position``.

    ``orderBy(...).limit(n)`` is planned as a top-n per task followed by a final top-n, so
    only n rows per task ever move; positions are numbered over those n rows.
    """
    cols = [col_or_name(c).asc_nulls_last() for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*cols)).cast("int"))


def audit_examples(findings: AuditFindings, n: int = 10) -> DataFrame:
    """First ``n`` duplicate-policy rows and claims-outside-coverage rows in a fixed order."""
    dup = findings.duplicate_policies
    dup_order = ["policy_id", "policy_version", "loaded_at"] + [
        c for c in dup.columns if c not in ("policy_id", "policy_version", "loaded_at")
    ]
    dups = first_rows(dup, dup_order, n).select(
        F.lit("duplicate_policies").alias("example_set"),
        "position",
        "policy_id",
        "policy_version",
        F.lit(None).cast("string").alias("claim_id"),
        F.lit(None).cast("date").alias("claim_date"),
        "start_date",
        "end_date",
    )
    outside_order = ["claim_id", "policy_id", "start_date", "end_date", "claim_date", "claim_amount"]
    outside = first_rows(findings.claims_outside_coverage, outside_order, n).select(
        F.lit("claims_outside_coverage").alias("example_set"),
        "position",
        "policy_id",
        F.lit(None).cast("int").alias("policy_version"),
        "claim_id",
        "claim_date",
        "start_date",
        "end_date",
    )
    return dups.unionByName(outside)


# ---------------------------------------------------------------- declared model tests


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per repeated non-NULL value with its row count (``value``, ``n_records``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
        .select(F.col("__v").cast("string").alias("value"), "n_records")
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("__v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.col("__v").cast("string").alias("value"), "n_records")
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row per distinct non-NULL child value with no parent, with its child row count.

    Child values are counted first (partial aggregation), then anti-joined to the distinct
    parent keys, so the join sees one row per value on each side.
    """
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__v"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    keys = parent.select(F.col(field).alias("__p")).where(F.col("__p").isNotNull()).distinct()
    missing = counts.join(keys, counts["__v"] == keys["__p"], "left_anti")
    return missing.select(F.col("__v").cast("string").alias("value"), "n_records")


def expression_is_true(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.where(~predicate)
