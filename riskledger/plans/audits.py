"""Audit of the raw extracts: five counted findings and their example rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import valuation_date
from riskledger.operators import quality, staging
from riskledger.sources.raw import read_raw


def findings(spark: SparkSession, base: str) -> quality.AuditFindings:
    return quality.audit_findings(
        read_raw(spark, base, "customers"),
        read_raw(spark, base, "policies"),
        read_raw(spark, base, "claims"),
    )


def audit_duplicate_policies(spark: SparkSession, base: str) -> DataFrame:
    return findings(spark, base).duplicate_policies


def audit_inverted_periods(spark: SparkSession, base: str) -> DataFrame:
    return quality.inverted_periods(read_raw(spark, base, "policies"))


def audit_orphan_claims(spark: SparkSession, base: str) -> DataFrame:
    return findings(spark, base).orphan_claims


def audit_claims_outside_coverage(spark: SparkSession, base: str) -> DataFrame:
    return findings(spark, base).claims_outside_coverage


def audit_claims_outside_latest_coverage(spark: SparkSession, base: str) -> DataFrame:
    claims = read_raw(spark, base, "claims")
    current = staging.stg_policies(read_raw(spark, base, "policies"))
    return quality.claims_outside_latest_coverage(claims, current)


def audit_missing_birth_dates(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_values(read_raw(spark, base, "customers"), "birth_date")


def audit_implausible_birth_dates(spark: SparkSession, base: str, as_of=None, max_age: int = 120) -> DataFrame:
    return quality.implausible_birth_dates(
        read_raw(spark, base, "customers"), valuation_date(spark, as_of), max_age
    )


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.audit_summary(findings(spark, base))


def audit_examples(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return quality.audit_examples(findings(spark, base), n)


# Queries of this module that take (spark, folder of raw extracts).
QUERY_NAMES = [
    "audit_duplicate_policies",
    "audit_inverted_periods",
    "audit_orphan_claims",
    "audit_claims_outside_coverage",
    "audit_claims_outside_latest_coverage",
    "audit_missing_birth_dates",
    "audit_implausible_birth_dates",
    "audit_summary",
    "audit_examples",
]
