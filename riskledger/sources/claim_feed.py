"""Parse raw claim CSV lines from a claims handler into typed claims and a quarantine.

The feed arrives as text lines tagged with their file and line number, so parsing is a
set of column expressions (regular-expression splitting, strict date and amount
patterns) plus one join of each data line to its file's header. Files can name the
columns in any order and case; the header of each file decides where each field is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four fields a claim line must provide, by header name.
FIELDS = ["claim_id", "policy_id", "claim_date", "claim_amount"]

# A comma that is followed by an even number of double quotes lies outside quotes.
SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
AMOUNT_PATTERN = r"^-?\d+(\.\d{1,2})?$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r$", "")


def unquote(field: Column) -> Column:
    """A quoted field loses its surrounding quotes; doubled quotes inside become one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    return F.transform(F.split(line, SPLIT_OUTSIDE_QUOTES), unquote)


@dataclass(frozen=True)
class ParsedFeed:
    claims: DataFrame
    quarantine: DataFrame


def parse_claim_feed(lines: DataFrame) -> ParsedFeed:
    """Typed claims (one per claim id: earliest received copy, then lowest line id) and
    the quarantine of every invalid data line with its file, line number and reason."""
    cleaned = lines.select(
        "line_id", "file_name", "line_no", "received_at", clean_line(F.col("line")).alias("__text")
    )
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(split_fields(F.col("__text")), lambda h: F.lower(F.trim(h))).alias("__names"),
    )
    header_cols = [
        F.array_position(F.col("__names"), name).cast("int").alias(f"__pos_{name}") for name in FIELDS
    ]
    headers = headers.select("file_name", F.size("__names").alias("__n_header"), *header_cols)

    data = cleaned.where((F.col("line_no") > 1) & (F.length(F.col("__text")) > 0)).withColumn(
        "__fields", split_fields(F.col("__text"))
    )
    joined = data.join(headers, "file_name", "left")

    def field(name: str) -> Column:
        pos = F.col(f"__pos_{name}")
        return F.when(pos > 0, F.element_at(F.col("__fields"), pos))

    claim_id, policy_id, claim_date, claim_amount = (field(n) for n in FIELDS)
    real_date = F.try_to_date(claim_date, "yyyy-MM-dd")
    reason = (
        F.when(F.col("__n_header").isNull(), F.lit("no_header"))
        .when(
            F.greatest(*[F.col(f"__pos_{n}") for n in FIELDS]).isNull()
            | (F.least(*[F.col(f"__pos_{n}") for n in FIELDS]) == 0),
            F.lit("header_missing_column"),
        )
        .when(F.size("__fields") != F.col("__n_header"), F.lit("field_count"))
        .when(F.coalesce(F.length(claim_id), F.lit(0)) == 0, F.lit("missing_claim_id"))
        .when(F.coalesce(F.length(policy_id), F.lit(0)) == 0, F.lit("missing_policy_id"))
        .when(~F.coalesce(claim_date.rlike(DATE_PATTERN), F.lit(False)) | real_date.isNull(), F.lit("bad_date"))
        .when(~F.coalesce(claim_amount.rlike(AMOUNT_PATTERN), F.lit(False)), F.lit("bad_amount"))
        .when(claim_amount.try_cast("decimal(18,2)").isNull(), F.lit("bad_amount"))
    )
    judged = joined.select(
        "line_id",
        "file_name",
        "line_no",
        "received_at",
        claim_id.alias("claim_id"),
        policy_id.alias("policy_id"),
        real_date.alias("claim_date"),
        claim_amount.alias("__amount_text"),
        reason.alias("reason"),
    )
    quarantine = judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    valid = judged.where(F.col("reason").isNull()).select(
        "claim_id",
        "policy_id",
        "claim_date",
        F.col("__amount_text").try_cast("decimal(18,2)").alias("claim_amount"),
        "file_name",
        "line_no",
        "received_at",
        "line_id",
    )
    return ParsedFeed(claims=first_copy_per_claim(valid), quarantine=quarantine)


def first_copy_per_claim(valid: DataFrame) -> DataFrame:
    """One row per claim id: the copy received first, then the lowest line id.

    A minimum over a struct is a partial aggregate, so a claim id resent many times is
    reduced in every task before the shuffle.
    """
    best = valid.groupBy("claim_id").agg(
        F.min(
            F.struct("received_at", "line_id", "policy_id", "claim_date", "claim_amount", "file_name", "line_no")
        ).alias("__b")
    )
    return best.select(
        "claim_id",
        F.col("__b.policy_id").alias("policy_id"),
        F.col("__b.claim_date").alias("claim_date"),
        F.col("__b.claim_amount").alias("claim_amount"),
        F.col("__b.file_name").alias("file_name"),
        F.col("__b.line_no").cast("int").alias("line_no"),
    )
