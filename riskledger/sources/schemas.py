"""Declared schemas of the raw extracts.

Raw data is read by column name and cast to these types, never inferred, so a file
whose columns come in another order or with other physical types still loads the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_variant", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("policy_status", T.StringType()),
        T.StructField("written_premium", T.DecimalType(18, 2)),
        T.StructField("sum_insured", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("policy_version", T.IntegerType()),
        T.StructField("vehicles", T.IntegerType()),
        T.StructField("risks", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("policy_id", T.StringType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("claim_amount", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

OFFERS = T.StructType(
    [
        T.StructField("offer_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("product_variant", T.StringType()),
        T.StructField("offer_datetime", T.TimestampNTZType()),
        T.StructField("premium_offered", T.DecimalType(18, 2)),
        T.StructField("sales_source", T.StringType()),
        T.StructField("sum_insured", T.DecimalType(18, 2)),
        T.StructField("coverage_hash", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLAIM_FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRODUCT_RULES = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("count_rule", T.StringType()),
        T.StructField("unit_label", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "policies": POLICIES,
    "claims": CLAIMS,
    "offers": OFFERS,
    "claim_feed_lines": CLAIM_FEED_LINES,
    "product_rules": PRODUCT_RULES,
}
