"""Headed CSV exports that read back to the same values.

Spark's CSV defaults escape quotes with a backslash and trim white space; reporting
tools expect RFC 4180 quoting instead. These options double embedded quotes, keep
white space, write NULL as an empty field and the empty string as ``""``, and keep all
six fractional digits of timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_TZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_TZ_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "multiLine": "true",  # text values may hold line breaks
}


# Text with line breaks keeps a file from being split, so one task reads a whole part.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV output at ``path`` with the rows of ``df`` (a folder of parts)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


# Marks a quoted empty field while reading, so it is not confused with NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``write_csv`` back with its declared schema.

    An unquoted empty field is NULL; a quoted empty field (``""``) is the empty string.
    """
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
