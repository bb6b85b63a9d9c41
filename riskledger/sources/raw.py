"""Readers for the raw extracts (Parquet or headed CSV).

Columns are selected by name and cast to the declared schema, so the physical column
order of a file never matters. Casts run under ANSI mode: a malformed date or amount
fails the read instead of turning into NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import RAW_FORMAT_CONF
from riskledger.sources.schemas import RAW_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name (case-insensitive) and cast them to its types."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {df.columns}")
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def table_path(base: str, entity: str, fmt: str = "parquet") -> str:
    if fmt == "parquet":
        return os.path.join(base, f"{entity}.parquet")
    return os.path.join(base, f"{entity}.csv")


def read_raw(spark: SparkSession, base: str, entity: str, fmt: str | None = None) -> DataFrame:
    """Load one raw extract from ``base`` and conform it to its declared schema.

    ``fmt`` is ``parquet`` (``<base>/<entity>.parquet``) or ``csv`` (a headed CSV file or
    folder ``<base>/<entity>.csv``, read as text and cast strictly). Without it the
    session's ``riskledger.raw_format`` counts, and Parquet where that is unset.
    """
    schema = RAW_SCHEMAS[entity]
    fmt = fmt or spark.conf.get(RAW_FORMAT_CONF, "parquet")
    path = table_path(base, entity, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", "")
            .csv(path)
        )
    else:
        raise ValueError(f"unknown raw format {fmt!r}")
    return conform(df, schema)


@dataclass(frozen=True)
class RawTables:
    """The raw extracts a warehouse build reads, as lazy DataFrames."""

    customers: DataFrame
    policies: DataFrame
    claims: DataFrame
    offers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str, fmt: str | None = None) -> "RawTables":
        return cls(
            customers=read_raw(spark, base, "customers", fmt),
            policies=read_raw(spark, base, "policies", fmt),
            claims=read_raw(spark, base, "claims", fmt),
            offers=read_raw(spark, base, "offers", fmt),
        )
