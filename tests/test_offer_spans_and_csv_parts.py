"""Quotes of one month share a span of the ordered scans; CSV exports come in parts of bounded size."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from riskledger.sources import csv_export


def test_csv_parts_are_bounded_and_read_back(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 10, raising=False)
    path = os.path.join(tmp_dir, "export")
    rows = spark.range(45).select("id", F.concat(F.lit("a\n"), F.col("id").cast("string")).alias("text")).coalesce(1)
    csv_export.write_csv(rows, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 5
    assert sorted(csv_export.read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())
