"""The raw extracts as DuckDB views, for comparisons with reference SQL."""

from __future__ import annotations

import os

import duckdb

RAW_TABLES = ["customers", "policies", "claims", "offers", "product_rules", "claim_feed_lines"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
