"""A versioned table store on a shared folder, built from plain Spark reads and writes.

Layout under ``root``::

    runs/<run_id>/<table>/   Parquet data of one table as written by one run
    _log/                    one row per publication: (seq, run_id, published_at)

A run writes all its tables into a fresh ``runs/<run_id>`` folder (the staging area);
publishing appends one row to ``_log`` (an append is a single committed Spark job), so
readers switch from one complete set of tables to the next at once, never to a mix,
and a failed or rejected run leaves the published tables exactly as they were.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    @staticmethod
    def new_run_id() -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    # ------------------------------------------------------------ writing

    def write(self, run_id: str, table: str, df: DataFrame) -> DataFrame:
        """Write one table of a run and return it read back from storage."""
        path = self.run_path(run_id, table)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def publication_log(self) -> DataFrame:
        # "ignore" writes the empty log only when none exists yet, so reading never fails.
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(self.log_path)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def current_run(self) -> str | None:
        row = self.publication_log().orderBy(F.col("seq").desc()).select("run_id").first()
        return None if row is None else row["run_id"]

    def publish(self, run_id: str) -> None:
        """Make every table of ``run_id`` the published version, all at once."""
        last = self.publication_log().agg(F.max("seq")).first()[0]
        seq = 1 if last is None else last + 1
        row = self.spark.createDataFrame(
            [(seq, run_id, _dt.datetime.now(_dt.timezone.utc))], LOG_SCHEMA
        )
        row.coalesce(1).write.mode("append").parquet(self.log_path)

    # ------------------------------------------------------------ reading

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """A table of the published run (or of a given run)."""
        run_id = run_id or self.current_run()
        if run_id is None:
            raise LookupError(f"nothing has been published under {self.root}")
        return self.spark.read.parquet(self.run_path(run_id, table))

    def read_all(self, table: str) -> DataFrame:
        """The rows that a table has in all published runs together."""
        runs = [r["run_id"] for r in self.publication_log().select("run_id").distinct().collect()]
        return self.spark.read.parquet(*[self.run_path(run, table) for run in runs])

    def register_views(self, tables: list[str], run_id: str | None = None) -> dict[str, DataFrame]:
        """Make the published tables queryable by name (``spark.sql("select * from dim_products")``).

        Each view scans the table's files of the published (or given) run, so queries
        keep working while a later run is being written.
        """
        frames = {name: self.read(name, run_id) for name in tables}
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return frames
