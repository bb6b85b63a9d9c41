"""Run settings: the valuation date and the shared folder for intermediate tables.

Settings are read from the Spark session so that a scheduler can set them per run
without code changes:

* ``riskledger.as_of`` -- valuation date (``yyyy-mm-dd``) used when a job is not given one. Where it is
  unset, the environment variable ``RISKLEDGER_AS_OF`` counts, and without that the day of the run.
* ``riskledger.raw_format`` -- ``parquet`` (default) or ``csv``, the format of the raw extracts.
* ``spark.checkpoint.dir`` -- shared folder (e.g. on HDFS or object storage) where jobs
  write checkpoints, staging areas and stream state. On a cluster it must be set; only a
  ``local`` master falls back to a fresh temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "riskledger.as_of"
AS_OF_VARIABLE = "RISKLEDGER_AS_OF"
RAW_FORMAT_CONF = "riskledger.raw_format"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def valuation_date(spark: SparkSession, as_of=None) -> _dt.date:
    """Resolve the valuation date: explicit argument, session setting, environment variable, today."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE) or today_utc()
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def today_utc() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set up for RDD checkpoints too.

    Only when the setting is absent and Spark runs with a local master (tests, a laptop)
    is a temporary folder created and registered in its place.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="riskledger-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared root for one run of one job; Spark creates it."""
    root = shared_root(spark)
    return os.path.join(root, "riskledger", f"{purpose}-{uuid.uuid4().hex[:12]}")
