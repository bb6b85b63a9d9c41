"""Names of the batch queries and jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskledger.plans import analytics, audits, checks, history, jobs, kpis, models, offers, portfolio, reach, refresh, warehouse

_MODULES = [warehouse, offers, audits, checks, kpis, analytics, history, jobs, refresh, models, portfolio, reach]


def batch_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the plan modules that takes (spark, folder of raw extracts)."""
    out: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name in getattr(module, "QUERY_NAMES", ()):
            out[name] = getattr(module, name)
    return out


def run_query(spark: SparkSession, name: str, base: str, **kwargs) -> DataFrame:
    return batch_queries()[name](spark, base, **kwargs)
