"""Command line: run one query or job over a folder of raw extracts.

    python -m riskledger list
    python -m riskledger run <query> <raw-folder> [--as-of yyyy-mm-dd] [--out folder]
                             [--format parquet|csv] [--raw-format parquet|csv]
    python -m riskledger run-data-tests <raw-folder> [--as-of yyyy-mm-dd] [--raw-format parquet|csv]

``run`` writes the query result to ``--out`` (or shows its first rows). ``run-data-tests``
exits with status 1 when any declared data test fails; the results are saved either way.
The valuation date is today's (UTC) unless ``--as-of`` or the session's settings name one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from riskledger.config import RAW_FORMAT_CONF, valuation_date
from riskledger.plans import jobs, registry


def _session() -> SparkSession:
    # Batch runs need no web UI; a session that already exists keeps its own settings.
    return SparkSession.builder.appName("riskledger").config("spark.ui.enabled", "false").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("raw")
    run.add_argument("--as-of")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    tests = sub.add_parser("run-data-tests")
    tests.add_argument("raw")
    tests.add_argument("--as-of")
    for command in (run, tests):
        command.add_argument("--raw-format", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(registry.batch_queries())))
        return 0
    spark = _session()
    if args.raw_format:
        spark.conf.set(RAW_FORMAT_CONF, args.raw_format)
    as_of = valuation_date(spark, args.as_of)
    if args.command == "run-data-tests":
        outcome = jobs.run_data_tests_at(spark, args.raw, as_of)
        outcome.results.show(50, truncate=False)
        return 0 if outcome.passed else 1
    fn = registry.batch_queries()[args.query]
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.raw, **kwargs)
    if args.out:
        writer = df.write.mode("overwrite")
        writer.csv(args.out, header=True) if args.format == "csv" else writer.parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
