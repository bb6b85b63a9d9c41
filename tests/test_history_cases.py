"""Policy history across many versions, compared with a plain per-policy window."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from riskledger.operators import history
from riskledger.sources.schemas import POLICIES

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def pol(pid, version, premium, hours, status="Active"):
    return (pid, 1, "AUTO", "CASCO", dt.date(2025, 1, 1), dt.date(2025, 12, 31), status,
            Decimal(premium) if premium is not None else None, Decimal("1.00"), "EUR", "Online", version, None, None,
            LOAD + dt.timedelta(hours=hours))


def test_history_spanning_version_buckets_matches_window(spark):
    versions = [1, 2, 1023, 1024, 1025, 2048, 5000, 5001]
    rows = [pol("P-1", v, f"{v}.00", v % 7) for v in versions]
    rows += [pol("P-1", 1024, "9.00", 100), pol("P-1", None, "1.00", 1), pol("P-2", 3, None, 1, status=None)]
    df = spark.createDataFrame(rows, POLICIES)
    scd2 = {(r["policy_id"], r["policy_version"]): (r["valid_to"], r["is_current"])
            for r in history.policy_history_scd2(df).collect()}
    kept = history.versions(df)
    w = Window.partitionBy("policy_id").orderBy("policy_version")
    want = {(r["policy_id"], r["policy_version"]): (r["nxt"], r["cur"]) for r in kept.select(
        "policy_id", "policy_version", F.lead("loaded_at").over(w).alias("nxt"),
        F.lead("policy_version").over(w).isNull().alias("cur")).collect()}
    assert scd2 == want
    changes = {(r["from_version"], r["to_version"]): (r["changed_columns"], r["premium_change"])
               for r in history.policy_version_changes(df).collect()}
    assert list(changes) == [(1, 2), (2, 1023), (1023, 1024), (1024, 1025), (1025, 2048), (2048, 5000), (5000, 5001)]
    # Version 1024 arrived twice; the later load (premium 9.00) is kept.
    assert changes[(1023, 1024)] == (["written_premium"], Decimal("-1014.00"))
    assert changes[(1, 2)] == (["written_premium"], Decimal("1.00"))


def test_a_long_chain_with_shuffled_ids_is_one_component(spark):
    import random

    from riskledger.operators.components import connected_components

    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (2000, 2001), (5000, 5000)], "src long, dst long")
    labels = dict(map(tuple, connected_components(spark, links).collect()))
    assert labels == {i: 0 for i in range(1000)} | {2000: 2000, 2001: 2000}
