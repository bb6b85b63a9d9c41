"""Connected components of a link table, for chains and groups of any length."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import new_work_dir


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _smallest(both).select("u", F.least("m", "u").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = _smallest(edges)
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, label) for every linked node; the label is the smallest node of its component.

    ``links`` has columns src and dst; direction, repeats, self-links and links with a NULL
    end don't matter. Alternating large-star and small-star steps turn every component into
    a star around its smallest node. The number of steps grows with the logarithm of the
    component size, squared at worst, and the loop runs until the links stop changing. Each
    step's links are written to the shared work folder and read back, so a lost executor
    costs no more than the running step and query plans stay small. A node with very many
    links is reduced by partial minima; its join partition is split by adaptive execution.
    """
    root = new_work_dir(spark, "components")
    edges = links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    step, before = 0, None
    while True:
        path = os.path.join(root, f"step-{step}")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == before or state[0] == 0:
            break
        step, before = step + 1, state
        edges = _small_star(_large_star(edges).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
