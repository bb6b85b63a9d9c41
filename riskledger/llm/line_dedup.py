"""Removal of repeated passages, found as windows of three lines.

Every run of three consecutive lines is hashed; of each window found more than once in the
corpus, the first occurrence (by doc_id, then position) stays and the lines of the later
ones go. Built from DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.texts import without

WINDOW = 3

# Columns used on the way, under names that documents don't have.
STARTS, COVERED = "__window_starts", "__covered_lines"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def windows(docs: DataFrame) -> DataFrame:
    """doc_id, position and a 96-bit hash of every window of three lines that are not all empty."""

    def hashes(lines: Column) -> Column:
        at = lambda i: [F.get(lines, i + k) for k in range(WINDOW)]
        return F.when(F.size(lines) >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size(lines) - WINDOW),
            lambda i: F.struct(F.xxhash64(*at(i)).alias("a"), F.hash(*at(i)).alias("b")),
        ))

    empty = F.xxhash64(*[F.lit("")] * WINDOW)
    return docs.select("doc_id", F.posexplode(let(lines_of(F.col("text")), hashes)).alias("pos", "w")).select(
        "doc_id", "pos", "w.a", "w.b").where(F.col("a") != empty)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``starts``, where windows begin that an earlier place in the corpus holds."""
    found = windows(docs)
    place = F.struct("doc_id", "pos")
    firsts = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = found.join(firsts, ["a", "b"]).where(place != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("pos").alias("starts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with later occurrences of repeated windows taken out of ``text``.

    Adds n_lines, n_removed and ``removed``, the maximal runs of removed lines (first and
    last line number, from 0). Windows are judged on the input, not on what is left, and a
    line goes if any later occurrence covers it. Texts of under three lines have no window and
    stay as they are, as do NULL texts and rows without doc_id; a text may become empty.
    Existing columns named like the added ones are replaced.
    """
    base = without(docs, ["n_lines", "n_removed", "removed"])
    joined = base.join(repeated_lines(docs).withColumnRenamed("starts", STARTS), "doc_id", "left")
    shifted = lambda covered, by: F.transform(covered, lambda i: i + by)
    covered = F.array_sort(F.array_distinct(F.flatten(F.transform(
        F.coalesce(STARTS, F.array().cast("array<int>")), lambda i: F.sequence(i, i + WINDOW - 1)))))
    runs = lambda c: F.arrays_zip(
        F.array_except(c, shifted(c, 1)).alias("first"), F.array_except(c, shifted(c, -1)).alias("last"))
    left = lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(COVERED)), lambda i: F.get(lines, i)), "\n")
    marked = joined.withColumn(COVERED, covered)
    text = F.when(F.col(STARTS).isNull(), F.col("text")).otherwise(let(lines_of(F.col("text")), left))
    return marked.select(
        *[text.alias("text") if c.lower() == "text" else F.col(f"`{c}`") for c in base.columns],
        F.size(lines_of(F.col("text"))).alias("n_lines"),
        F.size(COVERED).alias("n_removed"),
        let(F.col(COVERED), runs).cast("array<struct<first:int,last:int>>").alias("removed"),
    )
