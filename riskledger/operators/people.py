"""One record per person, for customers who were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.operators.analytics import customer_duplicates, normalized_name


def surviving_ids(customers: DataFrame) -> DataFrame:
    """Each customer id and the id that survives: the smallest of its person."""
    masters = customer_duplicates(customers).select("customer_id", "master_customer_id")
    return customers.select("customer_id").join(masters, "customer_id", "left").select(
        "customer_id", F.coalesce("master_customer_id", "customer_id").alias("surviving_customer_id")
    )


def merged_customers(customers: DataFrame, survivors: DataFrame) -> DataFrame:
    """One record per person, each column filled from the smallest id that has a value for it."""

    def first_filled(column: str):
        filled = F.when(F.col(column).isNotNull(), F.struct("customer_id", F.col(column).alias("value")))
        return F.min(filled)["value"].alias(column)

    rest = [c for c in customers.columns if c != "customer_id"]
    return (
        customers.join(survivors, "customer_id")
        .groupBy("surviving_customer_id")
        .agg(*[first_filled(c) for c in rest], F.count(F.lit(1)).alias("n_records"))
        .withColumnRenamed("surviving_customer_id", "customer_id")
    )


def with_surviving_customer(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """The same rows under their surviving customer id; unknown and NULL customers stay.

    Only ids that change are joined, so the lookup is as small as the number of repeated
    registrations and rows of one busy customer can be split over many tasks.
    """
    moved = survivors.where(F.col("surviving_customer_id") != F.col("customer_id"))
    return rows.join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("surviving_customer_id", "customer_id")
    ).select(*rows.columns)


def rows_per_person(customer_ids: DataFrame, survivors: DataFrame, name: str) -> DataFrame:
    """How many of the given customer ids belong to each person; counted per id before the join."""
    counts = customer_ids.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(survivors, "customer_id").groupBy(F.col("surviving_customer_id").alias("customer_id")).agg(
        F.sum("n").alias(name)
    )


def _parts(name: str, n: int) -> list[Column]:
    """Length, number and text of the ``n`` parts of about equal size that a name is cut into."""
    size = F.length(name)
    start = lambda i: F.floor(size * i / n).cast("int")
    return [_part(size, i, F.substring(name, start(i) + 1, start(i + 1) - start(i))) for i in range(n)]


def _part(length: Column, number: int, text: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(number).alias("number"), text.alias("text"))


def _places(name: str, edits: int) -> list[Column]:
    """The texts that a longer name has where a name within ``edits`` may have a part untouched.

    Of the edits + 1 parts one is untouched. It has moved by no more places than there are
    parts before it, nor by more than the parts after it leave open.
    """
    out = []
    for shorter in range(edits + 1):
        size = F.length(name) - shorter
        start = lambda i: F.floor(size * i / (edits + 1)).cast("int")
        for i in range(edits + 1):
            for move in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                out.append(_part(size, i, F.substring(name, start(i) + move + 1, start(i + 1) - start(i))))
    return out


def similar_people(records: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of records that are probably one person whose name was misspelt once.

    ``records`` has record_id (text), first_name, last_name and birth_date. Two match when their
    birth dates are equal and their names, trimmed and in lower case, differ by 1 to ``edits``
    inserted, deleted or replaced characters. Names meet through parts that the edits left
    alone, so people who share a birth date are not all compared with each other.
    """
    named = records.dropna(subset=["first_name", "last_name", "birth_date"]).select(
        "record_id", "birth_date", F.concat_ws(" ", normalized_name("first_name"), normalized_name("last_name")).alias("name"))
    names = named.select("birth_date", "name").distinct()
    known = names.select("birth_date", F.col("name").alias("one"), F.inline(F.array(*_parts("name", edits + 1))))
    sought = names.select("birth_date", F.col("name").alias("other"), F.inline(F.array(*_places("name", edits))))
    met = known.join(sought, ["birth_date", "length", "number", "text"]).where("one != other").select(
        "birth_date", F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
    close = met.withColumn("edits", F.levenshtein("one", "other", edits)).where("edits > 0")
    of = lambda name, record: named.select("birth_date", F.col("name").alias(name), F.col("record_id").alias(record))
    return close.join(of("one", "a"), ["birth_date", "one"]).join(of("other", "b"), ["birth_date", "other"]).select(
        F.least("a", "b").alias("record_a"), F.greatest("a", "b").alias("record_b"), "edits")
