"""Shared plumbing: running Python on text columns in Arrow batches, and saved steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.config import shared_root

# Texts are handed to Python functions in groups of about this many characters, so memory
# follows the longest text and not the number of rows in a batch.
GROUP_CHARS = 4_000_000


def quoted(name: str) -> str:
    """A column name as a reference that also holds for names with dots."""
    return "`" + name.replace("`", "``") + "`"


def without(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """The frame without columns of these names, whatever their case."""
    gone = {n.lower() for n in names}
    return frame.select(*[quoted(c) for c in frame.columns if c.lower() not in gone])


def saved(frame: DataFrame) -> DataFrame:
    """The frame's rows, written to the shared checkpoint folder and read from there."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive groups of texts holding about GROUP_CHARS characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def map_texts(
    frame: DataFrame,
    prepare: Callable[[], Callable[..., list[pa.Array]]],
    added: str,
    inputs: tuple[str, ...] = ("text",),
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Adds columns that Python computes from text columns, batch by batch.

    ``prepare`` runs once per task and returns a function from lists of strings (one per
    input column; NULL becomes the empty string) to one Arrow array per added column.
    Other columns pass through untouched, whatever their types; ``keep`` names those to
    pass on (all by default). Existing columns named like an added one are replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    wanted = None if keep is None else {k.lower() for k in keep}
    kept = [f for f in frame.schema if f.name.lower() not in taken and (wanted is None or f.name.lower() in wanted)]
    source = frame.select(
        *[quoted(f.name) for f in kept],
        *[F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")).alias(f"__input{i}") for i, c in enumerate(inputs)],
    )
    schema, width = StructType([*kept, *new]), len(kept)

    def run(batches):
        compute = prepare()
        for batch in batches:
            texts = [batch.column(width + i).to_pylist() for i in range(len(inputs))]
            for a, b in in_groups(texts[0]):
                part = batch.slice(a, b - a)
                arrays = [*part.columns[:width], *compute(*[t[a:b] for t in texts])]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)
