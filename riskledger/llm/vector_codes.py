"""Compression of vectors into short codes, with codebooks trained by ball k-means.

A vector is cut into equal parts, and each part becomes the index of the nearest entry in the
codebook of its position. From the second assignment on, an entry and the parts it holds are
a ball. Only entries less than two radii away can take parts from it; parts nearer to their
own entry than half way to the next one stay without any comparison; the others, ordered by
how far out they lie, are compared with as many neighbours as their ring can reach. Components
are integers, so all distances, sums and ties are exact.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.texts import quoted, saved

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256

# Vectors compared at once with a whole codebook in the first assignment.
BLOCK = 4096


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry and its squared distance, by comparing all; ties to the lower index."""
    found, far = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for at in range(0, len(points), BLOCK):
        distances = ((points[at : at + BLOCK, None] - book) ** 2).sum(axis=2)
        found[at : at + BLOCK] = distances.argmin(axis=1)
        far[at : at + BLOCK] = distances.min(axis=1)
    return found, far


def reassign(points: np.ndarray, book: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``nearest`` finds, from the entries the points belonged to before the book changed."""
    found, far = before.copy(), ((points - book[before]) ** 2).sum(axis=1)
    between = ((book[:, None] - book) ** 2).sum(axis=2)
    by_ball = np.lexsort((far, before))
    for members in np.split(by_ball, np.flatnonzero(np.diff(before[by_ball])) + 1):
        if not len(members):
            continue
        own, own_far = before[members[0]], far[members]
        # An entry can only take points that lie at least half way to it.
        neighbours = np.flatnonzero(between[own] <= 4 * own_far[-1])
        neighbours = neighbours[neighbours != own]
        for other in neighbours[np.argsort(between[own, neighbours])]:
            ring = members[np.searchsorted(4 * own_far, between[own, other]) :]
            distance = ((points[ring] - book[other]) ** 2).sum(axis=1)
            better = (distance < far[ring]) | ((distance == far[ring]) & (other < found[ring]))
            found[ring[better]], far[ring[better]] = other, distance[better]
    return found, far


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as little-endian integers, as a table of parts: row, position, component."""
    data = np.frombuffer(b"".join(column.to_pylist()), "<i8")
    return data.reshape(len(column), PARTS, -1)


def _integers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``parts``, the scaled components, of all vectors of finite numbers."""
    value = F.col(quoted("embedding"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(value.isNotNull() & (F.size(value) > 0) & sound).select(
        "vec_id", "label", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("parts"))
    lengths = kept.groupBy(F.size("parts").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return kept
    if lengths["length"] % PARTS:
        raise ValueError(f"vectors of {lengths['length']} components don't divide into {PARTS} parts")
    return kept.where(F.size("parts") == lengths["length"])


def _assigned(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The vectors with ``code`` and ``error`` set anew; an existing code tells the parts' balls."""
    had_code = "code" in vectors.columns
    table = vectors.select("vec_id", "label", "parts", *(["code"] if had_code else []))
    schema = f"vec_id {table.schema['vec_id'].dataType.simpleString()}, label {table.schema['label'].dataType.simpleString()}, parts binary, code binary, error long"

    def assign(batches):
        for batch in filter(len, batches):
            if had_code:
                packed = batch.column(2)
                before = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)
            else:
                rows = batch.column(2).flatten().to_numpy().astype("<i8").reshape(batch.num_rows, -1)
                packed = pa.array([row.tobytes() for row in rows], pa.binary())
            points = _matrix(packed)
            results = [
                reassign(points[:, p], books[p], before[:, p]) if had_code else nearest(points[:, p], books[p])
                for p in range(PARTS)
            ]
            codes = np.stack([found for found, _ in results], axis=1).astype(np.uint8)
            error = np.sum([far for _, far in results], axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), packed, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                names=["vec_id", "label", "parts", "code", "error"])

    return table.mapInArrow(assign, schema)


def _moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with every used entry replaced by the mean of its parts, rounded down."""
    width = books.shape[2]

    def add(batches):
        total = np.zeros((PARTS, books.shape[1], width + 1), np.int64)
        for batch in filter(len, batches):
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PARTS)
            points = _matrix(batch.column(0))
            for p in range(PARTS):
                np.add.at(total[p, :, 0], codes[:, p], 1)
                np.add.at(total[p, :, 1:], codes[:, p], points[:, p])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = assigned.select("parts", "code").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(PARTS * books.shape[1] * (width + 1), np.int64)
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(PARTS, -1, width + 1)
    used = total[:, :, :1] > 0
    return np.where(used, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks (position, entry, component) to read them with.

    ``vectors`` has vec_id, label and embedding. The result has vec_id, label, code (one byte
    per part) and error, the squared distance to what the code stands for. Codebooks start as
    the parts of the ENTRIES vectors with the smallest ids; fewer vectors make smaller books.
    Left out are vectors that are NULL or empty, hold NULL or non-finite components or have
    another length than most. Components count in steps of 1/SCALE, rounded down, and may
    reach a million either way. Rows that repeat are coded like any others.
    """
    points = _integers(vectors)
    first = points.orderBy("vec_id", "parts").limit(ENTRIES).select("parts").collect()
    if not first:
        empty = points.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), np.int64)
    books = np.array([row[0] for row in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    for _ in range(rounds):
        points = saved(_assigned(points, books))
        books = _moved(points, books)
    return _assigned(points, books).select("vec_id", "label", "code", "error"), books


def code_errors(vectors: DataFrame) -> DataFrame:
    """vec_id, code (two hex digits per part), error, label_error and a digest of the codebooks.

    label_error is the error summed over all vectors of the same label, those without one together.
    """
    codes, books = compress(vectors)
    codes = saved(codes)
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
