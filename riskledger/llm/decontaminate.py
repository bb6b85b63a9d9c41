"""Benchmark passages in documents, exact or with a few edits.

A passage of L characters that takes at most e edits shares at least L - q + 1 - q * e
q-grams with the text, all near one diagonal. Shared q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.llm.texts import map_texts

Q = 12

# Edits allowed for each character of a passage.
EDIT_SHARE = 0.05

# Passages are sent to the tasks in blocks of at most about this many characters.
BLOCK_CHARS = 10_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def normal(text: str) -> str:
    """Lower-case text with single spaces."""
    return " ".join(text.lower().split())


def qgram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    with np.errstate(over="ignore"):
        one = (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)) * _MIX
        two = one[:-1] * _MIX + one[1:]
        four = two[:-2] * (_MIX * _MIX) + two[2:]
        factor = _MIX * _MIX * _MIX * _MIX
        eight = four[:-4] * factor + four[4:]
        return eight[:-4] * factor + four[8:]


def edits_within(passage: str, text: str, low: int, high: int) -> tuple[int, int]:
    """The fewest edits between the passage and any part of the text, and where that part ends.

    The alignment stays on diagonals (text position less passage position) low to high - 1.
    """
    a, b = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4") for t in (passage, text))
    width, big = high - low, len(passage) + len(text) + 2
    padded = np.zeros(width + len(a), np.uint32)
    start, stop = max(low, 0), min(high + len(a), len(b))
    padded[start - low : stop - low] = b[start:stop]
    positions, steps = np.arange(low, high), np.arange(width)
    row = np.where((positions >= 0) & (positions <= len(b)), 0, big)
    for i, char in enumerate(a):
        ends = positions + i + 1  # text read so far, by diagonal
        replaced = row + (padded[i : i + width] != char)
        skipped = np.append(row[1:], big) + 1
        row = np.where((ends >= 0) & (ends <= len(b)), np.minimum(np.where(ends >= 1, replaced, big), skipped), big)
        row = np.minimum.accumulate(row - steps) + steps
    best = int(row.argmin())
    return int(row[best]), low + best + len(a)


class Passages:
    """A block of benchmark passages, prepared for lookups."""

    def __init__(self, ids: list, texts: list[str], edit_share: float):
        self.ids, self.texts = ids, texts
        sizes = np.array([len(t) for t in texts])
        self.budget = np.minimum((sizes * edit_share).astype(int), (sizes - Q) // Q)
        self.bound = sizes - Q + 1 - Q * self.budget
        hashes = [qgram_hashes(t) for t in texts]
        everything = np.concatenate(hashes)
        order = np.argsort(everything, kind="stable")
        self.hashes = everything[order]
        self.item = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order]
        self.shift = np.uint64(64 - max(16, int(np.ceil(np.log2(len(everything) * 32)))))
        self.maybe = np.zeros(1 << int(64 - self.shift), bool)
        self.maybe[self.hashes >> self.shift] = True

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """item, edits and end in the text of every passage found, at its best place."""
        if len(text) < Q:
            return
        hashes = qgram_hashes(text)
        at = np.flatnonzero(self.maybe[hashes >> self.shift])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        many = last - first
        if not many.sum():
            return
        entry = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        item, diagonal = self.item[entry], np.repeat(at, many) - self.place[entry]
        step = self.budget[item] + 1
        band = diagonal // step
        # Every diagonal lies in two bands of twice the budget, so any run of edits fits one.
        pairs = np.stack([np.tile(item, 2), np.concatenate([band, band - 1])])
        bands, counts = np.unique(pairs, axis=1, return_counts=True)
        best: dict[int, tuple[int, int]] = {}
        for i, b in bands[:, counts >= self.bound[bands[0]]].T.tolist():
            width = int(self.budget[i]) + 1
            low, passage = b * width, self.texts[i]
            if i in best and best[i][0] == 0:
                continue
            found = text.find(passage, max(low, 0), max(low, 0) + 2 * width + len(passage))
            edits, end = (0, found + len(passage)) if found >= 0 else edits_within(passage, text, low, low + 2 * width)
            if edits <= self.budget[i] and (i not in best or edits < best[i][0]):
                best[i] = edits, end
        yield from ((i, *found) for i, found in best.items())


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        if len(text := normal(text)) < Q:
            continue
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """doc_id, item_id, edits and ``ends_at`` for every benchmark passage a document holds.

    Texts are compared in lower case with single spaces, and ends_at counts characters of
    that form; of several places the one with the fewest edits counts. Passages of under 12
    characters are passed over, being no sign of a leak. However large the benchmark is, it is
    read block by block, each block against all documents.
    """
    ids = benchmark.schema["item_id"].dataType
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("item_id string, edits int, ends_at int")])
    out = docs.sparkSession.createDataFrame([], schema).withColumn("item_id", F.col("item_id").cast(ids))
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((*block, edit_share))

        def prepare(shared=shared):
            passages = Passages(*shared.value)
            kind = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int32())]))
            return lambda texts: [pa.array(
                [[dict(zip(("item", "edits", "ends_at"), m)) for m in passages.matches(normal(t))] for t in texts], kind)]

        found = map_texts(docs, prepare, "found array<struct<item:bigint,edits:int,ends_at:int>>", keep=["doc_id"])
        names = docs.sparkSession.createDataFrame(list(enumerate(block[0])), "item bigint, item_id string")
        rows = found.select("doc_id", F.inline("found")).join(names, "item")
        out = out.unionByName(rows.select("doc_id", F.col("item_id").cast(ids), "edits", "ends_at"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return docs.join(find_leaks(docs, benchmark, edit_share).select("doc_id").distinct(), "doc_id", "left_anti")
