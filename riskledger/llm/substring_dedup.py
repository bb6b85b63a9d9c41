"""Removal of byte strings that an earlier document already holds.

A byte goes when a string of ``length`` bytes covers it that also starts in a document with a
smaller id. Instead of sorting every suffix of the corpus, only sampled suffixes are sorted:
in each window of ``length`` bytes the smallest hash of 18 bytes marks one, so equal strings are
marked at the same place. Spark's external sort brings equal marks together, and the windows
around a mark are settled from the bytes next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.texts import saved

MARK = 18
CHUNK = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the MARK bytes at each position."""
    with np.errstate(over="ignore"):
        one = (data.astype(np.uint64) + np.uint64(1)) * _MIX
        two = one[:-1] * _MIX + one[1:]
        four = two[:-2] * (_MIX * _MIX) + two[2:]
        factor = _MIX * _MIX * _MIX * _MIX
        eight = four[:-4] * factor + four[4:]
        sixteen = eight[:-8] * (factor * factor) + eight[8:]
        mixed = sixteen[:-2] * (_MIX * _MIX) + two[16:]
        return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def marks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a text is marked, the 48-bit hash there, and the first window each mark settles.

    Windows are the strings of ``length`` bytes by their start. A mark settles the windows from
    its first one up to the next mark's; of equal hashes in a window the leftmost counts.
    """
    places, hashes, firsts = [], [], []
    span = length - MARK + 1
    for start in range(0, max(len(data) - length + 1, 0), CHUNK):
        part = np.frombuffer(data, np.uint8)[start : start + CHUNK + length - 1]
        values = _hashes(part)
        best = values >> np.uint64(22) << np.uint64(22) | np.arange(len(values), dtype=np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        at = (best & np.uint64((1 << 22) - 1)).astype(np.int64)
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        places.append(at[new] + start)
        hashes.append((values[at[new]] >> np.uint64(16)).astype(np.int64))
        firsts.append(new + start)
    if not places:
        return (np.zeros(0, np.int64),) * 3
    return tuple(map(np.concatenate, (places, hashes, firsts)))


def _marked(docs: DataFrame, length: int) -> DataFrame:
    """(mark, doc_id): the different marks of every text."""
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                hashes = np.unique(marks(text, length)[1])
                if len(hashes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), batch.column(0).take(pa.array([i] * len(hashes)))], names=["mark", "doc_id"])

    return docs.mapInArrow(run, f"mark bigint, doc_id {ids}")


def _short(hashes: np.ndarray) -> np.ndarray:
    """The lower half of mark hashes, enough to find them again within one text."""
    return hashes.astype(np.int32)


def _repeated_marks(marked: DataFrame) -> DataFrame:
    """doc_id and ``found``, the short hashes of the text's marks that other texts have too."""

    def answer(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        docs = rows.column("doc_id").combine_chunks()
        return pa.RecordBatch.from_arrays(
            [docs, pa.array(_short(rows.column("mark").to_numpy()))], names=["doc_id", "short"])

    def run(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
            hashes = table.column("mark").to_numpy()
            same = hashes[1:] == hashes[:-1]
            twice = np.append(False, same) | np.append(same, False)
            # The last row waits for the next batch; it is known to repeat if it equals the one before.
            kept = 1 if len(hashes) == 1 or not same[-1] else 2
            head = twice[: len(hashes) - 1].copy()
            if tail is not None and tail.num_rows == 2:
                head[0] = False
            yield answer(table.slice(0, len(head)).filter(pa.array(head)))
            tail = table.slice(len(hashes) - kept).to_batches()[0]
        if tail is not None and tail.num_rows == 2:
            yield answer(pa.Table.from_batches([tail.slice(1)]))

    ids = marked.schema["doc_id"].dataType.simpleString()
    rows = marked.repartition("mark").sortWithinPartitions("mark").mapInArrow(run, f"doc_id {ids}, short int")
    return rows.groupBy("doc_id").agg(F.collect_list("short").alias("found"))


def _contexts(texts: DataFrame, length: int) -> DataFrame:
    """(mark, place, context, doc_id, start): the bytes of all windows that a repeated mark settles.

    The bytes under the mark itself are left out, as its hash stands for them.
    """
    ids = texts.schema["doc_id"].dataType.simpleString()
    names = ["mark", "place", "context", "doc_id", "start"]

    def run(batches):
        for batch in batches:
            for i, (text, found) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                places, hashes, firsts = marks(text, length)
                ends = np.append(firsts[1:], len(text) - length + 1) + length - 1
                nths = np.flatnonzero(np.isin(_short(hashes), found.values.to_numpy()))
                starts, middles = firsts[nths], places[nths]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[nths]), pa.array((middles - starts).astype(np.int32)),
                     pa.array([text[a:m] + text[m + MARK : b] for a, m, b in zip(*(x.tolist() for x in (starts, middles, ends[nths])))],
                              pa.binary()),
                     batch.column(0).take(pa.array([i] * len(nths))), pa.array(starts)], names=names)

    return texts.mapInArrow(run, f"mark bigint, place int, context binary, doc_id {ids}, start bigint")


class _Seen:
    """The windows around one mark in the documents read so far, in order of doc_id.

    ``length`` is that of a window without the bytes under the mark.
    """

    def __init__(self, length: int):
        self.length, self.mark, self.doc = length, None, None

    def repeated(self, mark: int, place: int, context: bytes, doc) -> list[list[int]]:
        """Runs (offset, count) of the context's windows that an earlier document holds."""
        if mark != self.mark:
            self.mark, self.doc, self.windows, self.contexts, self.own = mark, doc, set(), set(), {}
        elif doc != self.doc:
            for other, at in self.own:
                self.contexts.add((other, at))
                self.windows.update((i - at, other[i : i + self.length]) for i in range(len(other) - self.length + 1))
            self.doc, self.own = doc, {}
        count = len(context) - self.length + 1
        if (context, place) in self.contexts:
            return [[0, count]]
        self.own[context, place] = None
        runs: list[list[int]] = []
        for i in range(count) if self.windows else ():
            if (i - place, context[i : i + self.length]) in self.windows:
                if runs and sum(runs[-1]) == i:
                    runs[-1][1] += 1
                else:
                    runs.append([i, 1])
        return runs


def first_texts(docs: DataFrame) -> DataFrame:
    """The smallest doc_id of each distinct text."""
    return docs.groupBy(F.unhex(F.sha2("data", 256)).alias("digest")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def repeated_strings(docs: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """doc_id and ``runs``: starts and lengths of runs of windows that earlier documents hold.

    ``docs`` has columns doc_id and data (binary). Only the documents of ``firsts`` are looked
    at: whatever a later copy of a text holds, an earlier document holds too.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    distinct = docs.join(firsts, "doc_id", "left_semi")
    joined = docs.join(_repeated_marks(_marked(distinct, length)), "doc_id").select("doc_id", "data", "found")
    contexts = _contexts(joined, length)

    def run(batches: Iterator[pa.RecordBatch]):
        seen = _Seen(length - MARK)
        for batch in batches:
            rows, starts, counts = [], [], []
            columns = [batch.column(k).to_pylist() for k in range(5)]
            for row, (mark, place, context, doc, start) in enumerate(zip(*columns)):
                for offset, count in seen.repeated(mark, place, context, doc):
                    rows.append(row)
                    starts.append(start + offset)
                    counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(3).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "start", "n"])

    runs = contexts.repartition("mark").sortWithinPartitions("mark", "doc_id").mapInArrow(
        run, f"doc_id {ids}, start bigint, n bigint")
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def _removed(size: int, runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal removed spans of a text from runs of repeated windows."""
    out: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["n"] - 1 + length) for r in runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, min(b, size)) for a, b in out]


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, spans (start, end of what was removed) and kept (binary) per document.

    Texts count as UTF-8 bytes, NULL as empty; matches never cross documents and are judged on
    the input. Texts of under ``length`` bytes have no string to match. Rows without doc_id
    are left out, as their order is unknown.
    """
    if length < 2 * MARK:
        raise ValueError(f"length must be at least {2 * MARK}")
    texts = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    firsts = saved(first_texts(texts))
    joined = (
        texts.join(repeated_strings(texts, firsts, length), "doc_id", "left")
        .join(firsts.withColumn("is_first", F.lit(True)), "doc_id", "left")
        .select("doc_id", "data", "runs", "is_first")
    )
    ids = docs.schema["doc_id"].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            sizes, spans, kept = [], [], []
            for data, runs, is_first in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if is_first or len(data) < length:
                    gone = _removed(len(data), runs or [], length)
                else:
                    gone = [(0, len(data))]
                edges = [0, *(x for span in gone for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(cut, f"doc_id {ids}, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
