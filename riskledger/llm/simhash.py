"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Fingerprints are linked without comparing all pairs: their bits are dealt into parts, each
with a distance threshold of its own, such that any two fingerprints within the distance are
within the threshold of at least one part. A fingerprint looks up, part by part, the values
near its own; what it meets there is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.texts import map_texts, saved
from riskledger.operators.components import connected_components

BITS = 64

# Fingerprints that share one part's value are compared in blocks of about this many.
BLOCK = 4096

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = 256 * np.arange(8)


def fingerprint(text: str, words_per_shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, 0 for a text without words.

    Words are runs of bytes other than space and the ASCII controls from tab to carriage
    return, A-Z lower-cased. A bit is set when it is set in over half the shingles' hashes.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, stops = [0, *ends], ends[words_per_shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, stops)], "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256)
    majority = (counts @ _BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """doc_id and ``bits``, the fingerprint of the whole text as a signed 64-bit integer."""

    def prepare():
        return lambda texts: [
            pa.array(np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64).view(np.int64))
        ]

    return map_texts(docs, prepare, "bits bigint", keep=["doc_id"])


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How often two bits are set together, over all fingerprints; the diagonal counts each bit."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"]
        )

    cells = distinct.select("bits").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def group_bits(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deals the bits into parts of about equal size, correlated bits into the same part."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, out = set(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        chosen = [max(left, key=lambda b: related[b, list(left)].sum())]
        left.remove(chosen[0])
        while len(chosen) < size:
            best = max(left, key=lambda b: related[b, chosen].sum())
            chosen.append(best)
            left.remove(best)
        out.append(sorted(chosen))
    return out


def allot_thresholds(together: np.ndarray, total: int, parts: list[list[int]], distance: int) -> list[int]:
    """A threshold per part (-1: part not used), the cheapest that can miss no pair.

    Two fingerprints within ``distance`` are within the threshold of some part whenever the
    thresholds sum to distance - parts + 1. Dynamic programming picks the sum's cheapest split by
    the lookups it takes and the candidates it is expected to meet.
    """
    share = np.diag(together) / max(total, 1)
    agree = share**2 + (1 - share) ** 2
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in parts:
        at_distance = np.array([1.0])
        for b in bits:
            at_distance = np.convolve(at_distance, [agree[b], 1 - agree[b]])[: distance + 1]
        cost = {-1: 0.0}
        for t in range(min(distance, len(bits)) + 1):
            lookups = sum(comb(len(bits), i) for i in range(t + 1))
            cost[t] = total * lookups + total**2 / 2 * at_distance[: t + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, c in cost.items():
                if used + t not in step or so_far + c < step[used + t][0]:
                    step[used + t] = so_far + c, [*chosen, t]
        best = step
    return best[distance - len(parts) + 1][1]


def _lookups(distinct: DataFrame, plan: list[tuple[int, int]]) -> DataFrame:
    """Where each fingerprint appears: under its own value of every part, and under the values
    within the part's threshold above its own (of two near values the smaller looks up)."""
    flips = []
    for mask, threshold in plan:
        bits = [b for b in range(BITS) if mask >> b & 1]
        flips.append(np.array([sum(1 << b for b in c) for n in range(threshold + 1) for c in combinations(bits, n)], np.uint64))

    def spread(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                for part, (mask, _) in enumerate(plan):
                    own = bits & np.uint64(mask)
                    near = own[:, None] ^ flips[part]
                    row, column = np.nonzero(near >= own[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), part, np.int32)), pa.array(near[row, column].view(np.int64)),
                         *(c.take(pa.array(row)) for c in batch.columns)], names=["part", "value", "bits", "doc_id"])

    return distinct.select("bits", "doc_id").mapInArrow(
        spread, f"part int, value bigint, bits bigint, doc_id {distinct.schema['doc_id'].dataType.simpleString()}"
    )


def _forest(bits: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within the distance, at most one for each."""
    rest = np.arange(len(bits))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= distance
            for other in rest[near].tolist():
                yield int(at), other
                queue.append(other)
            rest = rest[~near]


def links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """(src, dst) document ids whose links connect all fingerprints within the distance.

    ``distinct`` has one row per fingerprint: bits and doc_id. Values that very many
    fingerprints share are split into blocks, and every pair of blocks is a group of its
    own; a group gives a spanning forest of its links, never all its pairs.
    """
    together = bit_counts(distinct)
    total = distinct.count()
    parts = group_bits(together, total, max(1, (distance + 1) // 2))
    thresholds = allot_thresholds(together, total, parts, distance)
    plan = [(sum(1 << b for b in p), t) for p, t in zip(parts, thresholds) if t >= 0]

    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    own = distinct.select(F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(signed(m))) for m, _ in plan])))
    held = own.groupBy(F.col("pos").alias("part"), F.col("col").alias("value")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("bits"), "blocks").cast("int")
    members = (
        _lookups(distinct, plan)
        .join(held, ["part", "value"])
        .withColumn("a", block)
        .withColumn("b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", "value", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "bits", "doc_id")
    )
    keys = ["part", "value", "a", "b"]
    ids = distinct.schema["doc_id"].dataType.simpleString()

    def connect(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
            columns = [table.column(k).to_numpy() for k in keys]
            cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            last = int(cuts[-1]) if len(cuts) else 0
            yield from _connected(table.slice(0, last), np.concatenate([[0], cuts]), distance)
            tail = table.slice(last).to_batches()[0]
        if tail is not None:
            yield from _connected(pa.Table.from_batches([tail]), np.array([0, tail.num_rows]), distance)

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(connect, f"src {ids}, dst {ids}")


def _connected(table: pa.Table, cuts: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    bits, ids = table.column("bits").to_numpy().view(np.uint64), table.column("doc_id")
    pairs = [
        (a + i, a + j)
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if b - a > 1
        for i, j in _forest(bits[a:b], distance)
    ]
    if pairs:
        src, dst = zip(*pairs)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(src)).combine_chunks(), ids.take(pa.array(dst)).combine_chunks()], names=["src", "dst"])


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links reach. Texts without words, NULL
    included, have the fingerprint 0 and are linked like any others. An empty table gives
    an empty result.
    """
    marked = saved(fingerprints(docs, words_per_shingle))
    distinct = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    labels = connected_components(docs.sparkSession, links(distinct, distance))
    first = distinct.join(labels, distinct["doc_id"] == labels["node"], "left").select(
        "bits", F.coalesce("label", "doc_id").alias("component_id")
    )
    return marked.join(first, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id.

    Documents without doc_id all stay, as nothing tells which of them to keep.
    """
    groups = near_duplicates(docs, words_per_shingle, distance)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("first"))
    nameless = docs.sparkSession.range(1).select(F.lit(None).cast(first.schema["first"].dataType).alias("first"))
    return docs.join(first.union(nameless), F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
