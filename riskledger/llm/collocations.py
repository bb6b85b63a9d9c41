"""Collocations: phrases whose words stand together far more often than chance would have it.

Words, then pairs of frequent words, then longer phrases made up of frequent pairs are counted
by their hashes, packed in arrays. A bit table of fixed size keeps which hashes are frequent, and
only phrases that it holds are counted by their words. What is left is a table of frequent
phrases with their exact counts. It is merge-joined with itself in two sort orders, by the
phrases' first parts and by their last ones, to set each phrase against its parts and against
the longer phrases around it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.texts import in_groups, saved

LONGEST = 5

# Hashes have 42 bits: 10 for the group they are shuffled by and 32 for the place in it. Hashes
# that share their upper TABLE_BITS share a bit of the table; where frequent phrases outnumber
# its bits, more rare phrases are counted and dropped again, and results stay the same.
HASH_BITS = 42
TABLE_BITS = 27

# A byte that UTF-8 text never holds stands for the marks between pieces.
BREAK = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)

_MIX = np.uint64(0x9E3779B97F4A7C15)

# A task passes its counts on when it holds this many different phrases.
HELD_PHRASES = 500_000

# Exact counts are shuffled and added up in this many groups.
SHARDS = 1024

# Language totals are joined in this many copies, so that one language spreads over many tasks.
COPIES = 64


def words_of(text: str) -> list[bytes]:
    """The text's words, with A-Z in lower case, and a BREAK after each piece."""
    data = text.encode("utf-8", "replace").lower().translate(_BREAKS)
    return (data.replace(BREAK, b" \xff ") + b" \xff").split()


def _phrases(lang: str, words: list[bytes], table: np.ndarray, settled: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per order up to ``longest``: where phrases start that can be frequent, and their hashes.

    ``table`` knows the phrases of up to ``settled`` words; longer ones can be frequent if the
    phrases inside them can. Words are hashed by Python, whose seed Spark sets alike in all tasks.
    """
    hashes = np.array(list(map(hash, words)), np.int64).view(np.uint64)
    can = hashes != np.uint64(hash(BREAK) % (1 << 64))
    mixed = np.full(len(words) + 1, hash(lang), np.int64).view(np.uint64)
    for order in range(1, min(longest, len(words)) + 1):
        mixed = mixed[:-1] * _MIX + hashes[order - 1 :]
        mixed ^= mixed >> np.uint64(32)
        if order > 1:
            can = can[:-1] & can[1:]
        starts = np.flatnonzero(can)
        keys = mixed[starts] * _MIX >> np.uint64(64 - HASH_BITS)
        if order <= settled:
            bits = keys >> np.uint64(HASH_BITS - TABLE_BITS)
            held = table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1
            can[starts[~held]] = False
            starts, keys = starts[held], keys[held]
        yield order, starts, keys


def _words_by_language(batches) -> Iterator[dict[str, list[bytes]]]:
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for a, b in in_groups(texts):
            words = defaultdict(list)
            for lang, text in zip(langs[a:b], texts[a:b]):
                words[lang] += words_of(text)
            yield words


def _add_frequent(texts: DataFrame, table: np.ndarray, settled: int, longest: int, least: int) -> None:
    """Sets the bits of the phrases of more than ``settled`` words that may occur ``least`` times."""
    known = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        for words in _words_by_language(batches):
            found = [keys for lang, listed in words.items()
                     for order, _, keys in _phrases(lang, listed, known.value, settled, longest) if order > settled]
            keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            shards = (keys >> np.uint64(32)).astype(np.int32)
            cuts = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(keys)).astype(np.int32)
            split = lambda values: pa.ListArray.from_arrays(pa.array(cuts), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards[cuts[:-1]]), split(keys.astype(np.uint32).view(np.int32)), split(n.astype(np.int32))],
                names=["shard", "keys", "counts"])

    packed = texts.mapInArrow(count, "shard int, keys array<int>, counts array<int>").repartition("shard")
    counts = packed.select("shard", F.inline(F.arrays_zip("keys", "counts"))).groupBy("shard", "keys").agg(F.sum("counts").alias("n"))
    bit = F.expr(f"shiftright(shiftleft(cast(shard as bigint), 32) | (keys & 4294967295L), {HASH_BITS - TABLE_BITS})")
    bits = counts.where(F.col("n") >= least).select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow()
    table[bits["at"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)


def _packed(found: Counter[bytes]) -> pa.RecordBatch:
    """The counts of keys, one row per shard that the keys are dealt into."""
    shards = np.array([hash(key) & SHARDS - 1 for key in found], np.int32)
    order = np.argsort(shards, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(shards[order], prepend=-1)), len(order)).astype(np.int32)
    keys, n = pa.array(list(found), pa.binary()).take(pa.array(order)), np.array(list(found.values()), np.int64)[order]
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[order][cuts[:-1]]), pa.ListArray.from_arrays(pa.array(cuts), keys), pa.ListArray.from_arrays(pa.array(cuts), pa.array(n))],
        names=["shard", "keys", "counts"])


def _added_up(batches) -> Iterator[pa.RecordBatch]:
    """lang, phrase and n from packed counts that come in order of their shards."""

    def rows(total: Counter[bytes]) -> pa.RecordBatch:
        langs, phrases = zip(*(key.decode().rsplit("\t", 1) for key in total)) if total else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(total.values(), pa.int64())], names=["lang", "phrase", "n"])

    current, total = None, Counter()
    for batch in batches:
        for shard, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if shard != current:
                yield rows(total)
                current, total = shard, Counter()
            for key, n in zip(keys, counts):
                total[key] += n
    yield rows(total)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words found ``least`` times or more, and each language's length.

    The first table has lang, phrase, n and size (its number of words), the second lang and total,
    the number of all word occurrences.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")))
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    for settled, longest in ((0, 1), (1, 2), (2, LONGEST)):
        _add_frequent(texts, table, settled, longest, least)
    known = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        found = Counter()
        for words in _words_by_language(batches):
            for lang, listed in words.items():
                # Words and phrases hold no tabs. The empty phrase stands for all words.
                start = lang.encode() + b"\t"
                found[start] += len(listed) - listed.count(BREAK)
                for order, starts, _ in _phrases(lang, listed, known.value, LONGEST, LONGEST):
                    found.update(start + b" ".join(listed[i : i + order]) for i in starts.tolist())
            if len(found) > HELD_PHRASES:
                yield _packed(found)
                found.clear()
        yield _packed(found)

    packed = texts.mapInArrow(count, "shard int, keys array<binary>, counts array<long>")
    counted = packed.repartition("shard").sortWithinPartitions("shard").mapInArrow(_added_up, "lang string, phrase string, n long")
    exact = saved(counted.where((F.col("n") >= least) | (F.col("phrase") == "")))
    size = F.length(F.regexp_replace("phrase", "[^ ]+", "")) + 1
    return exact.where("phrase != ''").withColumn("size", size), exact.where("phrase = ''").select("lang", F.col("n").alias("total"))


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more at its weakest cut: left and right count and the score.

    A cut after the first k words compares how often the phrase occurs with what the counts of
    its two parts lead one to expect: 1000 times that ratio, rounded down. The lowest counts, of
    equal ones that with the smallest k. ``extended`` is the count of the most frequent phrase
    that has one word more at either end, 0 if none is frequent.
    """
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)).hint("merge")
    longer = phrases.where("size > 1")
    cut_at = lambda k: F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)
    first, rest = cut_at, lambda k: cut_at(k - F.col("size"))
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", first(F.col("k"))).withColumn("rest", rest(F.col("k")))
    in_prefix_order = cuts.join(part("first", "l"), ["lang", "first"])
    in_suffix_order = in_prefix_order.join(part("rest", "r"), ["lang", "rest"])
    spread = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    measured = in_suffix_order.withColumn("copy", F.pmod(F.hash("phrase"), F.lit(COPIES))).join(spread, ["lang", "copy"])
    # Counts of up to 15 digits keep both products within the 38 digits of a decimal.
    score = F.expr("(cast(1000 * n as decimal(18)) * cast(total as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    weakest = measured.groupBy("lang", "phrase").agg(
        F.first("n").alias("n"), F.first("total").alias("total"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(first(F.col("size") - 1), rest(F.lit(1))))
    extended = longer.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("extended"))
    return weakest.join(extended.hint("merge"), ["lang", "phrase"], "left").select(
        "lang", "phrase", "n", "total", "cut.l", "cut.r", "cut.score", F.coalesce("extended", F.lit(0)).alias("extended"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases by score: lang, rank, phrase, a, l, r, n and score.

    Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs; phrases of two to five
    words that occur ``least`` times (a) take part. l and r are the counts of the phrase's two
    parts, n is the language's number of words. A phrase that only ever occurs inside one longer
    phrase is left out in favour of that one. Ties go to the higher a, then to the phrase that
    comes first by its bytes. Texts without language count as ``und``; NULL and empty texts hold
    no words, and an empty table gives an empty result.
    """
    alone = score_phrases(*frequent_phrases(docs, least)).where("extended < n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
