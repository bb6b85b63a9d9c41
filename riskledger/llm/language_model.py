"""Word n-gram language models with modified Kneser-Ney smoothing, counted and applied by Spark.

A word is taken with its case and with all marks up to the next word, so text strewn with
symbols or split by bars consists of words that ordinary text doesn't have. Texts are dealt
into two folds by their content, and each is scored by the model of the other fold: no text
is judged by a model that has counted it. Copies and most near-copies share a fold.

Every word pair of every text goes to a shard, once, in packed arrays. The shards
hold the pair counts as sorted arrays. They exchange what they know of each word (how often it
comes first, how many words it follows), then score the same pairs where they lie and send back
one sum per text. Words are hashed by Python, whose seed Spark sets alike everywhere. Common
words, told from a sample, get small numbers instead, which pack better; scores don't depend on
which words those are.

Where a table names the texts to learn from, its keys meet the keys of the packed texts, and each
shard is told one bit per text. So whole texts are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = re.compile(r"\s+(?=\w)")

# Thai, Japanese and Chinese are written without spaces; each character counts as a word.
UNSPACED = re.compile("[฀-๿぀-ヿ㐀-鿿]")

START, END = 1, 2
WORD_BITS = np.uint64((1 << 48) - 1)
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

# There is a shard for this many characters of text, so a shard's memory doesn't follow the input.
SHARD_CHARS = 50_000_000

# A task passes its pairs on when it holds this many.
HELD_PAIRS = 2_000_000

# Common words are told from texts of about this many characters, and so many of them are numbered.
SAMPLE_CHARS = 15_000_000
MOST_COMMON = 400_000

# All pairs that begin with one word share a shard, except for this many most common words per shard.
SPLIT_WORDS = 8

# Sums of log-probabilities are sent as whole numbers of this fraction, which take less room than floats.
LOG_UNITS = 2.0**30

# What is known of a word in one fold: how often it comes first in a pair, with how many words it
# does so once, twice, and more often, and how many words it follows.
FACTS = 5

PAIRS = "lang string, shard int, chunk long, texts binary, marks binary, folds binary, words binary, pairs binary, owners binary, n binary"
WORDS = "lang string, part int, shard int, words binary, facts binary, sums array<long>, learned map<long, binary>"
LEARNED = "lang string, chunk long, learned binary"
SUMS = "chunk long, texts binary, sums binary"


def text_key() -> Column:
    """What a text's scores are kept under: equal for equal texts of one language."""
    return F.xxhash64("lang", "text")


def words_of(text: str) -> list[str]:
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0>", text)
    return BETWEEN_WORDS.split(text.strip())


def _hashes(text: str) -> np.ndarray:
    return np.array([START, *map(hash, words_of(text)), END], np.int64).view(np.uint64)


def text_pairs(text: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The text's fold, and first word, second word and count of its distinct word pairs."""
    words = _hashes(text)
    triples = words[:-2] * MIX[0] + words[1:-1] * MIX[1] + words[2:] * MIX[2]
    _, at, n = np.unique(words[:-1] * MIX[0] + words[1:] * MIX[1], return_index=True, return_counts=True)
    return int(triples.min() & np.uint64(1)), words[at] & WORD_BITS, words[at + 1] & WORD_BITS, n.astype(np.uint32)


def common_words(docs: DataFrame, chars: int) -> np.ndarray:
    """The most common words of a sample of texts that hold ``chars`` characters, most common first."""

    def count(batches):
        for batch in batches:
            words = [_hashes(text) & WORD_BITS for text in batch.column(0).to_pylist()]
            if words:
                yield pa.RecordBatch.from_arrays([*map(pa.array, _counted(np.concatenate(words)))], names=["word", "n"])

    texts = docs.where("length(text) > 0").select("text")
    texts = texts.sample(SAMPLE_CHARS / chars, seed=1) if chars > SAMPLE_CHARS else texts
    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(MOST_COMMON).select("word").toArrow()["word"].to_numpy().view(np.uint64)


def _counted(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, n = np.unique(words, return_counts=True)
    return words.view(np.int64), n


class Numbering:
    """Small numbers for common words and larger ones for all others, and the shards of word pairs."""

    def __init__(self, context: SparkContext, common: np.ndarray, shards: int):
        numbers = np.argsort(common).astype(np.uint32)
        self.known = context.broadcast((common[numbers], numbers))
        self.shards, self.n_split = np.uint64(shards), min(SPLIT_WORDS * shards, len(common))

    def of(self, words: np.ndarray) -> np.ndarray:
        common, numbers = self.known.value
        others = words + np.uint64(len(common))
        if not len(common):
            return others
        at = np.minimum(np.searchsorted(common, words), len(common) - 1)
        return np.where(common[at] == words, numbers[at], others)

    def split(self, first: np.ndarray) -> np.ndarray:
        """Whether the pairs that begin with a word are spread over all shards."""
        return first < self.n_split

    def home(self, first: np.ndarray) -> np.ndarray:
        """The shard of all pairs that begin with a word, where they are not spread."""
        return (first * MIX[2] >> np.uint64(32)) % self.shards

    def shard(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.where(self.split(first), self.home(first * MIX[0] + second * MIX[1]), self.home(first))


def _groups(keys: np.ndarray, n: int) -> list[np.ndarray]:
    """Where each of the keys 0 to n - 1 stands, in ascending order."""
    order = np.argsort(keys.astype(np.uint16 if n <= 1 << 16 else np.uint32), kind="stable")
    return np.split(order, np.cumsum(np.bincount(keys.astype(np.int64), minlength=n))[:-1])


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first, then all second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _gaps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _sharded(lang: str, texts: list[tuple], numbering: Numbering) -> Iterator[dict]:
    """One row per shard for the pairs of some texts of one language."""
    keys, marks, folds, first, second, n = zip(*texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(counts) for counts in n])
    first, second, n = numbering.of(np.concatenate(first)), numbering.of(np.concatenate(second)), np.concatenate(n)
    keys, marks = (np.array(of, np.int64).view(np.uint64) for of in (keys, marks))
    chunk = hash(keys.tobytes() + marks.tobytes())
    for s, mine in enumerate(_groups(numbering.shard(first, second), int(numbering.shards))):
        words, at = np.unique(np.concatenate([first[mine], second[mine]]), return_inverse=True)
        pairs = at[: len(mine)].astype(np.uint64) * np.uint64(len(words)) + at[len(mine) :].astype(np.uint64)
        order = np.argsort(pairs, kind="stable")
        yield {
            "lang": lang, "shard": s, "chunk": chunk, "texts": _pack(keys) if s == 0 else None, "marks": _pack(marks) if s == 0 else None,
            "folds": zstandard.compress(bytes(folds)), "words": _pack(_gaps(words)), "pairs": _pack(_gaps(pairs[order])),
            "owners": _pack(owner[mine][order]), "n": _pack(n[mine][order]),
        }


def packed_pairs(docs: DataFrame, numbering: Numbering, fit: Callable[[str], bool] | None = None) -> DataFrame:
    """The columns of PAIRS for a table with text_key, lang, text, learn and, where texts are marked, mark."""
    schema = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("chunk", pa.int64()),
                        *[(c, pa.binary()) for c in ("texts", "marks", "folds", "words", "pairs", "owners", "n")]])

    def rows(held: dict[str, list[tuple]]) -> Iterator[pa.RecordBatch]:
        while held:
            for row in _sharded(*held.popitem(), numbering):
                yield pa.RecordBatch.from_pylist([row], schema)

    def pack(batches):
        held, size = defaultdict(list), 0
        for batch in batches:
            for key, lang, text, learn, mark in zip(*(column.to_pylist() for column in batch.columns)):
                learn = learn and (fit is None or fit(text))
                fold, *pairs = text_pairs(text)
                held[lang].append((key, mark, fold + 2 * (not learn), *pairs))
                size += len(pairs[0])
                if size >= HELD_PAIRS:
                    yield from rows(held)
                    size = 0
        yield from rows(held)

    mark = F.col("mark") if "mark" in docs.columns else F.lit(0).cast("long")
    texts = docs.where("length(text) > 0").select("text_key", F.coalesce("lang", F.lit("")), "text", F.coalesce("learn", F.lit(False)), mark)
    return texts.mapInArrow(pack, PAIRS)


def _listed(table: pa.Table) -> pa.Table:
    """The marks of all texts of a shard's chunks, which only the first shard lists."""
    rows = [(r["lang"], r["chunk"], _unpack(r["marks"]).view(np.int64)) for r in table.to_pylist() if r["marks"] is not None]
    parts = [pa.table({"lang": [lang] * len(marks), "chunk": np.full(len(marks), chunk), "at": np.arange(len(marks), dtype=np.int32), "mark": marks})
             for lang, chunk, marks in rows]
    return pa.concat_tables(parts) if parts else pa.schema(
        [("lang", pa.string()), ("chunk", pa.int64()), ("at", pa.int32()), ("mark", pa.int64())]).empty_table()


def _bits(table: pa.Table) -> pa.Table:
    """One row per chunk, with a bit set for each of its texts that is listed."""
    at = table["at"].to_numpy()
    bits = np.zeros(at.max() + 1, np.uint8)
    bits[at] = 1
    return table.select(["lang", "chunk"]).slice(0, 1).append_column("learned", pa.array([np.packbits(bits).tobytes()]))


def learned_texts(pairs: DataFrame, trusted: DataFrame, shards: int) -> DataFrame:
    """For every shard, the columns of LEARNED for the chunks that hold texts with a mark of ``trusted``."""
    listed = pairs.groupBy("lang", "shard").applyInArrow(_listed, "lang string, chunk long, at int, mark long")
    found = listed.join(trusted, "mark", "left_semi").groupBy("lang", "chunk").applyInArrow(_bits, LEARNED)
    return found.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, sorted in place: faster than np.unique, and in less memory."""
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def _words(row: dict) -> np.ndarray:
    return np.cumsum(_unpack(row["words"]), dtype=np.uint64)


class Shard:
    """The pairs of one shard and language: entries per text, and counts per fold of the learned texts.

    ``learned`` has bits for the texts of each chunk; without it, all texts that are fit are learned.
    """

    def __init__(self, rows: list[dict], learned: dict[int, bytes] | None = None):
        self.words = _distinct(np.concatenate([_words(r) for r in rows]))
        width, codes = np.uint64(max(len(self.words), 1)), []
        for row in rows:
            known = np.searchsorted(self.words, _words(row)).astype(np.uint64)
            first, second = np.divmod(np.cumsum(_unpack(row["pairs"]), dtype=np.uint64), np.uint64(max(len(known), 1)))
            codes.append(known[first] * width + known[second])
        self.pairs = _distinct(np.concatenate(codes))
        self.first, self.second = (half.astype(np.int32) for half in np.divmod(self.pairs, width))
        self.counts, self.entries = np.zeros((2, len(self.pairs)), np.int64), []
        while codes:
            row = rows[len(self.entries)]
            at = np.searchsorted(self.pairs, codes.pop(0)).astype(np.int32)
            folds = np.frombuffer(zstandard.decompress(row["folds"]), np.uint8)
            if learned is not None:
                bits = np.frombuffer(learned.get(row["chunk"], b"\0"), np.uint8)
                folds = folds + 2 * (1 - np.unpackbits(bits, count=len(folds)))
            owners, n = _unpack(row["owners"]).astype(np.int32), _unpack(row["n"]).astype(np.int32)
            for fold in (0, 1):
                mine = folds[owners] == fold
                np.add.at(self.counts[fold], at[mine], n[mine])
            self.entries.append((folds, at, owners, n))

    def facts(self) -> np.ndarray:
        """The FACTS of every word, first those of fold 0."""
        sums = lambda word, values: np.bincount(word, values, len(self.words)).astype(np.int64)
        return np.array([row for n in self.counts for row in (
            sums(self.first, n), sums(self.first, n == 1), sums(self.first, n == 2), sums(self.first, n > 2), sums(self.second, n > 0))])


def _how_many(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(of: np.ndarray) -> np.ndarray:
    """What is taken off counts of zero, one, two, and three or more, given how many are 1, 2, 3 and 4."""
    of = np.maximum(of, 1)
    y = of[0] / (of[0] + 2 * of[1])
    return np.array([0.0, *(min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))])


def _told(table: pa.Table, shards: int, learned: dict[int, bytes] | None = None) -> pa.Table:
    """What a shard knows of its words, in parts by word. The first part also keeps ``learned`` for the shard."""
    rows = table.to_pylist()
    shard = Shard(rows, learned)
    facts, parts = shard.facts(), _groups(shard.words % np.uint64(shards), shards)
    sums = [*_how_many(shard.counts[0]), *_how_many(shard.counts[1]), *[0] * 12]
    return pa.Table.from_pylist([
        {"lang": rows[0]["lang"], "part": p, "shard": rows[0]["shard"], "words": _pack(_gaps(shard.words[part])),
         "facts": _pack(facts[:, part].ravel()), "sums": sums if p == 0 else [0] * 20, "learned": learned if p == 0 else None} for p, part in enumerate(parts)], _WORD_ROWS)


_WORD_ROWS = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("shard", pa.int32()), ("words", pa.binary()),
                        ("facts", pa.binary()), ("sums", pa.list_(pa.int64())), ("learned", pa.map_(pa.int64(), pa.binary()))])


def _added(table: pa.Table, numbering: Numbering) -> pa.Table:
    """Adds up what all shards know of some words, and tells each shard the sums for its words.

    How often a word comes first is told only to shards that may hold such pairs.
    """
    rows = table.to_pylist()
    listed = [_words(r) for r in rows]
    words, at = np.unique(np.concatenate(listed), return_inverse=True)
    facts = np.concatenate([_unpack(r["facts"]).reshape(2 * FACTS, -1) for r in rows], axis=1)
    total = np.array([np.bincount(at, fact, len(words)) for fact in facts]).astype(np.int64)
    sums = np.sum([r["sums"] for r in rows], axis=0)
    for fold in (0, 1):
        follows = total[fold * FACTS + 4]
        sums[8 + 6 * fold : 14 + 6 * fold] = [*_how_many(follows), (follows > 2).sum(), follows.sum()]
    ends, out = np.cumsum([len(w) for w in listed]), []
    for row, w, end in zip(rows, listed, ends):
        facts = total[:, at[end - len(w) : end]].reshape(2, FACTS, -1)
        facts[:, :4] *= numbering.split(w) | (numbering.home(w) == row["shard"])
        out.append({**row, "words": None, "facts": _pack(facts.ravel()), "sums": [0] * 20 if out else sums.tolist()})
    return pa.Table.from_pylist(out, _WORD_ROWS)


def _scored(pairs: pa.Table, told: pa.Table) -> pa.Table:
    """Per text of a shard: negative log-probabilities of its words alone and after the word before, and their number."""
    rows, known = pairs.to_pylist(), sorted(told.to_pylist(), key=lambda row: row["part"])
    learned = known[0]["learned"]
    shard, sums = Shard(rows, None if learned is None else dict(learned)), known[0]["totals"]
    # The parts list their words in ascending order.
    order = np.argsort(np.argsort(shard.words % np.uint64(len(known)), kind="stable"))
    facts = np.concatenate([_unpack(r["facts"]).astype(np.uint32).reshape(2 * FACTS, -1) for r in known], axis=1)
    logs = []
    for fold in (0, 1):
        total, once, twice, more, follows = facts[fold * FACTS : (fold + 1) * FACTS, order].astype(np.int64)
        *few, many, every = sums[8 + 6 * fold : 14 + 6 * fold]
        if not every:
            logs.append((np.full(len(shard.words), np.nan), np.full(len(shard.pairs), np.nan)))
            continue
        cut, cut_pairs = discounts(np.array(few)), discounts(np.array(sums[4 * fold : 4 * fold + 4]))
        size = few[0] + few[1] + many
        unknown = (cut[1] * few[0] + cut[2] * few[1] + cut[3] * many) / every / (size + 1)
        word = (follows - cut[np.minimum(follows, 3)]) / every + unknown
        n, context = shard.counts[fold], np.maximum(total, 1)
        weight = np.where(total > 0, (cut_pairs[1] * once + cut_pairs[2] * twice + cut_pairs[3] * more) / context, 1.0)
        pair = (n - cut_pairs[np.minimum(n, 3)]) / context[shard.first] + weight[shard.first] * word[shard.second]
        logs.append((np.log(word), np.log(pair)))
    out = []
    for row, (folds, at, owners, n) in zip(rows, shard.entries):
        even = folds[owners] % 2 == 0
        sums_of = lambda values: np.bincount(owners, values, len(folds))
        per_text = np.array([*(
            sums_of(n * np.where(even, logs[1][i][which], logs[0][i][which])) * -LOG_UNITS for i, which in enumerate((shard.second[at], at))
        ), sums_of(n)])
        # Texts without a model count as having no words.
        whole = np.where(np.isnan(per_text).any(axis=0), 0, np.rint(np.maximum(per_text, 0))).astype(np.uint64)
        out.append({"chunk": row["chunk"], "texts": row["texts"], "sums": _pack(whole.ravel())})
    return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary())]))


def _per_text(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    # Equal chunks (of equal texts) are listed once per shard and copy; means stay the same.
    keys = next(_unpack(r["texts"]) for r in rows if r["texts"] is not None).view(np.int64)
    sums = sum(_unpack(r["sums"]).reshape(3, -1) for r in rows)
    known = sums[2] > 0
    alone, paired, n = sums[:, known]
    return pa.table({"text_key": keys[known], "word_score": alone / n / LOG_UNITS, "score": paired / n / LOG_UNITS})


def shards_for(texts: DataFrame) -> Numbering:
    """In how many shards the pairs of a table's texts are kept, and how their words are numbered there."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    return Numbering(texts.sparkSession.sparkContext, common_words(texts, chars), 1 + chars // SHARD_CHARS)


def scores(
    docs: DataFrame, numbering: Numbering, fit: Callable[[str], bool] | None = None, trusted: DataFrame | None = None
) -> DataFrame:
    """text_key, word_score and score of every text that has words and a model.

    ``docs`` has text_key, lang, text and learn; the models count the texts where learn is true and,
    where ``fit`` is given, that function is too. Where ``trusted`` is given, a table of marks, ``docs``
    also has a mark (long) and only texts whose mark is in that table are counted.
    They are interpolated modified Kneser-Ney: pairs by their counts, words by how many words
    they follow. Both scores are mean negative log-probabilities per word: ``score`` of each word
    after the one before it, ``word_score`` of the words alone. Copies of a text make its word
    pairs known, but hardly its words. Repeated texts have one row.
    """
    shards = int(numbering.shards)
    pairs = packed_pairs(docs, numbering, fit)
    by_shard = pairs.groupBy("lang", "shard")
    if trusted is None:
        told = by_shard.applyInArrow(lambda table: _told(table, shards), WORDS)
    else:
        learned = learned_texts(pairs, trusted, shards)
        bits = lambda table: dict(zip(table["chunk"].to_pylist(), table["learned"].to_pylist()))
        told = by_shard.cogroup(learned.groupBy("lang", "shard")).applyInArrow(lambda table, of: _told(table, shards, bits(of)), WORDS)
    added = told.groupBy("lang", "part").applyInArrow(lambda table: _added(table, numbering), WORDS)
    totals = added.groupBy("lang").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(20)]).alias("totals"))
    known = added.join(F.broadcast(totals), "lang")
    sums = by_shard.cogroup(known.groupBy("lang", "shard")).applyInArrow(_scored, SUMS)
    per_text = sums.groupBy("chunk").applyInArrow(_per_text, "text_key long, word_score double, score double")
    return per_text.groupBy("text_key").agg(F.first("word_score").alias("word_score"), F.first("score").alias("score"))
