"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

Words that are frequent in the corpus are compiled, with their token ids, into a minimal
acyclic automaton: words share both their beginnings and their endings, and the sum of the
numbers along a word's path is the row of its ids. Every task maps the automaton's arrays
into memory. Words outside the lexicon are merged exactly by the vocabulary's merge rules, so
the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import tempfile
import unicodedata
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskledger.llm.texts import map_texts, saved, without

WORD = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _latin_word() -> re.Pattern:
    """WORD for texts of Latin-1 characters, where the standard module is twice as fast."""
    letters, numbers = (
        "".join(re.escape(chr(i)) for i in range(256) if unicodedata.category(chr(i))[0] == kind) for kind in "LN"
    )
    return re.compile(f"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{numbers}]|[^\t-\r \x85\xa0{letters}{numbers}]+")


LATIN_WORD = _latin_word()

# Longer words are always merged afresh: they are rare and would bloat the automaton.
MAX_WORD = 40

# A task remembers the ids of this many distinct words before it starts anew.
MEMO_WORDS = 400_000


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in a folder of tokenizer files ($TOKENIZER_DIR by default)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def normalize(text: str) -> str:
    """Composed, lower-case text. A capital sigma is lowered as a letter of its own."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def split_words(text: str) -> list[str]:
    """The words, digits and runs of symbols of a text without control tokens."""
    text = normalize(text)
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD.findall(text)
    return LATIN_WORD.findall(text)


class Words:
    """Splits texts into words and the control tokens that the vocabulary names."""

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        self.control = {t["content"]: t["id"] for t in config["added_tokens"]}
        names = sorted(self.control, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __call__(self, text: str) -> list[str]:
        if self.cut is None or not self.cut.search(text):
            return split_words(text)
        out: list[str] = []
        for i, part in enumerate(self.cut.split(text)):
            out += [part] if i % 2 else split_words(part)
        return out


class Lexicon:
    """A minimal acyclic automaton over words, held in flat arrays.

    ``keys`` holds every transition as state * 2^21 + character, sorted; ``targets`` the
    state it leads to and ``steps`` the number of words that sort before those reached
    through it. Words are looked up many at a time, one character of each per step.
    """

    def __init__(self, keys, targets, steps, final, starts, ids):
        self.keys, self.targets, self.steps, self.final = keys, targets, steps, final
        self.starts, self.ids = starts, ids

    @classmethod
    def compile(cls, entries: dict[str, list[int]]) -> Lexicon:
        words = sorted(entries)
        states: dict[tuple, int] = {}
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                path[-1][1][-1][1] = states.setdefault((final, tuple(map(tuple, edges))), len(states))

        last = ""
        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            close(shared)
            for char in word[shared:]:
                path[-1][1].append([ord(char), 0])
                path.append([False, []])
            path[-1][0], last = True, word
        close(0)
        states[False, tuple(map(tuple, path[0][1]))] = len(states)

        reach, keys, targets, steps = [], [], [], []
        for state, (final, edges) in enumerate(states):
            below = int(final)
            for char, target in edges:
                keys.append((state << 21) + char)
                targets.append(target)
                steps.append(below)
                below += reach[target]
            reach.append(below)
        lists = [entries[w] for w in words]
        return cls(
            np.array(keys, np.int64), np.array(targets, np.int32), np.array(steps, np.int32),
            np.array([f for f, _ in states], np.int8),
            np.cumsum([0, *map(len, lists)]).astype(np.int32), np.array([i for x in lists for i in x], np.uint32),
        )

    FIELDS = (("keys", np.int64), ("targets", np.int32), ("steps", np.int32), ("final", np.int8),
              ("starts", np.int32), ("ids", np.uint32))

    def pack(self) -> tuple[list[int], bytes]:
        """The arrays' lengths, and their bytes in the order of FIELDS, each padded to 8 bytes."""
        return [len(getattr(self, n)) for n, _ in self.FIELDS], b"".join(
            getattr(self, n).tobytes().ljust(-(-getattr(self, n).nbytes // 8) * 8, b"\0") for n, _ in self.FIELDS
        )

    @classmethod
    def mapped(cls, packed: tuple[list[int], bytes]) -> Lexicon:
        """The lexicon on a memory-mapped file that vanishes with the process."""
        lengths, data = packed
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            area = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        arrays, at = [], 0
        for (_, kind), n in zip(cls.FIELDS, lengths):
            arrays.append(np.frombuffer(area, kind, n, at))
            at += -(-n * np.dtype(kind).itemsize // 8) * 8
        return cls(*arrays)

    def find(self, words: list[str]) -> list[bytes | None]:
        """Each word's token ids as little-endian bytes, or None for a word not held."""
        if not len(self.keys) or not words:
            return [None] * len(words)
        sizes = np.array([len(w) if len(w) <= MAX_WORD else 0 for w in words])
        state = np.where(sizes > 0, len(self.final) - 1, -1)
        row = np.zeros(len(words), np.int64)
        chars = np.frombuffer("".join(w for w, n in zip(words, sizes) if n).encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum(sizes) - sizes
        for depth in range(int(sizes.max())):
            live = np.flatnonzero((sizes > depth) & (state >= 0))
            key = (state[live] << 21) + chars[first[live] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            row[live] += np.where(hit, self.steps[at], 0)
            state[live] = np.where(hit, self.targets[at], -1)
        held = (state >= 0) & (self.final[state] == 1)
        return [self.ids[self.starts[r] : self.starts[r + 1]].tobytes() if h else None for r, h in zip(row.tolist(), held)]


class Merger:
    """Merges a normalized word into token ids by the vocabulary's merge rules."""

    def __init__(self, vocabulary: str):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.model, self.byte_level = tokenizer.model, tokenizer.pre_tokenizer[1]

    def __call__(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):  # printable ASCII stands for itself
            word = self.byte_level.pre_tokenize_str(word)[0][0]
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()


class Codec:
    """Encodes and decodes texts inside one task."""

    def __init__(self, vocabulary: str, packed_lexicon: tuple[list[int], bytes]):
        self.words = Words(vocabulary)
        self.merge = Merger(vocabulary)
        self.lexicon = Lexicon.mapped(packed_lexicon)
        self.pieces = pieces(vocabulary)
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        words = [self.words(t) for t in texts]
        new = list({w for text in words for w in text if w not in self.memo})
        found = dict(zip(new, self.lexicon.find(new)))
        found |= {w: np.array([i], "<u4").tobytes() for w, i in self.words.control.items() if w in found}
        self.memo |= {w: self.merge(w) if ids is None else ids for w, ids in found.items()}
        return [b"".join(map(self.memo.__getitem__, text)) for text in words]

    def decode(self, ids: bytes) -> str:
        """The pieces of the ids separated by spaces, as for any vocabulary without a decoder."""
        return " ".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def pieces(vocabulary: str) -> list[str]:
    """The vocabulary's pieces by id."""
    by_id = {i: t for t, i in Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True).items()}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def frequent_words(docs: DataFrame, vocabulary: str, size: int) -> list[str]:
    """The corpus's most frequent words, ``size`` at most, counted over every whole text.

    Words are taken by levels of frequency, each whole or not at all, so only a level's size and
    the chosen words reach the driver.
    """

    def prepare_counts(batches):
        split = Words(vocabulary)
        counts: Counter = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(w for w in split(text) if len(w) <= MAX_WORD)
                if len(counts) > 500_000:
                    yield flush()
        yield flush()

    counts = docs.where("text IS NOT NULL").select("text").mapInArrow(prepare_counts, "word string, n bigint")
    level = F.floor(F.log2(F.sum("n")) * 16).alias("level")
    levelled = saved(counts.groupBy("word").agg(level))
    least, taken = None, 0
    for row in levelled.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > size:
            break
        least = row["level"]
    return [] if least is None else sorted(r["word"] for r in levelled.where(F.col("level") >= least).collect())


def _codec(docs: DataFrame, vocabulary_file: str | None, lexicon_size: int):
    """A function that makes a task's codec, with the lexicon of the corpus broadcast.

    The broadcast is bounded by ``lexicon_size`` words of at most MAX_WORD characters.
    """
    with open(vocabulary_file or vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    control = Words(vocabulary).control
    words = [w for w in frequent_words(docs, vocabulary, lexicon_size) if w not in control]
    merge = Merger(vocabulary)
    packed = Lexicon.compile({w: np.frombuffer(merge(w), "<u4").tolist() for w in words}).pack()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, packed))
    return lambda: Codec(*shared.value)


def encode(docs: DataFrame, vocabulary_file: str | None = None, lexicon_size: int = 50_000) -> DataFrame:
    """Adds ``token_ids``, the ids of each whole text as an array of integers.

    A NULL text encodes like an empty one, to no ids. Control tokens written in a text are
    read as such. A column already named ``token_ids`` is replaced.
    """
    make = _codec(docs, vocabulary_file, lexicon_size)

    def prepare():
        codec = make()

        def compute(texts):
            ids = codec.encode(texts)
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<i4")))]

        return compute

    return map_texts(docs, prepare, "token_ids array<int>")


def decode(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that each row's ``token_ids`` stand for (NULL: empty)."""
    with open(vocabulary_file or vocabulary_path(), encoding="utf-8") as file:
        table = encoded.sparkSession.sparkContext.broadcast(pieces(file.read()))

    @F.pandas_udf("string")
    def join(column):
        look = table.value.__getitem__
        return column.map(lambda ids: "" if ids is None else " ".join(map(look, ids)))

    return without(encoded, ["decoded"]).withColumn("decoded", join("token_ids"))


def round_trip(docs: DataFrame, vocabulary_file: str | None = None, lexicon_size: int = 50_000) -> DataFrame:
    """Digests of every text's encoding and of what it decodes to, per document.

    Columns: doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers)
    and decoded_sha256 (UTF-8). Both directions run in one pass over the texts.
    """
    make = _codec(docs, vocabulary_file, lexicon_size)

    def prepare():
        codec = make()

        def compute(texts):
            counts, encoded, decoded = [], [], []
            for ids in codec.encode(texts):
                counts.append(len(ids) // 4)
                encoded.append(sha256(ids).hexdigest())
                decoded.append(sha256(codec.decode(ids).encode()).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

        return compute

    return map_texts(docs, prepare, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])
