"""Quality rules: repetition and length limits, and perplexity bands per language.

The perplexity comes from word n-gram models that Spark counts over all texts that keep the
repetition and length limits, per language. Texts far more predictable than others of their
language (strings of common words) and far less predictable (debris, wrong language) are
rejected. How far is measured by the spread of the language's own texts.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm import language_model
from riskledger.llm.texts import map_texts, saved

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A text is kept when its log-perplexity lies within this many standard deviations of its
# language's median. The deviation is told from the median distance, which debris hardly moves.
DEVIATIONS = 4.0
PER_MEDIAN_DISTANCE = 1.4826

# The least median distance, for languages with few or very uniform texts.
LEAST_DISTANCE = 0.05

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight that occur twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    with np.errstate(over="ignore"):
        mix = np.uint64(0x9E3779B97F4A7C15)
        rolled, factor = np.array(list(map(hash, words)), np.int64).view(np.uint64), mix
        for half in (1, 2, 4):
            rolled = rolled[:-half] * factor + rolled[half:]
            factor = factor * factor
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(rolled, twice))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts of COUNTS. Words are separated by spaces and the controls tab to carriage return."""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def too_short_or_repeated(n_words, n_repeat_words):
    """Whether a text fails the limits, for numbers as well as for columns."""
    return (n_words < MIN_WORDS) | (n_repeat_words * 100 > n_words * MAX_REPEAT_PERCENT)


def within_limits(text: str) -> bool:
    words = text.encode("utf-8", "replace").split()
    return not too_short_or_repeated(len(words), repeated_words(words))


def measured(docs: DataFrame, keep: Iterable[str]) -> DataFrame:
    """The columns ``keep``, the counts of COUNTS and base_failed per document."""

    def prepare():
        return lambda texts: list(map(pa.array, np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS)).T.copy()))

    keyed = docs.select("doc_id", "lang", "text", language_model.text_key().alias("text_key"))
    counts = map_texts(keyed, prepare, ", ".join(f"{c} bigint" for c in COUNTS), keep=keep)
    return counts.withColumn("base_failed", too_short_or_repeated(F.col("n_words"), F.col("n_repeat_words")))


def _limits(measures: DataFrame, deviations: float) -> DataFrame:
    """Per language the least and highest word_score and the highest score of texts to keep."""
    middle = lambda value: F.percentile_approx(value, 0.5, 10_000)
    names = ["word_score", "score"]
    sound = measures.where(~F.col("base_failed"))
    medians = sound.groupBy(F.col("lang").alias("of")).agg(*[middle(c).alias(f"{c}_median") for c in names])
    far = {c: F.greatest(middle(F.abs(F.col(c) - F.col(f"{c}_median"))), F.lit(LEAST_DISTANCE)) * PER_MEDIAN_DISTANCE * deviations for c in names}
    median = {c: F.first(f"{c}_median") for c in names}
    return sound.join(medians, F.col("lang").eqNullSafe(F.col("of"))).groupBy("of").agg(
        (median["word_score"] - far["word_score"]).alias("least_word_score"),
        *[(median[c] + far[c]).alias(f"most_{c}") for c in names],
    )


def _judged(docs: DataFrame, deviations: float) -> DataFrame:
    known = docs.withColumn("lang", F.when(F.col("lang") != "", F.col("lang")))
    counts = measured(known, ["doc_id", "lang", "text_key"])
    texts = known.select(language_model.text_key().alias("text_key"), "lang", "text", F.lit(True).alias("learn"))
    scores = language_model.scores(texts, language_model.shards_for(known), within_limits)
    measures = saved(counts.join(scores, "text_key", "left"))
    within = F.col("word_score").between(F.col("least_word_score"), F.col("most_word_score")) & (F.col("score") <= F.col("most_score"))
    return measures.join(_limits(measures, deviations), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "text_key", "doc_id", *COUNTS, F.exp("score").alias("perplexity"), "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )


def judge(docs: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """doc_id, the counts of COUNTS, perplexity, base_failed and kept, for every document.

    base_failed marks texts under MIN_WORDS words (NULL and empty ones too) and texts with
    over MAX_REPEAT_PERCENT percent of their words in repeated windows. Of the others those
    within their language's limits are kept. The lower limit reads words alone, so a text is
    not rejected for having copies. An empty language counts as NULL, and NULL is a language
    of its own. Perplexity is per word, and NULL where it cannot be told. The verdict depends
    on language and text only; documents without doc_id get one like any others.
    """
    return _judged(docs, deviations).drop("text_key")


def passing(docs: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """The documents that the rules keep, with all their columns, also those without doc_id."""
    kept = _judged(docs, deviations).where("kept").select("text_key").distinct()
    key = F.xxhash64(F.when(F.col("lang") != "", F.col("lang")), "text")
    return docs.join(kept, key == kept["text_key"], "left_semi")
