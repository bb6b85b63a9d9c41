"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskledger.llm.collocations import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string"


def _plain(rows, least, top):
    """The same result from dictionaries of all phrases."""
    counts, totals = Counter(), Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    frequent = {k: n for k, n in counts.items() if n >= least and len(k[1]) > 1}
    inside = {
        (lang, p[i:j]) for (lang, p), n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
        if j - i < len(p) and n >= counts[lang, p[i:j]]
    }
    found = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, x, y, totals[lang], -score)
        for lang, listed in found.items() for rank, (score, a, p, x, y) in enumerate(sorted(listed)[:top], 1)
    )


def test_equals_a_plain_count(spark):
    rng = random.Random(5)
    words = ["new", "York", "city", "é", "the", "of", "a\x00b", " ", "ÿ", "state", "x"]
    phrases = ["New York city state", "kind regards from", "the of the of the of", "é ÿ é"]
    text = lambda: "".join(
        rng.choice([rng.choice(words), rng.choice(phrases)]) + rng.choice([" ", "  ", "\t", ", ", "\r\n", ". ", " "])
        for _ in range(rng.randint(0, 60)))
    rows = [(i, rng.choice(["en", "en", "de", None, "und", ""]), text(), "x") for i in range(300)]
    rows += [(300, "en", None, None), (301, None, "", None), (302, "en", "long words " * 30_000, None), *rows[:20]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, top in [(5, 2000), (30, 7)]:
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == _plain(rows, least, top)


def test_tables_without_frequent_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", "", None)], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", "a b", None), (2, None, None, None)], SCHEMA)).count() == 0
