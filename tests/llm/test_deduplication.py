"""Line, substring and near-duplicate removal against plain versions on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from riskledger.llm import line_dedup, simhash, substring_dedup


def _texts(seed: int, letters: str = "ab cdé\n") -> list[str | None]:
    """Texts pieced together from shared passages, with odd ones among them."""
    rng = random.Random(seed)
    shared = ["".join(rng.choice(letters) for _ in range(300)) for _ in range(4)]
    out: list[str | None] = [None, "", "a" * 300, "a" * 49, "a" * 50, "ab" * 100, "x\n\n\n\ny"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(300)
            parts.append(rng.choice(shared)[start : start + rng.randint(0, 140)])
        out.append("".join(parts))
    return out + out[20:30]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_substrings_of_earlier_documents_are_removed(spark):
    texts, length = _texts(1), 50
    seen: set[bytes] = set()
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_strings(_table(spark, texts), length).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        for k, string in enumerate(strings):
            gone[k : k + length] |= string in seen
        seen.update(strings)
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone]), i


def test_later_three_line_windows_are_removed(spark):
    texts = ["a\nb\nc\nd", "x\nb\nc\nd\ny\n\n\n\n", "a\nb\nc", None, "", "q\nq\nq\nq\nq", "\n\n\n", "a\nb", *_texts(2, "ab\n")]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(_table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if any(window):
                gone |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        want = "\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text
        assert (got[i]["text"], got[i]["n_removed"]) == (want, len(gone)), i


def test_columns_named_like_added_ones_are_replaced_and_others_kept(spark):
    docs = spark.createDataFrame([(1, "a", 5, "y", "z")], "doc_id long, text string, N_Lines int, covered string, starts string")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "covered", "starts", "n_lines", "n_removed", "removed"]
    assert got.first()[:4] == (1, "a", "y", "z")


def test_documents_without_id_stay(spark):
    rows = [(None, "one text"), (None, "another one entirely"), (1, "a third text"), (2, "a third text"), (3, "and a fourth")]
    got = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([r for r in rows if r[0] != 2], key=str)


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("text", ["", "One", "one TWO", "É é\ta\x0bb  c d", "a b c d e f g a b c d"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == _fingerprint(text)


def test_fingerprints_within_the_distance_share_a_component(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(sorted(values))]
    table = spark.createDataFrame(rows, "bits long, doc_id long")
    group = list(range(len(rows)))

    def root(i):
        return i if group[i] == i else root(group[i])

    ordered = sorted(values)
    for i, a in enumerate(ordered):
        for j in range(i):
            if (a ^ ordered[j]).bit_count() <= 3:
                group[root(i)] = root(j)
    found = list(range(len(rows)))

    def found_root(i):
        return i if found[i] == i else found_root(found[i])

    for src, dst in simhash.links(table, 3).collect():
        assert (ordered[src] ^ ordered[dst]).bit_count() <= 3
        found[found_root(src)] = found_root(dst)
    pairs = lambda of: {(i, j) for i in range(len(rows)) for j in range(i) if of(i) == of(j)}
    assert pairs(root) == pairs(found_root)


def test_empty_tables(spark):
    empty = _table(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
    assert substring_dedup.remove_repeated_strings(empty).count() == 0
