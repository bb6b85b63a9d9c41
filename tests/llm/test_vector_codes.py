"""Vector codes against a plain k-means on the same integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from riskledger.llm.vector_codes import code_errors, nearest, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, code string, parts int"


def _plain(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, [math.floor(256 * np.float32(x)) for x in v], label) for i, v, label, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    assign = lambda: [[min((distance(cut(v, p), e), k) for k, e in enumerate(books[p])) for p in range(parts)] for _, v, _ in kept]
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                held = [cut(v, p) for (_, v, _), code in zip(kept, codes) if code[p][1] == k]
                if held:
                    books[p][k] = [sum(xs) // len(held) for xs in zip(*held)]
    codes, by_label = assign(), {}
    for (_, _, label), code in zip(kept, codes):
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in code)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in code), sum(d for d, _ in code), by_label[label], digest)
            for (i, _, label), code in zip(kept, codes)]


def test_equals_plain_k_means(spark):
    rng = random.Random(9)
    centres = [[rng.uniform(-1, 1) for _ in range(32)] for _ in range(9)]
    near = lambda: [x + rng.gauss(0, 0.05) for x in rng.choice(centres)]
    rows = [(i, near(), rng.choice([None, 1, 2]), "x", 1) for i in rng.sample(range(10_000), 400)]
    rows += [(20_000 + i, [rng.choice([0.0, 0.5, -0.001])] * 32, 1, None, None) for i in range(60)]
    rows += [(-3, None, 1, None, 1), (-2, [0.5] * 31 + [None], 1, None, 1), (-1, [float("nan")] * 32, 1, None, 1),
             (-4, [float("-inf")] * 32, 1, None, 1), (-5, [], None, None, None)]
    got = code_errors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == _plain(rows)


def test_balls_find_what_comparing_all_finds():
    rng = np.random.default_rng(1)
    for spread in (2, 20, 2000):
        points, book = rng.integers(-spread, spread, (3000, 4)), rng.integers(-spread, spread, (64, 4))
        before = nearest(points, book + rng.integers(-2, 3, book.shape))[0]
        for start in (before, rng.integers(0, 64, len(points))):
            for got, want in zip(reassign(points, book, start), nearest(points, book)):
                assert (got == want).all()


def test_few_vectors_and_none(spark):
    few = [(i, [float(i)] * 16, None, None, None) for i in (3, 1, 3)]
    assert sorted(map(tuple, code_errors(spark.createDataFrame(few, SCHEMA)).collect())) == _plain(few)
    assert code_errors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert code_errors(spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)).count() == 0
