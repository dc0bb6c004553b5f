"""Mined negatives against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regkit.llm import hard_negatives
from regkit.llm.hard_negatives import Rows, integer_vectors, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")


def made_up_rows(n=400, dims=70):
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        rows.append((i, [float(np.float32(0.1 * (c + rng.gauss(0, 0.8)))) for c in centre], rng.randrange(4), "x"))
    same = [(n + i, rows[10][1], 1, None) for i in range(60)]  # many equal vectors: ties
    odd = [(900, None, 1, "x"), (910, rows[0][1], None, "x"), (920, [None] * dims, 1, "x"), (930, [NAN] * dims, 1, "x"), (940, [INF] * dims, 1, "x")]
    odd += [(950, [], 2, "x"), (960, [0.5, 3.0], 2, "x"), (None, rows[1][1], 1, "x"), rows[20], rows[20]]
    return rows + same + odd


def expected(rows, n_best=5):
    kept = {r[0]: r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])}
    vectors = {i: [math.floor(256 * x) for x in r[1]] for i, r in kept.items()}
    out = set()
    for a in (i for i in kept if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(vectors[a], v, strict=False)) for i, v in vectors.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if kept[i][2] == kept[a][2]][:n_best]:
            band = [i for i in order if kept[i][2] != kept[a][2] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(band[:n_best], 1)}
    return out


def mine(spark, rows):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA))
    found = mine_hard_negatives(spark, vectors, F.col("id") % 10 == 0).collect()
    assert len(set(found)) == len(found)
    return {tuple(r) for r in found}


@pytest.mark.parametrize("rows_held", [200_000, 90])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, rows_held):
    monkeypatch.setattr(hard_negatives, "ROWS_HELD", rows_held)
    monkeypatch.setattr(hard_negatives, "PAIRS_AT_ONCE", 1000)
    rows = made_up_rows()
    assert mine(spark, rows) == expected(rows)


def test_no_rows_and_one_label(spark):
    assert mine(spark, []) == set()
    assert mine(spark, [(0, [1.0], 1, "x"), (1, [1.0], 1, "x")]) == set()


def test_intervals_hold_the_product_and_are_narrow():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-100, 100, (300, 96)).astype(float)
    rows = Rows.__new__(Rows)
    codes, alignments, rows.rest = hard_negatives.encode(vectors)
    rows.ids, rows.codes, rows.alignments = np.arange(300), np.ascontiguousarray(codes.transpose(1, 2, 0)), alignments.T
    low, high = rows.intervals(vectors[:20])
    products = vectors[:20] @ vectors.T
    assert (low <= products).all() and (products <= high).all()
    lengths = np.linalg.norm(vectors[:20], axis=1)[:, None] * np.linalg.norm(vectors, axis=1)
    assert ((high - low) / lengths).mean() < 0.5
