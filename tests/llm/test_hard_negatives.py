"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyway.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double"


def brute_force(rows, is_anchor):
    good = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v):
            good[(i, label, tuple(math.floor(256 * float(np.float32(x))) for x in v))] = None
    out = []
    for i, label, v in good:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in good if j != i)
        for p, positive in [(-s, j) for s, j, other in scored if other == label][:5]:
            inside = [(-s, j) for s, j, other in scored if other != label and 50 * p <= -100 * s <= 95 * p]
            out += [(i, positive, k + 1, j, p, s) for k, (s, j) in enumerate(inside[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.3 * rng.normal(size=6)).tolist(), i % 4, 0.5) for i in range(600)]
    copies = [(1000 + i, rows[3][1], i % 3, 0.5) for i in range(200)]
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, 1, 0.5), (2001, [1.0] * 5 + [None], 1, 0.5), (2002, [nan] * 6, 1, 0.5), (2003, [inf] + [0.0] * 5, 1, 0.5)]
    odd += [(2004, [], 1, 0.5), (2005, [1.0] * 6, None, 0.5), (2006, [0.0] * 6, 2, 0.5), (2007, [1.0] * 3, 1, 0.5), (None, [1.0] * 6, 1, 0.5)]
    return rows + copies + odd + rows[:20] + [(10, rows[11][1], 3, 0.5)]


@pytest.mark.parametrize("cell_rows", [4, 1000])
def test_hard_negatives_equal_brute_force(spark, vectors, cell_rows):
    df = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, cell_rows=cell_rows, block=16)
    want = brute_force(vectors, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_no_vectors_and_no_anchors(spark, vectors):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.lit(False)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, 0.5), (2, [1.0], 1, 0.5), (3, [0.9], 2, 0.5)], SCHEMA)
    got = hard_negatives.mine_hard_negatives(one, F.lit(True)).collect()
    assert sorted((r.anchor_id, r.positive_id, r.negative_id) for r in got) == [(1, 2, 3), (2, 1, 3)]


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    one, two = rng.normal(size=7), rng.normal(size=5)
    got = list(hard_negatives.cells_by_bound(one, two))
    assert [b for b, _ in got] == pytest.approx(sorted((a + b for a in one for b in two), reverse=True))
    assert sorted(c for _, c in got) == list(range(35))
    assert all(b == pytest.approx(one[c // 5] + two[c % 5]) for b, c in got)


def test_search_ends_before_the_last_cell(spark):
    rng = np.random.default_rng(5)
    centres = 40 * rng.normal(size=(64, 8))
    vectors = np.floor(256 * (centres[np.arange(4096) % 64] + 0.1 * rng.normal(size=(4096, 8))))
    codes = hard_negatives.Codes(4, tuple(hard_negatives.fit_codebook(x, 16) for x in (vectors[:, :4], vectors[:, 4:])))
    rows = spark.createDataFrame([(i, 0, (v / 256).tolist()) for i, v in enumerate(vectors)], "id long, label long, vector array<double>")
    index = hard_negatives.write_index(rows, codes, 8, 256, 3)
    search = hard_negatives.Search(index, np.arange(20), np.zeros(20, np.int64), vectors[:20])
    best = search.positives(5)
    assert search.visits < 20 * (index.rows > 0).sum() / 2
    scores = vectors[:20] @ vectors.T
    scores[np.arange(20), np.arange(20)] = -np.inf
    assert best.score.reshape(20, 5).tolist() == (-np.sort(-scores, 1)[:, :5]).tolist()
