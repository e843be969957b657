"""Hard negatives against a plain search of all pairs. The vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, rank int"


@pytest.mark.parametrize("size", [1, 200, 10**6, 10**12])
def test_packed_scores_are_exact(size):
    r = np.random.default_rng(size)
    a, v = (r.integers(-size, size + 1, (n, 5)) for n in (7, 13))
    expected = a.astype(object) @ v.astype(object).T
    assert (hard_negatives.packed_scores(a.astype(float), v.astype(float)) == expected).all()


def by_all_pairs(rows, is_anchor, positives, negatives):
    def whole(v):
        return [math.floor(x * 256) for x in v]

    rows = [(i, whole(v), label) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, a, label in filter(lambda row: is_anchor(row[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), j, other) for j, v, other in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(n, k) for n, k, other in scored if other != label and -30 * p <= -100 * n <= -90 * p][:negatives]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [131_072, 40])
def test_equals_search_of_all_pairs(spark, monkeypatch, block):
    r = random.Random(5)
    rows = [(i, [round(r.gauss(0.1, 0.4), 1) for _ in range(4)], r.choice([0, 0, 0, 1, 2, 7])) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.1, 0.0, 0.2], i % 2) for i in range(60)]  # copies: equal scores
    rows += [(2000, None, 1), (2010, [0.1, None, 0.3, 0.1], 1), (2020, [float("nan")] * 4, 0), (2030, [float("inf"), 0.0, 0.0, 0.0], 0)]
    rows += [(2040, [0.1] * 4, None), (2050, [], 0), (2060, [0.9, 0.8], 2), (2070, [0.0] * 4, 5), (2080, [3e4, 1.0, 2.0, -1e3], 1)]
    monkeypatch.setattr(hard_negatives, "ANCHORS", block // 4)
    monkeypatch.setattr(hard_negatives, "VECTORS", block)
    vectors = spark.createDataFrame([(*row, "x", 0) for row in rows], SCHEMA)
    out = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, 3, 4)
    expected = by_all_pairs(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(expected) > 100 and sorted(map(tuple, out.collect())) == expected


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
