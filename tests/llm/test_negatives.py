"""Hard negatives against all scores in memory; the matrix product against the plain one."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (57, 33, 91), (64, 64, 64), (130, 24, 25), (49, 200, 51)])
def test_strassen_is_exact(shape):
    n, k, m = shape
    chance = np.random.default_rng(1)
    a, b = chance.integers(-(2**62), 2**62, (n, k)), chance.integers(-(2**62), 2**62, (k, m))
    assert (negatives.strassen(a, b) == a @ b).all()


def plain(rows: list[tuple]) -> Counter:
    rows = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = Counter()
    for anchor in (x for x in rows if x[0] % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], row[2])), row[0], row[1]) for row in rows if row is not anchor)
        for score, positive, _ in [x for x in scored if x[2] == anchor[1]][:5]:
            inside = [x for x in scored if x[2] != anchor[1] and 50 * -score <= 100 * -x[0] <= 95 * -score]
            out.update((anchor[0], positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(inside[:3], 1))
    return out


def test_same_rows_as_all_scores_in_memory(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_PER_TILE", 7)
    monkeypatch.setattr(negatives, "ROWS_PER_TILE", 60)
    chance = random.Random(2)
    rows = [(i, chance.randrange(4), [chance.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += [(i, i % 4, [0.5] * 6) for i in range(300, 500)]  # one vector many times: ties
    rows += [rows[10], rows[10], (600, None, [0.5] * 6), (610, 1, None), (620, 1, [0.5, None]), (630, 1, [float("nan")] * 6), (640, 2, [float("inf")] * 6)]
    rows += [(650, 2, [0.5, 1.0]), (660, 3, []), (670, 9, [0.5] * 6), (None, 1, [0.5] * 6)]
    vectors = spark.createDataFrame([(*x, 5, "r") for x in rows], "vec_id bigint, label int, embedding array<float>, rank int, row string")
    got = negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, got.collect())) == plain(rows)
    assert negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
