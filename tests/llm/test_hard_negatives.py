"""Hard negatives against a search over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from keyedstreams.llm.hard_negatives import _curve, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def plain_negatives(rows, positives=5, negatives=5, percent=80) -> list[tuple]:
    out = []
    for anchor, vector, label in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-float(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and -percent * score <= -100 * s[0]
                    and -s[0] <= -score][:negatives]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.select("anchor_id", "positive_id", "rank", "negative_id",
                                       "positive_score", "negative_score").collect()))


@pytest.mark.parametrize("width,spread", [(2, 6), (7, 40)])
def test_equals_search_over_all_rows(spark, width, spread):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 9, (400, width)).astype(float)
    vectors[100:220] = vectors[100]  # one large group of copies
    rows = [(int(i), v.tolist(), int(label)) for i, v, label in zip(
        rng.permutation(2000)[:400], vectors, rng.integers(0, 3, 400))]
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    got = hard_negatives(df, "vec_id % 10 = 0", block_rows=16, stretch=9)
    assert found(got) == plain_negatives(rows)


def test_odd_rows(spark):
    rows = [(0, [3.0, 4.0], 1), (1, [3.0, 4.0], 1), (2, [3.0], 2), (3, [0.0, 6.0], 2),
            (4, [1.0, 5.0], 2), (10, [0.0, 0.0], 2)]
    odd = [(5, None, 1), (6, [3.0, None], 2), (7, [float("nan"), 9.0], 2), (8, [3.0, 4.0], None),
           (9, [float("inf"), 1.0], 1), (None, [3.0, 4.0], 2), (4, [2.0, 5.0], 2), (3, [0.0, 6.0], 2)]
    df = spark.createDataFrame([(*r, None) for r in rows + odd], SCHEMA)
    padded = [(i, v + [0.0] * (2 - len(v)), label) for i, v, label in rows]
    got = hard_negatives(df, "vec_id % 10 = 0")
    assert found(got) == plain_negatives(padded)
    assert found(got)[0] == (0, 1, 1, 3, 25.0, 24.0)
    assert found(hard_negatives(df.limit(0), "vec_id % 10 = 0")) == []


def test_curve_visits_neighbours(spark):
    for width, bits in ((2, 3), (3, 2), (5, 2)):
        cells = np.array(list(np.ndindex(*[1 << bits] * width)), dtype=np.uint8)
        keys = [bytes(k) for k in _curve(cells, bits)]
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)].astype(int)
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
