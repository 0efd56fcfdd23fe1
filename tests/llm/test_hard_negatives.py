"""Hard negatives against full sorts, and exact products of matrices."""

import math

import numpy as np
import pytest

from lapsewatch.llm.hard_negatives import mine_hard_negatives, strassen, tile_products

SCHEMA = "vec_id bigint, embedding array<double>, label int, id bigint, block int"


def expected(rows, anchors):
    ids, vectors, labels = (np.array(x) for x in zip(*sorted(rows)))
    weights, out = np.floor(256 * vectors).astype(int), []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = weights @ weights[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[i], ids[p], n, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:3], 1)]
    return sorted(out)


def test_like_full_sorts(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 9))
    rows = [(i, np.round(centres[i % 6] + rng.normal(size=9), 1).tolist(), int(rng.integers(4))) for i in range(240)]
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(30)] + [(400, [0.0] * 9, 1), (401, rows[0][1], 77)]
    unusable = [(402, None, 1), (403, [], 1), (404, [math.nan] * 9, 1), (405, [1.0, None] * 4, 1), (406, [math.inf] * 9, 1), (407, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*row, 5, 5) for row in rows + unusable + rows[:3]], SCHEMA).repartition(3)
    anchors = [*range(0, 240, 10), 300, 301, 400, 401]
    asked = table.filter(table.vec_id.isin(anchors) | (table.vec_id > 401))
    want = expected(rows, anchors)
    assert sorted(map(tuple, mine_hard_negatives(table, asked, anchor_block=7, candidate_block=60).collect())) == want and len(want) > 100
    assert mine_hard_negatives(table.limit(0), asked).isEmpty() and mine_hard_negatives(table, asked.limit(0)).isEmpty()


def test_products_are_exact():
    rng = np.random.default_rng(4)
    for m, k, n, reach in [(1, 1, 1, 9), (70, 67, 131, 500), (64, 128, 200, 2 ** 27), (0, 40, 40, 9)]:
        a, b = rng.integers(-reach, reach, (m, k)), rng.integers(-reach, reach, (k, n))
        assert (strassen(a, b) == a @ b).all()
    with pytest.raises(ValueError):
        tile_products(np.full((2, 3), 1e12), np.full((2, 3), 1e12))
