"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from staymart.llm import hard_negatives, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every=100, k=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int)
    found = []
    for i in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:k]:
            near = (labels[order] != labels[i]) & (80 * scores[p] <= 100 * scores[order]) & (scores[order] <= scores[p])
            found += [(ids[i], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(order[near][:k])]
    return sorted(tuple(map(int, row)) for row in found)


def test_negatives_equal_brute_force_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(12, 8))
    vectors = centres[chance.integers(0, 12, 4000)] + chance.normal(size=(4000, 8)) * 0.4
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1000:1400] = vectors[1000]  # many ties
    vectors[2000:2200] = 0
    vectors[3000:3200] *= -1
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors.astype(np.float32), chance.integers(0, 5, 4000), strict=True))]
    odd = [(5000, None, 1, "x"), (5100, [], 1, "x"), (5200, [float("nan")] * 8, 1, "x"), (5300, [None] + [1.0] * 7, 1, "x"), (5400, rows[0][1], None, "x"), (5500, [1.0, 2.0], 1, "x"), (None, rows[0][1], 1, "x")]
    found = jobs.hard_negatives_of(spark.createDataFrame(rows + odd, SCHEMA))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute_force(rows)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 200


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.0], 1, "x"), (1, [0.5, 0.5], 1, "x"), (2, [0.45, 0.9], 2, "x"), (3, [0.4, 0.0], 2, "x"), (4, [0.9, 0.0], 2, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert list(map(tuple, hard_negatives.mine(table, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2, 128 * 256, 115 * 256)]
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
