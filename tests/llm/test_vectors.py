"""Vector near-duplicates and link components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from staymart.llm import vector_duplicates
from staymart.llm.components import components
from staymart.llm.vector_duplicates import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("group_rows", [vector_duplicates.GROUP_ROWS, 150])
def test_links_equal_brute_force_with_odd_vectors(spark, monkeypatch, group_rows):
    monkeypatch.setattr(vector_duplicates, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vector_duplicates, "ROWS_PER_CELL", 100)
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(60, 16))
    vectors = np.repeat(middle, 50, axis=0) + rng.normal(size=(3000, 16)) * 0.22
    vectors[:500] = vectors[0]
    vectors = vectors.astype(np.float32)
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] + [1.0] * 15), (5005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(*o, 0) for o in odd], SCHEMA)
    found = {r["vec_id"]: r for r in near_duplicates(table).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    while (new := np.where(linked, label, len(unit)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [found[i]["n_links"] for i in range(3000)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(3000)] == label.tolist()
    assert all(found[i]["kept"] == (found[i]["component_id"] == i) for i in range(3000))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert components(spark.createDataFrame([(1, 1), (None, 2)], "a int, b int")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(7, 8), (8, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}
