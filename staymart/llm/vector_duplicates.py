"""Near-duplicate vectors by spherical k-means cells and blocked products.

Every distinct vector belongs to the cell of its nearest centre, and visits each
other cell whose border lies within reach of the similarity threshold, so every
pair above it meets in the cell of each of its two members. Small cells are packed
into groups and large ones cut, so that a vector travels once to each group that
it visits and not once to each cell. Each task compares a group's own vectors with
a bounded number of visitors by matrix products, block by block, and returns
counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart import storage
from staymart.llm.components import components

BLOCK_ROWS = 2048
GROUP_ROWS = 16_384
SAMPLE_ROWS = 20_000
MOST_CELLS = 1024
ROWS_PER_CELL = 1000


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means: unit centres that maximise the cosine to their vectors."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], first)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[found] = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres[found])
    return centres


def _cells_to_visit(vectors: np.ndarray, centres: np.ndarray, distances: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and for every row and cell whether it visits it.

    A vector within ``reach`` of y that lies on the far side of the plane
    between two centres keeps y within ``reach`` of that plane.
    """
    nearness = vectors @ centres.T
    own = nearness.argmax(axis=1)
    slack = nearness[np.arange(len(own)), own][:, None] - nearness
    return own, slack <= reach * distances[own] + 1e-9


def _groups(sizes: dict[int, int], cells: int) -> list[list[int]]:
    """For every cell, the numbers of the groups that hold its own vectors: one
    group shared with other cells, or several where the cell is large."""
    groups, number, held = [], 0, 0
    for cell in range(cells):
        size = sizes.get(cell, 0)
        if held and held + size > GROUP_ROWS:
            number, held = number + 1, 0
        parts = max(1, -(-size // GROUP_ROWS))
        groups.append(list(range(number, number + parts)))
        number, held = (number + parts, 0) if parts > 1 else (number, held + size)
    return groups


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each column of a boolean matrix of links between rows and columns, a
    row or column that stands for its connected part; rows come first."""
    rows, columns = linked.shape
    row_label, column_label = np.arange(rows), np.full(columns, rows + columns)
    while True:
        column_new = np.minimum(column_label, np.where(linked, row_label[:, None], rows + columns).min(axis=0, initial=rows + columns))
        row_new = np.minimum(row_label, np.where(linked, column_new, rows + columns).min(axis=1, initial=rows + columns))
        if (column_new == column_label).all() and (row_new == row_label).all():
            return np.concatenate([row_label, column_label])
        row_label, column_label = row_new, column_new


def near_duplicates(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links,
    component_id and kept.

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least ``similarity``. n_links counts the other rows linked directly,
    component_id is the smallest vec_id that links lead to, and the row with
    that id is kept. Vectors that are null, empty, zero or hold a null or
    non-finite value link with nothing, as do vectors of different lengths. Rows
    with equal vectors are compared once, whatever their number. The centres
    are fitted on at most SAMPLE_ROWS vectors; all are compared.
    """
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    kind = kind if kind == "float" else "double"
    rows = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(usable, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    rows = storage.cut_lineage(rows.select("vec_id", F.when(usable, F.col("vector")).alias("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = storage.cut_lineage(distinct.where("node is not null"))
    parts = []
    for row in distinct.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).collect():
        parts.append(_compared(distinct.where(F.size("vector") == row["width"]), row["n"], similarity))
    schema = "node long, links long, root long"
    found = parts[0] if parts else rows.sparkSession.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.union(part)
    found = storage.cut_lineage(found)
    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    distinct = distinct.join(links, "node", "left").join(classes, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    joined = rows.join(distinct, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _compared(distinct: DataFrame, n: int, similarity: float) -> DataFrame:
    """Per task and vector: linked rows counted there, and a node it connects to."""
    sample = distinct.select("node", "vector").orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).toArrow().sort_by("node")
    sample = np.array(sample.column("vector").to_pylist())
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    centres = fit_centres(sample, max(1, min(MOST_CELLS, n // ROWS_PER_CELL)))
    distances = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) * len(centres) * centres.shape[1] <= 1 << 26 else np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    reach = math.sqrt(max(0.0, 2 - 2 * similarity))
    context = distinct.sparkSession.sparkContext
    shared = context.broadcast((centres, distances))

    def units(column: pa.Array, rows: int) -> np.ndarray:
        vector = column.flatten().to_numpy().astype(float).reshape(rows, -1)
        return vector / np.linalg.norm(vector, axis=1, keepdims=True)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                own, visits = _cells_to_visit(units(part.column(1), len(part)), *shared.value, reach)
                offsets = np.append(0, np.cumsum(visits.sum(axis=1))).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.nonzero(visits)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.astype(np.int32)), cells], names=["node", "vector", "copies", "own", "cells"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("node", "vector", "copies").mapInArrow(place, f"node long, vector {kind}, copies long, own int, cells array<int>")
    placed = storage.cut_lineage(placed)
    groups = _groups({row["own"]: row["count"] for row in placed.groupBy("own").count().collect()}, len(centres))
    groups_of = F.array(*(F.array(*map(F.lit, group)) for group in groups))
    own_groups = F.get(groups_of, F.col("own"))
    home = F.get(own_groups, F.pmod(F.xxhash64("node"), F.size(own_groups)).cast("int"))
    visited = F.array_distinct(F.flatten(F.transform("cells", lambda cell: F.get(groups_of, cell))))
    visitors = placed.select("node", "vector", "copies", F.explode(visited).alias("group"))
    blocks = {row["group"]: -(-row["count"] // GROUP_ROWS) for row in visitors.groupBy("group").count().collect()}
    blocks_of = F.array(*(F.lit(blocks.get(group, 1)) for group in range(groups[-1][-1] + 1)))
    own = placed.select("node", "vector", "copies", home.alias("group"), F.lit(True).alias("home"))
    own = own.select("*", F.explode(F.sequence(F.lit(0), F.get(blocks_of, F.col("group")) - 1)).alias("block"))
    block = F.pmod(F.xxhash64("node"), F.get(blocks_of, F.col("group"))).cast("int")
    visitors = visitors.select("*", F.lit(False).alias("home"), block.alias("block"))

    def compare(group: pa.Table) -> pa.Table:
        side = group.column("home").combine_chunks()
        (ids, copies, unit), (other_ids, other_copies, other) = (
            (part.column("node").to_numpy(), part.column("copies").to_numpy(), units(part.column("vector").combine_chunks(), len(part)) if len(part) else np.zeros((0, centres.shape[1])))
            for part in (group.filter(side), group.filter(pc.invert(side)))
        )
        counts, found = np.zeros(len(ids), np.int64), []
        short, other_short = unit.astype(np.float32), other.astype(np.float32)
        for i in range(0, len(ids), BLOCK_ROWS):
            for j in range(0, len(other_ids), BLOCK_ROWS):
                # Single precision leaves out what is far below; the rest is decided in double.
                near = short[i : i + BLOCK_ROWS] @ other_short[j : j + BLOCK_ROWS].T >= similarity - 1e-4
                rows, columns = i + np.flatnonzero(near.any(axis=1)), j + np.flatnonzero(near.any(axis=0))
                linked = unit[rows] @ other[columns].T >= similarity
                counts[rows] += (linked & (ids[rows][:, None] != other_ids[columns])) @ other_copies[columns]
                nodes, label = np.concatenate([ids[rows], other_ids[columns]]), _forest(linked)
                inside = label < len(nodes)
                edges = np.stack([nodes[inside], nodes[label[inside]]])
                found.append(edges[:, edges[0] != edges[1]])
        node, root = np.concatenate([np.zeros((2, 0), np.int64), np.stack([ids, ids])[:, counts > 0], *found], axis=1)
        links = np.concatenate([counts[counts > 0], np.zeros(len(node) - (counts > 0).sum(), np.int64)])
        return pa.table({"node": node, "links": links, "root": root})

    return own.unionByName(visitors).groupBy("group", "block").applyInArrow(compare, "node long, links long, root long")
