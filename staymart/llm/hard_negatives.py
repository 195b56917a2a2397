"""Hard negatives: vectors of another label that score nearly as high as a positive.

The threshold algorithm finds each anchor's best rows. For every dimension, a
block of rows is kept sorted by that component. An anchor reads these lists from
the end that its own component's sign favours, all lists to the same depth, and
scores every row that it meets as a whole. The components at the depth reached
bound the score of all rows not met yet; once that bound falls strictly below
the last place of every window that the anchor wants filled, it stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart import storage

BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 50_000
#: Depths at which anchors stop to compare, as shares of a block.
DEPTHS = (0.03, 0.12, 0.3, 0.6, 1.0)


@dataclass
class Windows:
    """What anchors of one width look for: per anchor, rows of its own label or
    of others whose scores lie in each of its windows."""

    anchor: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


class Block:
    """Rows of one width, with each dimension's rows in ascending order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ascending = np.argsort(self.vectors.T, axis=1, kind="stable")
        self.descending = self.ascending[:, ::-1].copy()
        self.depths = np.unique(np.ceil(np.array(DEPTHS) * len(ids)).astype(np.int64))

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """For each anchor and depth, the most that a row not met by then can score."""
        dimensions = np.arange(self.vectors.shape[1])[:, None]
        lowest = self.vectors[self.ascending[:, self.depths - 1], dimensions]
        highest = self.vectors[self.descending[:, self.depths - 1], dimensions]
        return np.maximum(anchors, 0) @ highest + np.minimum(anchors, 0) @ lowest

    def best(self, wanted: Windows, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The first ``k`` rows in each window, by falling score and rising id:
        the anchor's place, the window's, the row's and the score."""
        bounds = self.bounds(wanted.vectors)
        # Half the memory, where single precision still holds every sum exactly.
        longest = np.sqrt((self.vectors**2).sum(axis=1).max(initial=0) * (wanted.vectors**2).sum(axis=1).max(initial=0))
        kind = np.float32 if longest < 1 << 24 else np.float64
        vectors, anchors, found = self.vectors.astype(kind), wanted.vectors.astype(kind), []
        for i, anchor in enumerate(anchors):
            up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
            fits = (self.labels == wanted.label[i]) == wanted.same_label
            fits &= self.ids != wanted.anchor[i]
            met, depth = np.zeros(len(self.ids), bool), 0
            held, scores = np.zeros(0, np.int64), np.zeros(0, kind)
            open_windows = np.flatnonzero(wanted.low[i] <= wanted.high[i])
            for bound, reached in zip(bounds[i], self.depths.tolist(), strict=True):
                if not len(open_windows):
                    break
                before = met.copy()
                met[self.ascending[up, depth:reached].ravel()] = True
                met[self.descending[down, depth:reached].ravel()] = True
                if reached == len(met):
                    met[:] = True  # an anchor of zeros reads no list
                fresh = np.flatnonzero(met & ~before & fits)
                score = vectors[fresh] @ anchor
                near = score >= wanted.low[i, open_windows].min()
                held, scores = np.append(held, fresh[near]), np.append(scores, score[near])
                depth, still, all_met = reached, [], met.all()
                for window in open_windows.tolist():
                    low, high = wanted.low[i, window], wanted.high[i, window]
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    full = len(inside) >= k and np.partition(scores[inside], -k)[-k] > bound
                    if full or bound < low or all_met:
                        first = inside[np.lexsort((held[inside], -scores[inside]))[:k]]
                        found.append((np.full(len(first), i), np.full(len(first), window), held[first], scores[first]))
                    else:
                        still.append(window)
                open_windows = np.array(still, np.int64)
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, np.int64),) * 4


def _vectors(batch: pa.RecordBatch | pa.Table, name: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places of the rows of each width, and their vectors as one array."""
    column = batch.column(name)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    begins = np.cumsum(sizes) - sizes
    return [(rows := np.flatnonzero(sizes == size), values[begins[rows, None] + np.arange(size)]) for size in np.unique(sizes).tolist()]


def _search(rows: DataFrame, anchors: pa.Table, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows in every window of the anchors, over all blocks:
    anchor_id, window, place, id and score."""
    wanted = {}
    for at, vectors in _vectors(anchors, "vector"):
        part = anchors.take(pa.array(at))
        low, high = (np.array(part.column(name).to_pylist(), float).reshape(len(at), -1) for name in ("low", "high"))
        wanted[vectors.shape[1]] = Windows(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors, low, high, same_label)
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        for at, vectors in _vectors(table, "vector"):
            if vectors.shape[1] in shared.value:
                part, windows = table.take(pa.array(at)), shared.value[vectors.shape[1]]
                block = Block(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors)
                anchor, window, row, score = block.best(windows, k)
                columns = [windows.anchor[anchor], window, block.ids[row], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "window", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                if size + len(part) > BLOCK_ROWS:
                    yield from compare(held)
                    held, size = [], 0
                held.append(part)
                size += len(part)
        if held:
            yield from compare(held)

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, "anchor_id long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: float = 0.8, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for
    which ``anchors`` is true.

    Components are rounded down to whole parts of 1 / ``scale``, and a row's score
    is its inner product with the anchor. An anchor's positives are its first
    ``positives`` other rows of the same label, and a positive's negatives are the
    first ``negatives`` rows of other labels that score at most as much as the
    positive and at least ``least`` of it (in whole hundredths). Higher scores come
    first, and smaller ids among equal ones. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without label, vector or id, or with a component that is null or not
    finite, take no part; vectors are compared with those of their own length.
    Scores are exact up to 2**53. Every row is compared, in blocks, with
    ANCHORS_AT_ONCE anchors at a time, so a broadcast stays within that many.
    """
    usable = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    count, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()
    rows = storage.store(rows.repartition(max(1, -(-count // BLOCK_ROWS), min(count // 1024, rows.sparkSession.sparkContext.defaultParallelism))))
    groups, found = max(1, -(-chosen // ANCHORS_AT_ONCE)), []
    hundredths = int(round(100 * least))
    for group in range(groups):
        some = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)).drop("anchor")
        every = some.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
        best = storage.store(_search(rows, every.toArrow(), True, positives).select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
        # A window from least * score up to the score, in whole numbers.
        window = F.struct("place", F.ceil(F.col("positive_score") * hundredths / 100).cast("double").alias("low"), F.col("positive_score").cast("double").alias("high"))
        windows = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("w"))
        missing = F.array_repeat(F.struct(F.lit(0).alias("place"), F.lit(1.0).alias("low"), F.lit(0.0).alias("high")), F.lit(positives) - F.size("w"))
        windows = windows.select(F.col("anchor_id").alias("vec_id"), F.concat("w", missing).alias("w"))
        wanted = some.join(windows, "vec_id").select("vec_id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
        worst = _search(rows, wanted.toArrow(), False, negatives).select(
            "anchor_id", (F.col("window") + 1).alias("positive"), F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
        )
        joined = worst.join(best.withColumnRenamed("place", "positive"), ["anchor_id", "positive"])
        found.append(joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
    return reduce(DataFrame.union, found)
