"""Sample documents so that their tokens meet target shares.

Documents are counted by source, language and topic. Iterative proportional
fitting scales the counted tokens until each of the three marginals has its
target share, never asking for more than there is, and a document is kept with
the probability that its cell needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart import storage

REST = "(rest)"
POOL = "\0"  # begins the names of pools, and no value of a real table


def tokens_of(text: Column) -> Column:
    """Pieces between spaces, about the number of words. Null texts have none."""
    pieces = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    return F.when(F.length(text) > 0, pieces).otherwise(0).cast("long")


def form_of(text: Column) -> Column:
    """What a text is made of, as a topic for corpora that name none: ``table``
    (columns between bars), ``symbols`` (strewn with marks) or ``prose``, which
    empty texts are too."""
    def share(mark: str) -> Column:
        return F.try_divide(F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit(""))), F.length(text))

    return F.when(share("|") > 0.01, "table").when(share("#") + share("$") > 0.02, "symbols").otherwise("prose")


def tempered(tokens: DataFrame, most: int, power: float = 0.5) -> tuple[dict[str, float], DataFrame]:
    """Target shares that lift rare values of (value, n): tokens to a power,
    normalised over all values.

    The ``most`` largest values have their own. All others are pooled with those of
    about the same size (within a quarter of a power of two), which need nearly the
    same factor; the second result, (value, pool), says where each of them went.
    """
    pool = F.concat(F.lit(POOL), F.floor(4 * F.log2("n")))
    lifted = storage.cut_lineage(tokens.where("n > 0").select("value", pool.alias("pool"), F.pow("n", F.lit(power)).alias("lifted")))
    largest = {row["value"]: row["lifted"] for row in lifted.orderBy(F.desc("lifted"), "value").limit(most).collect()}
    others = lifted.where(~F.col("value").isin(list(largest)))
    pooled = {row["pool"]: row["lifted"] for row in others.groupBy("pool").agg(F.sum("lifted").alias("lifted")).collect()}
    total = sum(largest.values()) + sum(pooled.values())
    return {REST: 0.0} | {value: x / total for value, x in (largest | pooled).items()}, others.select("value", "pool")


def rake(have: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], budget: float, rounds: int = 200) -> np.ndarray:
    """Tokens to take from each cell, at most what it has.

    ``codes`` gives each cell's value in every dimension, ``targets`` the share
    of each value. Targets of values that no cell has are spread over the rest;
    where cells run out, the marginals come as near as the rounds bring them.
    """
    take = have * (budget / max(have.sum(), 1e-300))
    for _ in range(rounds):
        for code, target in zip(codes, targets, strict=True):
            present = np.bincount(code, have, len(target)) > 0
            wanted = np.where(present, target, 0.0)
            held = np.bincount(code, take, len(target))
            factor = np.divide(wanted * budget / max(wanted.sum(), 1e-300), held, out=np.zeros(len(target)), where=held > 0)
            take = np.minimum(take * factor[code], have)
    return take


def mix(
    docs: DataFrame, keep_share: float, targets: dict[str, dict[str, float]] | None = None, max_values: int = 1000, seed: int = 1,
    powers: dict[str, float] | None = None,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, lang, topic, n_tokens), with
    probability and kept.

    ``targets`` has shares of tokens by value for source, lang and topic; a
    missing dimension gets ``tempered`` shares, with its power in ``powers`` if it
    has one there; a power of 1 keeps the present shares. ``keep_share`` is the share of all
    tokens to keep. Values without a target, nulls included, count as one
    value; of a dimension without targets, the ``max_values`` largest stand for
    themselves, and the others are evened out by size. Only counts by value or pool,
    and by cell, reach the driver. Documents without tokens are never kept. A document's draw depends on its id and the
    seed alone, so repeated rows stay or go together.
    """
    names = ["source", "lang", "topic"]
    docs = storage.cut_lineage(docs.select("doc_id", *(F.coalesce(F.col(n).cast("string"), F.lit(REST)).alias(n) for n in names), "n_tokens"))
    shares, placed = {}, docs
    for name in names:
        cell = F.lit(REST)
        if targets and name in targets:
            shares[name] = {REST: 0.0} | targets[name]
        else:
            counts = docs.groupBy(F.col(name).alias("value")).agg(F.sum("n_tokens").alias("n"))
            shares[name], pools = tempered(counts, max_values, (powers or {}).get(name, 0.5))
        own = F.col(name).isin([v for v, share in shares[name].items() if not v.startswith(POOL) and (v != REST or share > 0)])
        if any(v.startswith(POOL) for v in shares[name]):
            # Rows of large values match nothing here; keys of their own spread them over all tasks.
            key = F.when(own, F.concat(F.lit(POOL), F.xxhash64("doc_id"))).otherwise(F.col(name))
            placed = placed.withColumn("_value", key).join(pools.withColumnRenamed("value", "_value"), "_value", "left")
            cell = F.coalesce("pool", cell)
        placed = placed.select(*(c for c in placed.columns if c not in ("_value", "pool")), F.when(own, F.col(name)).otherwise(cell).alias(f"{name}_cell"))
    keys = [f"{n}_cell" for n in names]
    cells = placed.groupBy(*keys).agg(F.sum("n_tokens").alias("n")).orderBy(*keys).toPandas()
    values = {n: list(shares[n]) for n in names}
    codes = [cells[f"{n}_cell"].map({v: i for i, v in enumerate(values[n])}).to_numpy(np.int64) for n in names]
    have = cells["n"].to_numpy(float)
    take = rake(have, codes, [np.array(list(shares[n].values())) for n in names], keep_share * have.sum())
    cells["probability"] = np.divide(take, have, out=np.zeros(len(have)), where=have > 0)
    table = docs.sparkSession.createDataFrame(cells.drop(columns="n"), ", ".join(f"{k} string" for k in keys) + ", probability double")
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) * F.lit(2.0**-53)
    found = placed.join(F.broadcast(table), keys, "left")
    return found.select("doc_id", *names, "n_tokens", "probability", ((F.col("n_tokens") > 0) & (drawn < F.col("probability"))).alias("kept"))
