"""Connected components of a link table, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart import storage


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Replace each node's links by links to the smallest node beside it.

    ``links`` holds (high, low) with high > low. With ``only_larger`` a node
    passes its smallest neighbour to the larger ones, else to the smaller.
    """
    if only_larger:
        beside = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        beside = beside.union(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    else:
        beside = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = beside.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
    moved = (beside.where("other > node") if only_larger else beside).join(smallest, "node")
    moved = moved.select(F.col("other").alias("high"), F.col("smallest").alias("low"))
    if not only_larger:
        moved = moved.union(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
    return moved.where("high > low").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that has no smaller one."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links lead to, for every node
    that has a link to another one; smallest nodes themselves are left out.

    ``links`` has columns a and b. Links run both ways; rows with a null, and
    nodes linked to themselves alone, are left out. Each round joins links with
    one row per node and never brings a node's neighbours together, and the
    number of links does not grow. Rounds are written to the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links = storage.store(links)
    while not _settled(links):
        links = storage.store(_towards_smallest(_towards_smallest(links, only_larger=True), only_larger=False))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
