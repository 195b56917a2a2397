"""Relational operators the jobs share.

All are compositions of Spark's own operators. Keyed reductions use
``row_number`` filtered to the first rows, which Spark plans with a partial
per-partition limit before the shuffle, so repeated keys are thinned out
map-side; column pruning reaches through them to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_key(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by the given total order."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by a total order, numbered 1..k."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).where(F.col(rank_column) <= k)


def latest_scrape(listings: DataFrame) -> DataFrame:
    """One row per (city, id): greatest last_scraped, then greatest scrape_id.

    Rows equal in id and scrape_id are copies, so the pick is deterministic.
    """
    return first_per_key(
        listings,
        ["city", "id"],
        [F.col("last_scraped").desc_nulls_last(), F.col("scrape_id").desc_nulls_last()],
    )


def count_where(condition: Column) -> Column:
    """Rows for which the condition holds, as bigint."""
    return F.count(F.when(condition, F.lit(1)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_double(c: ColumnLike) -> Column:
    """Mean as double, exact for decimals: exact sum first, then one division."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))
