"""Listing scrapes arriving as a stream, applied to a current-state table by key."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from staymart.plans import history
from staymart.sources.files import arriving_files


def upsert_listings_stream(
    spark: SparkSession, source: str, schema: StructType, table: str, root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Merge every listings file now in ``source`` into the catalog table ``table``, then stop.

    Each micro-batch is merged with :func:`staymart.plans.history.merge_latest`:
    the greatest (last_scraped, scrape_id) per (city, id) wins, so a batch
    replayed after a restart leaves the table as it was.
    """
    stream = arriving_files(spark, source, schema, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: history.merge_latest(spark, table, df, root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
