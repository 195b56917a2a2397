"""Calendar rows arriving as a stream of files.

``ingest_calendar_stream``
    Appends every arriving calendar row, unchanged, to the bronze calendar
    table. The file sink and the checkpoint together write each row exactly
    once across restarts.

``maintain_occupancy``
    Keeps occupancy per city and month up to date. Every micro-batch writes, for
    each listing and month it touches, which days are there and which of them
    are unavailable, one bit for each day. Bits set twice stay set, so repeated
    and late rows count once however late they arrive, and a batch replayed
    after a restart, which rewrites its own part, never counts double. The result
    unites the bits of all batches and counts them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.plans import clean
from staymart.sources.files import arriving_files


def ingest_calendar_stream(
    spark: SparkSession, source: str, schema: StructType, table_path: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every calendar file now in ``source`` into the bronze table, then stop."""
    stream = arriving_files(spark, source, schema, files_per_batch)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("city")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def _write_delta(batch: DataFrame, batch_id: int, deltas: str) -> None:
    clean.months_of_availability(batch).write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")


def maintain_occupancy(
    spark: SparkSession, source: str, schema: StructType, deltas: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Fold every calendar file now in ``source`` into the occupancy deltas, then stop."""
    stream = arriving_files(spark, source, schema, files_per_batch)
    query = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _write_delta(df, batch_id, deltas))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def occupancy_result(spark: SparkSession, deltas: str) -> DataFrame:
    """Occupancy per city and month: the days in all batch deltas, each counted once."""
    try:
        parts = spark.read.parquet(deltas)
    except AnalysisException:
        schema = "city string, year int, month int, days bigint, unavailable_days bigint, occupancy double"
        return spark.createDataFrame([], schema)
    united = parts.groupBy("city", "listing_key", F.col("month").alias("first")).agg(F.bit_or("seen").alias("seen"), F.bit_or("taken").alias("taken"))
    out = united.groupBy("city", F.year("first").alias("year"), F.month("first").alias("month")).agg(
        F.sum(F.bit_count("seen")).alias("days"), F.sum(F.bit_count("taken")).alias("unavailable_days")
    )
    return out.withColumn("occupancy", F.try_divide(F.col("unavailable_days").cast("double"), F.col("days")))
