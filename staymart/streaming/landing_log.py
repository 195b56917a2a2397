"""Incremental landing: process each landed file version exactly once.

A durable log of processed (path, modified_at) versions is kept as a Parquet
table. Each run takes the versions of data files that the log lacks, skipping
'_SUCCESS' markers, temporary '.tmp-' files and empty files, and appends them
to the log. A run that stops before its append commits leaves the log as it
was, so running again neither repeats nor skips a version; readers of the log
also collapse any version recorded twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staymart.plans import landing

LOG_COLUMNS = ["path", "modified_at", "dataset", "city", "size_bytes"]


def processed_versions(spark: SparkSession, log_path: str) -> DataFrame | None:
    """The versions recorded so far, one row each; None before the first run."""
    try:
        log = spark.read.parquet(log_path)
    except AnalysisException:
        return None
    return landing.one_per_version(log.select(*LOG_COLUMNS))


def record_new_versions(spark: SparkSession, landed: DataFrame, log_path: str) -> DataFrame:
    """Append the landed file versions not yet processed to the log; return the whole log."""
    candidates = landing.processable_versions(landed).select(*LOG_COLUMNS)
    done = processed_versions(spark, log_path)
    fresh = candidates if done is None else candidates.join(done.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    fresh.write.mode("append").parquet(log_path)
    return processed_versions(spark, log_path)
