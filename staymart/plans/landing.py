"""The landing folder: which file versions arrived, and which are worth processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.operators.relational import first_per_key


def is_data_file(path) -> object:
    """False for '_SUCCESS' markers and temporary '.tmp-' files, by file name."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return (name != F.lit("_SUCCESS")) & ~name.contains(".tmp-")


def file_manifest(landed: DataFrame) -> DataFrame:
    """The latest version of each landed data file, with how many versions were seen."""
    files = landed.where(is_data_file(F.col("path")))
    versions = files.groupBy("path").agg(F.count_distinct("modified_at").alias("versions"))
    latest = first_per_key(files, ["path"], [F.col("modified_at").desc()])
    return latest.join(versions, "path").select(
        "path", "dataset", "city", "size_bytes", "modified_at", "versions", (F.col("size_bytes") == 0).alias("empty")
    )


def processable_versions(landed: DataFrame) -> DataFrame:
    """Distinct (path, modified_at) versions of non-empty data files."""
    files = landed.where(is_data_file(F.col("path")) & (F.col("size_bytes") > 0)).select(
        "path", "modified_at", "dataset", "city", "size_bytes"
    )
    return one_per_version(files)


def one_per_version(files: DataFrame) -> DataFrame:
    """One row per (path, modified_at), picked by a total order so reruns agree."""
    return first_per_key(
        files, ["path", "modified_at"], [F.col("size_bytes").desc(), F.col("dataset").asc(), F.col("city").asc()]
    )
