"""Landed files in, stored layers out.

Readers keep every landed value as text. Writers replace what was stored,
data and schema alike. A layer is never written to the path it is read from:
Spark's overwrite deletes the target before the job reads its input.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# GeoJSON boundary files: only these fields are read. ``coordinates`` is kept
# as JSON text because a file may mix Polygon and MultiPolygon nesting.
GEOJSON_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("neighbourhood", T.StringType()),
                                    T.StructField("neighbourhood_group", T.StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def read_multiline_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV whose quoted fields hold newlines and doubled quotes; all text.

    Multi-line CSV cannot be split inside a file, so each file is one task;
    listing files are small next to the calendar.
    """
    return spark.read.csv(
        path, header=True, multiLine=True, quote='"', escape='"',
        inferSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
    )


HEADER_BYTES = 1 << 20


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The files under some folders: path (as readers take it), source_file (as
    Spark reports it for rows), source_version (when it was last changed). Empty
    files are left out."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return found.select("path", F.col("_metadata.file_path").alias("source_file"), F.col("modificationTime").alias("source_version"))


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, names = batch.column("path").to_pylist(), []
        for path in paths:
            scheme, _, rest = path.rpartition(":")
            address = quote(path, safe=":/@") if scheme not in ("", "file") else "file:///" + quote(rest.lstrip("/"))
            system, inner = FileSystem.from_uri(address)
            with system.open_input_stream(inner) as file:
                text = file.read(HEADER_BYTES).decode("utf-8-sig", "replace")
            names.append(next(csv.reader(text.splitlines()), []))
        yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(names, pa.list_(pa.string()))], names=["path", "names"])


def read_csv_files(spark: SparkSession, paths: Sequence[str], multiline: bool) -> DataFrame:
    """Headed CSV files whose columns may stand in different orders; all text.

    Files with equal headers are read in one scan, and the scans are united by
    column name, so the plan grows with the number of different headers and not
    with the number of files. Adds source_file and source_version.
    """
    listed = spark.createDataFrame([(path,) for path in paths], "path string")
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in listed.mapInArrow(_first_lines, "path string, names array<string>").collect():
        groups.setdefault(tuple(row["names"]), []).append(row["path"])
    scans = []
    for names, members in sorted(groups.items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = spark.read.schema(schema).csv(
            members, header=True, multiLine=multiline, quote='"', escape='"',
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
        )
        scans.append(with_source(rows))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def with_source(rows: DataFrame) -> DataFrame:
    """Rows of landed files with source_file and source_version, which say where they are from."""
    return rows.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("source_version"))


def read_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Headed CSV with one record per line; all text; splittable."""
    return spark.read.csv(
        path, header=True, quote='"', escape='"', inferSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE",
    )


def read_geojson(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """FeatureCollection files, one row per file, one-line or pretty-printed."""
    return spark.read.schema(GEOJSON_SCHEMA).json(path, multiLine=True)


def arriving_files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files in a folder as a stream; a micro-batch takes all new files
    unless ``files_per_batch`` says how many."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def read_parquet(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_by_city(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table partitioned by city. City names stay text, also those made of digits.

    Pass the schema where the table may hold no file yet.
    """
    stored = schema or spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([T.StructField("city", T.StringType()) if f.name == "city" else f for f in stored])).parquet(path)


def write_parquet(frames: Mapping[str, DataFrame], root: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Write each named DataFrame under root/name as Parquet, replacing it."""
    for name, df in frames.items():
        overwrite_table(df, f"{root.rstrip('/')}/{name}", partition_by=partition_by, gather=gather)


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows dealt out by partition, in even shares, before they are written."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    format: str = "parquet",
    gather: bool = True,
) -> None:
    """Replace the data and the schema stored at a path.

    With Delta, pass ``format="delta"``; ``overwriteSchema`` is set for it.
    Rows are first gathered by the partition columns, so that files follow the
    data's size: a large partition is split, a small one gets one file. Pass
    ``gather=False`` for rows that already lie together by these columns.
    """
    writer = (gathered(df, partition_by) if gather else df).write.format(format).mode("overwrite")
    if format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], chosen: Sequence[tuple[str, ...]]) -> None:
    """Replace the chosen partitions of a table by the rows of ``df``, which has no others.

    ``chosen`` lists their values of ``partition_by``. Files of other partitions
    are not touched. Partitions that get no row are emptied: Spark's dynamic
    overwrite alone would leave their old rows.
    """
    before = _partition_files(df, path, partition_by, chosen)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    left = before & _partition_files(df, path, partition_by, chosen)
    for folder in {file.rpartition("/")[0] for file in left}:
        df.sparkSession.createDataFrame([], df.drop(*partition_by).schema).write.mode("overwrite").parquet(unquote(folder))


def _partition_files(df: DataFrame, path: str, partition_by: Sequence[str], chosen: Sequence[tuple[str, ...]]) -> set[str]:
    """The files that hold rows of the chosen partitions. No column is read."""
    keys = T.StructType([df.schema[name] for name in partition_by])
    try:
        stored = df.sparkSession.read.schema(keys).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    wanted = df.sparkSession.createDataFrame(list(chosen), keys)
    found = stored.select(*partition_by, F.col("_metadata.file_path").alias("_stored_in")).distinct().join(wanted, list(partition_by), "left_semi")
    return {row["_stored_in"] for row in found.collect()}


def replace_table(
    df: DataFrame, name: str, location: str, format: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace a catalog table stored at a location, and return it."""
    writer = gathered(df, partition_by).write.format(format).mode("overwrite").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
