"""Listings over time: current state, change data and slowly changing hosts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from staymart.functions import parse
from staymart.operators.relational import first_per_key, latest_scrape
from staymart.sources import files

TRACKED_COLUMNS = ["price", "number_of_reviews", "host_is_superhost", "host_listings_count", "availability_365",
                   "room_type"]


def current_listings(rows: DataFrame) -> DataFrame:
    """One row per (city, id): the greatest (last_scraped, scrape_id), compared as text."""
    return latest_scrape(rows)


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, root: str) -> DataFrame:
    """Merge a batch of listing rows into the stored current-state table ``table``.

    A newer row replaces the stored one, an equal or older one is ignored, and
    keys absent from the batch stay. The table is partitioned by city and only
    the cities present in the batch are touched: their stored rows (a pruned
    read) and the batch are reduced to the latest row per key, written to new
    folders under ``root``, and only then are those partitions pointed at the
    new folders. Stored files are never overwritten while they are read, other
    cities are neither read nor rewritten, and merging the same batch again
    leaves the same state.
    """
    columns = batch.columns
    location = f"{root.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    if not spark.catalog.tableExists(table):
        current_listings(batch).write.mode("errorifexists").partitionBy("city").option("path", location).saveAsTable(
            table
        )
        return spark.table(table).select(*columns)
    cities = [r.city for r in batch.select("city").distinct().collect()]
    touched = spark.table(table).where(F.col("city").isin(*cities)).select(*columns)
    merged = current_listings(touched.unionByName(batch))
    merged.write.mode("errorifexists").partitionBy("city").parquet(location)
    existing = {tuple(r)[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for city in cities:
        spec = f"city='{_sql_text(city)}'"
        folder = f"{location}/city={_partition_dir(city)}"
        if f"city={_partition_dir(city)}" in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{_sql_text(folder)}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION '{_sql_text(folder)}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*columns)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def _partition_dir(value: str) -> str:
    """A partition value as Spark escapes it in folder names."""
    special = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(ch):02X}" if ch in special or ord(ch) < 0x20 else ch for ch in value)


def listing_change_log(listings: DataFrame) -> DataFrame:
    """For each listing re-scraped: the tracked columns that changed, with old and new text."""
    distinct_rows = listings.select("city", "id", "last_scraped", "scrape_id", *TRACKED_COLUMNS).distinct()
    order = Window.partitionBy("city", "id").orderBy("last_scraped", "scrape_id")
    with_prev = distinct_rows.withColumns({f"_prev_{c}": F.lag(c).over(order) for c in TRACKED_COLUMNS}).withColumn(
        "_has_prev", F.lag(F.lit(1)).over(order).isNotNull()
    )
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
                F.struct(F.lit(c).alias("column_name"), F.col(f"_prev_{c}").alias("old_value"),
                         F.col(c).alias("new_value")),
            )
            for c in TRACKED_COLUMNS
        ]
    )
    exploded = with_prev.where("_has_prev").select(
        "city", "id", parse.strict_date("last_scraped").alias("changed_on"), F.explode(changes).alias("change")
    )
    return exploded.where(F.col("change").isNotNull()).select(
        "city", "id", "change.column_name", "change.old_value", "change.new_value", "changed_on"
    )


HOST_TUPLE = ["host_name", "host_is_superhost", "host_response_time"]
MERGES = "number long, batch_id string, version string"


def host_day_counts(listings: DataFrame) -> DataFrame:
    """Per host, scrape day and attribute tuple: the number ``n`` of listings rows."""
    rows = listings.where(F.col("host_id").isNotNull()).select(
        parse.big_integer("host_id").alias("host_id"),
        "host_name",
        parse.flag("host_is_superhost").alias("host_is_superhost"),
        "host_response_time",
        parse.strict_date("last_scraped").alias("day"),
    ).where(F.col("day").isNotNull() & F.col("host_id").isNotNull())
    return rows.groupBy("host_id", "day", *HOST_TUPLE).agg(F.count(F.lit(1)).alias("n"))


def observed_host_days(counts: DataFrame) -> DataFrame:
    """Per host and scrape day: the most frequent attribute tuple, from counts of one or more batches.

    Ties go to the smallest tuple in text order, NULL first.
    """
    counted = counts.groupBy("host_id", "day", *HOST_TUPLE).agg(F.sum("n").alias("n"))
    return first_per_key(
        counted, ["host_id", "day"], [F.col("n").desc(), *[F.col(c).asc_nulls_first() for c in HOST_TUPLE]]
    ).select("host_id", "day", *HOST_TUPLE)


def host_versions(observed: DataFrame) -> DataFrame:
    """Versions from observed days: consecutive days with one tuple form one version."""
    order = Window.partitionBy("host_id").orderBy("day")
    prev = F.struct(*[F.lag(c).over(order) for c in HOST_TUPLE])
    this = F.struct(*[F.col(c) for c in HOST_TUPLE])
    starts = observed.withColumn("_starts", F.lag("day").over(order).isNull() | ~this.eqNullSafe(prev)).where(
        "_starts"
    )
    return starts.select(
        "host_id", *HOST_TUPLE,
        F.col("day").alias("valid_from"),
        F.lead("day").over(order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def host_history(listings: DataFrame) -> DataFrame:
    """Slowly changing host dimension: attribute versions with their validity periods.

    Per host and scrape date the observed tuple is the most frequent among that
    day's rows (ties to the smallest tuple); consecutive dates with the same
    tuple form one version.
    """
    return host_versions(observed_host_days(host_day_counts(listings)))


def merge_host_history(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of listings rows into the stored host history under ``root``; return the versions.

    Each batch's tuple counts per host and scrape day are stored, and the
    versions are derived from the sums of all batches. So a scrape day may
    arrive in several batches, in any order, and a batch merged again under its
    ``batch_id`` replaces only itself. Counts and versions go to a new folder,
    which ``root/merges`` lists once it is complete: a merge that stops halfway
    leaves the stored dimension as it was. Merges run one at a time.
    """
    merges = _merges(spark, root)
    version = uuid.uuid4().hex[:12]
    host_day_counts(batch).write.mode("errorifexists").parquet(f"{root}/{version}/counts")
    latest = {merge["batch_id"]: merge["version"] for merge in merges} | {batch_id: version}
    counts = spark.read.parquet(*(f"{root}/{v}/counts" for v in latest.values()))
    host_versions(observed_host_days(counts)).write.mode("errorifexists").parquet(f"{root}/{version}/versions")
    spark.createDataFrame([(len(merges), batch_id, version)], MERGES).coalesce(1).write.mode("append").parquet(f"{root}/merges")
    return spark.read.parquet(f"{root}/{version}/versions")


def _merges(spark: SparkSession, root: str) -> list[Row]:
    """The completed merges in their order; none before the first one."""
    try:
        return spark.read.schema(MERGES).parquet(f"{root}/merges").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def dim_host_current(listings: DataFrame) -> DataFrame:
    """One row per host from its latest scraped row; a unique key, unlike the host dimension."""
    hosted = listings.where(F.col("host_id").isNotNull())
    latest = first_per_key(
        hosted,
        ["host_id"],
        [F.col("last_scraped").desc_nulls_last(), F.col("scrape_id").desc_nulls_last(), F.col("id").asc()],
    )
    return latest.select(
        parse.big_integer("host_id").alias("HostID"),
        "host_name",
        parse.flag("host_is_superhost").alias("host_is_superhost"),
        parse.integer("host_listings_count").alias("host_listings_count"),
        parse.integer("host_total_listings_count").alias("host_total_listings_count"),
        "host_response_time",
    )
