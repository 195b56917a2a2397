"""Silver: boundaries flattened to well-known text, and the wide listing-day table.

Silver joins every listings row to its calendar days and to the boundary
features of its neighbourhood, in one plan for all cities. It keeps the
landed text as it is; only the two t/f flags are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions import geometry, parse
from staymart.sources.tables import LISTINGS_COLUMNS

# Listing columns silver drops: night limits clash with the calendar's own,
# and the free-text neighbourhood is replaced by the cleansed name.
LISTING_COLUMNS_DROPPED = ["minimum_nights", "maximum_nights", "neighbourhood"]
LISTING_RENAMES = {"id": "listing_id", "neighbourhood_cleansed": "neighbourhood"}
CALENDAR_COLUMNS_DROPPED = ["price"]


def features(shapes: DataFrame) -> DataFrame:
    """One row per boundary feature: city, feature_no, neighbourhood, geometry.

    ``polygons`` is the geometry as array<polygon<ring<vertex>>>; a Polygon is
    wrapped as a MultiPolygon of one. NULL or empty feature lists give no rows.
    """
    exploded = shapes.select("city", F.posexplode("features").alias("feature_no", "feature"))
    return exploded.select(
        "city",
        "feature_no",
        F.col("feature.properties.neighbourhood").alias("neighbourhood"),
        F.col("feature.geometry.type").alias("geometry_type"),
        F.col("feature.geometry.coordinates").alias("coordinates"),
        geometry.multipolygon(
            F.col("feature.geometry.type"), F.col("feature.geometry.coordinates")
        ).alias("polygons"),
    )


def build_boundaries(shapes: DataFrame) -> DataFrame:
    """city, neighbourhood and geometry_wkt for every boundary feature."""
    return features(shapes).select(
        "city", "neighbourhood", geometry.multipolygon_wkt(F.col("polygons")).alias("geometry_wkt")
    )


def boundary_keys(shapes: DataFrame) -> DataFrame:
    """Distinct (city, neighbourhood) names that some boundary feature carries.

    The names are taken out of the feature array before it is exploded, so
    the scan reads only ``properties.neighbourhood``, never the geometry.
    """
    names = shapes.select("city", F.explode(F.col("features.properties.neighbourhood")).alias("neighbourhood"))
    return names.where(F.col("neighbourhood").isNotNull()).distinct()


def silver_listing_columns() -> list[str]:
    """Listing columns as silver names them, in file order, city first."""
    kept = [c for c in LISTINGS_COLUMNS if c not in LISTING_COLUMNS_DROPPED and c != "city"]
    return ["city"] + [LISTING_RENAMES.get(c, c) for c in kept]


SILVER_CALENDAR_COLUMNS = ["date", "available", "adjusted_price", "minimum_nights", "maximum_nights"]


def silver_columns() -> list[str]:
    return silver_listing_columns() + SILVER_CALENDAR_COLUMNS + ["geometry_wkt"]


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Listings reshaped for the join: clashing columns dropped, keys renamed, flag encoded."""
    return (
        listings.drop(*LISTING_COLUMNS_DROPPED)
        .withColumnsRenamed(LISTING_RENAMES)
        .withColumn("host_is_superhost", parse.flag("host_is_superhost"))
    )


def prepare_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar reshaped for the join: its price dropped, availability encoded."""
    return calendar.drop(*CALENDAR_COLUMNS_DROPPED).withColumn("available", parse.flag("available"))


def build_silver(listings: DataFrame, calendar: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The wide listing-day table.

    Inner joins on (city, listing_id) and on (city, neighbourhood), compared
    exactly: unmatched rows and NULL keys vanish, repeated rows on any side
    multiply. Listings meet their boundary text first, and the calendar last, in
    a merge join: its rows, which repeat a listing's long texts every day, come
    out in order of city, so that storing them by city moves and sorts none.
    """
    with_shapes = prepare_listings(listings).join(boundaries.select("city", "neighbourhood", "geometry_wkt"), ["city", "neighbourhood"])
    joined = with_shapes.hint("merge").join(prepare_calendar(calendar), ["city", "listing_id"])
    return joined.select(*silver_columns())
