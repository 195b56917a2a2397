"""Where listings really are: spatial joins against the boundary polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions import geometry
from staymart.operators import spatial
from staymart.plans import silver as silver_plan


def locate_listings(listings: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per listing: its stated neighbourhood and the boundary feature that contains its point.

    ``listings`` is listing level (typed). When several features contain the
    point, the smallest name in byte order wins; NULL when none does.
    """
    features = silver_plan.features(shapes).where(F.col("polygons").isNotNull())
    inside = spatial.points_in_polygons(
        listings.select("city", "id", "latitude", "longitude"),
        features.select("city", "feature_no", "neighbourhood", "polygons"),
        point_key=["city", "id"],
        feature_key=["feature_no", "neighbourhood"],
    )
    located = inside.groupBy("city", "id").agg(F.min("neighbourhood").alias("located"))
    return listings.select("city", "id", F.col("neighbourhood_cleansed").alias("stated")).join(
        located, ["city", "id"], "left"
    )


def neighbourhood_mismatch(located: DataFrame, listings: DataFrame) -> DataFrame:
    """Per city and stated neighbourhood: listings located elsewhere or outside every boundary."""
    coords = listings.select(
        "city", "id", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("has_point")
    )
    rows = located.join(coords, ["city", "id"])
    outside = F.col("located").isNull() & F.col("has_point")
    elsewhere = F.col("located").isNotNull() & ~F.col("located").eqNullSafe(F.col("stated"))
    out = rows.groupBy("city", "stated").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(outside, 1)).alias("outside"),
        F.count(F.when(elsewhere, 1)).alias("elsewhere"),
    )
    return out.withColumn(
        "mismatch_share", F.try_divide((F.col("outside") + F.col("elsewhere")).cast("double"), F.col("listings"))
    )


def neighbourhood_density(located: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per boundary name: area in square degrees, listings located inside, and their density."""
    areas = silver_plan.features(shapes).groupBy("city", "neighbourhood").agg(
        F.sum(geometry.multipolygon_area(F.col("polygons"))).alias("area")
    )
    counts = located.where(F.col("located").isNotNull()).groupBy("city", F.col("located").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    out = areas.join(counts, ["city", "neighbourhood"], "left").select(
        "city", "neighbourhood", "area", F.coalesce(F.col("listings"), F.lit(0)).alias("listings")
    )
    return out.withColumn("density", F.when(F.col("area") != 0, F.col("listings") / F.col("area")))


def nearest_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each listing, the k nearest other listings of its city and room type."""
    pts = listings.where(F.col("room_type").isNotNull()).select("city", "room_type", "id", "latitude", "longitude", "price")
    near = spatial.nearest_neighbours(pts, ["city", "room_type"], k=k, carry=["price"])
    return near.select(
        "city", "id", "rank", F.col("neighbour_key").alias("neighbour_id"), "distance_km",
        F.col("n_price").alias("neighbour_price"),
    )


def price_vs_comparables(listings: DataFrame, k: int = 5) -> DataFrame:
    """Each listing's price against the mean price of its k nearest comparables.

    Comparables are as in :func:`nearest_comparables`; only priced neighbours
    count towards the mean. Every listing appears; one without coordinates or
    without a same-type neighbour has 0 comparables. ``price_ratio`` is
    price / comparable mean (NULL when either is missing), a quick view of
    listings priced above or below their immediate market.
    """
    near = nearest_comparables(listings, k)
    per = near.groupBy("city", "id").agg(
        F.count(F.lit(1)).alias("comparables"),
        F.count("neighbour_price").alias("priced_comparables"),
        F.try_divide(F.sum("neighbour_price").cast("double"), F.count("neighbour_price")).alias("comparable_mean_price"),
        F.avg("distance_km").alias("mean_distance_km"),
    )
    priced = listings.select("city", "id", "room_type", "price")
    return priced.join(per, ["city", "id"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in ("comparables", "priced_comparables")}
    ).withColumn(
        "price_ratio", F.try_divide(F.col("price").cast("double"), F.col("comparable_mean_price"))
    ).select(
        "city", "id", "room_type", "price", "comparables", "priced_comparables", "comparable_mean_price",
        "mean_distance_km", "price_ratio",
    )
