"""The raw tables the landing zone delivers, read from a folder of Parquet files.

``listings``              one row per listing and scrape; every column text
``calendar``              one row per listing and day, nominally; every column text
``neighbourhood_shapes``  one GeoJSON FeatureCollection per city
``landed_files``          the landing folder's file list
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTINGS_COLUMNS = [
    "id", "listing_url", "scrape_id", "last_scraped", "name", "description",
    "neighborhood_overview", "picture_url", "host_id", "host_name", "host_since",
    "host_location", "host_about", "host_picture_url", "host_is_superhost",
    "host_listings_count", "host_total_listings_count", "host_response_time",
    "neighbourhood", "neighbourhood_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms_text", "bedrooms",
    "beds", "amenities", "price", "minimum_nights", "maximum_nights",
    "availability_365", "calendar_last_scraped", "number_of_reviews",
    "first_review", "last_review", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value", "license",
    "instant_bookable", "reviews_per_month", "city",
]

CALENDAR_COLUMNS = [
    "listing_id", "date", "available", "price", "adjusted_price",
    "minimum_nights", "maximum_nights", "city",
]

REVIEW_SCORES = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """Lazy handles on the raw tables of one source folder."""

    spark: SparkSession
    folder: str

    @property
    def listings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "listings")

    @property
    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.folder, "calendar")

    @property
    def shapes(self) -> DataFrame:
        return read_table(self.spark, self.folder, "neighbourhood_shapes")

    @property
    def landed_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landed_files")
