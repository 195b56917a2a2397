"""One function per job, each taking (spark, source_dir).

``source_dir`` is a folder holding the raw tables as Parquet
(``listings``, ``calendar``, ``neighbourhood_shapes``, ``landed_files``).
Each function returns a DataFrame; jobs whose purpose is to store a layer
store it first, under a fresh folder of the session's shared folder, and
return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart import storage
from staymart.plans import clean, geo, gold, history, insights, landing, market, models, quality, reports, silver
from staymart.plans.clean import CleanModel
from staymart.sources import files
from staymart.sources.tables import RawTables


def _parts(spark: SparkSession, source_dir: str) -> gold.SilverParts:
    raw = RawTables(spark, source_dir)
    return gold.SilverParts(raw.listings, raw.calendar, raw.shapes)


# ---------------------------------------------------------------- silver


def build_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every boundary feature as city, neighbourhood and well-known text."""
    return silver.build_boundaries(RawTables(spark, source_dir).shapes)


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the wide listing-day table partitioned by city; return it."""
    raw = RawTables(spark, source_dir)
    table = silver.build_silver(raw.listings, raw.calendar, silver.build_boundaries(raw.shapes))
    path = f"{storage.run_folder(spark, 'silver')}/silver"
    files.overwrite_table(table, path, partition_by=["city"], gather=False)
    return files.read_by_city(spark, path, table.schema).select(*silver.silver_columns())


# ---------------------------------------------------------------- gold


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    location = f"{storage.run_folder(spark, name)}/{name}"
    return files.replace_table(df, name, location).select(*df.columns)


def dim_host(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _parts(spark, source_dir).dim_host(), "dim_host")


def dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _parts(spark, source_dir).dim_property(), "dim_property")


def dim_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _parts(spark, source_dir).dim_neighbourhood(), "dim_neighbourhood")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _parts(spark, source_dir).dim_date(), "dim_date")


def fact_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, _parts(spark, source_dir).fact_listing(), "fact_listing")


def dim_date_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_date_complete(RawTables(spark, source_dir).calendar)


def file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.file_manifest(RawTables(spark, source_dir).landed_files)


def top_neighbourhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten neighbourhood names with the most listing-day fact rows."""
    return _parts(spark, source_dir).top_neighbourhoods()


def listing_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = _parts(spark, source_dir)
    first = parts.first_listings(gold.EXTRACT_ROWS)
    return gold.listing_extract(first.fact_listing(), parts.dim_host(), parts.dim_neighbourhood(), first.dim_date())


def star_join_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = _parts(spark, source_dir)
    return gold.star_join_rows(parts.fact_listing(), parts.dim_host(), parts.dim_neighbourhood(), parts.dim_date())


# ---------------------------------------------------------------- typed and clean


def _clean(spark: SparkSession, source_dir: str) -> CleanModel:
    raw = RawTables(spark, source_dir)
    return CleanModel(raw.listings, raw.calendar, raw.shapes)


def _listing_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.listing_level(RawTables(spark, source_dir).listings)


def normalize_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.normalize_listings(RawTables(spark, source_dir).listings)


def normalize_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.normalize_calendar(RawTables(spark, source_dir).calendar)


def clean_listing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean listing-day table partitioned by city; return it."""
    table = _clean(spark, source_dir).table()
    path = f"{storage.run_folder(spark, 'clean')}/clean_listing_days"
    files.overwrite_table(table, path, partition_by=["city"], gather=False)
    return files.read_by_city(spark, path, table.schema).select(*clean.CLEAN_COLUMNS)


# ---------------------------------------------------------------- analyses of the clean table


def price_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.price_trend_monthly(_clean(spark, source_dir))


def price_trend_seasonal(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.price_trend_seasonal(_clean(spark, source_dir))


def occupancy_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.occupancy_monthly(_clean(spark, source_dir))


def occupancy_seasonal(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.occupancy_seasonal(_clean(spark, source_dir))


def host_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.host_performance(_clean(spark, source_dir))


def guest_satisfaction(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.guest_satisfaction(_clean(spark, source_dir))


def compare_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.compare_properties(_clean(spark, source_dir))


def spatial_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.spatial_distribution(_clean(spark, source_dir))


def city_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.city_kpis(_clean(spark, source_dir))


def neighbourhood_rank_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.neighbourhood_rank_by_city(_clean(spark, source_dir))


def listing_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.listing_calendar_coverage(_clean(spark, source_dir))


def availability_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.availability_streaks(_clean(spark, source_dir))


def blocked_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.blocked_stays(_clean(spark, source_dir))


def price_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.price_change_events(_clean(spark, source_dir))


def rolling_occupancy_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.rolling_occupancy_30d(_clean(spark, source_dir))


def weekend_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.weekend_premium(_clean(spark, source_dir))


def revenue_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.revenue_estimate(_clean(spark, source_dir))


def daily_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.daily_supply(_clean(spark, source_dir))


def stay_length_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.stay_length_policy(_clean(spark, source_dir))


def seasonal_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.seasonal_price_index(_clean(spark, source_dir))


def superhost_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.superhost_comparison(_clean(spark, source_dir))


def unbookable_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.unbookable_nights(_clean(spark, source_dir))


def investment_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights.investment_opportunities(_clean(spark, source_dir))


def refresh_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean table and the standard reports; return their row counts."""
    return reports.refresh_reports(spark, _clean(spark, source_dir), storage.run_folder(spark, "reports"))


# ---------------------------------------------------------------- listing-level market analyses


def feature_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.feature_correlations(_listing_level(spark, source_dir))


def amenity_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.amenity_frequency(_listing_level(spark, source_dir))


def amenity_price_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.amenity_price_lift(_listing_level(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.approx_price_quantiles(_listing_level(spark, source_dir))


def approx_distinct_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.approx_distinct_listings(RawTables(spark, source_dir).calendar)


def stratified_listing_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.stratified_listing_sample(_listing_level(spark, source_dir))


def duplicate_listing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.duplicate_listing_groups(_listing_level(spark, source_dir))


def geo_grid_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.geo_grid_heatmap(_listing_level(spark, source_dir))


def review_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.review_recency(_listing_level(spark, source_dir))


def license_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.license_coverage(_listing_level(spark, source_dir))


def host_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.host_tenure(_listing_level(spark, source_dir))


def room_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.room_type_mix(_listing_level(spark, source_dir))


def supply_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.supply_cube(_listing_level(spark, source_dir))


def multi_listing_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.multi_listing_hosts(_listing_level(spark, source_dir))


def top_hosts_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.top_hosts_by_city(_listing_level(spark, source_dir))


def top_reviewed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.top_reviewed_listings(_listing_level(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.price_outliers(_listing_level(spark, source_dir))


# ---------------------------------------------------------------- spatial


def locate_listings_in_polygons(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.locate_listings(_listing_level(spark, source_dir), RawTables(spark, source_dir).shapes)


def neighbourhood_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    listings = _listing_level(spark, source_dir)
    located = geo.locate_listings(listings, RawTables(spark, source_dir).shapes)
    return geo.neighbourhood_mismatch(located, listings)


def neighbourhood_density(spark: SparkSession, source_dir: str) -> DataFrame:
    shapes = RawTables(spark, source_dir).shapes
    located = geo.locate_listings(_listing_level(spark, source_dir), shapes)
    return geo.neighbourhood_density(located, shapes)


def nearest_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.nearest_comparables(_listing_level(spark, source_dir))


# ---------------------------------------------------------------- quality


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rejected rows beside the fact; return them."""
    raw = RawTables(spark, source_dir)
    table = quality.rejected_rows(raw.listings, raw.calendar, raw.shapes)
    return _stored(spark, table, "rejected_rows")


def quarantine_calendar_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid calendar rows typed and invalid rows to a quarantine; return every row checked."""
    checked = quality.validate_calendar(RawTables(spark, source_dir).calendar)
    root = storage.run_folder(spark, "calendar_validation")
    files.overwrite_table(checked, f"{root}/checked", partition_by=["valid"], gather=False)
    stored = spark.read.parquet(f"{root}/checked").withColumn("valid", F.col("valid").cast("boolean"))
    valid_rows = stored.where("valid").drop("valid", "error")
    files.overwrite_table(clean.normalize_calendar(valid_rows), f"{root}/calendar_typed", partition_by=["city"], gather=False)
    files.overwrite_table(stored.where(~F.col("valid")).drop("valid"), f"{root}/calendar_quarantine")
    return stored.select(*checked.columns)


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_quality_profile(RawTables(spark, source_dir).listings)


def grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.grain_violations(RawTables(spark, source_dir).calendar)


def host_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.host_attribute_conflicts(RawTables(spark, source_dir).listings)


def neighbourhood_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.neighbourhood_name_collisions(RawTables(spark, source_dir).shapes)


def boundary_geometry_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.boundary_geometry_checks(RawTables(spark, source_dir).shapes)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.referential_integrity_report(raw.listings, raw.calendar, raw.shapes)


def shared_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.shared_column_profile(raw.listings, raw.calendar)


# ---------------------------------------------------------------- history


def listing_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.listing_change_log(RawTables(spark, source_dir).listings)


def host_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.host_history(RawTables(spark, source_dir).listings)


def dim_host_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.dim_host_current(RawTables(spark, source_dir).listings)


# ---------------------------------------------------------------- learned models


def listing_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.listing_clusters(_listing_level(spark, source_dir))


def price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.price_model(_listing_level(spark, source_dir))


def superhost_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.superhost_classifier(_listing_level(spark, source_dir))


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    days = _clean(spark, source_dir).availability_with("neighbourhood")
    return models.occupancy_forecast(models.occupancy_by_day(days))


def price_vs_comparables(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.price_vs_comparables(_listing_level(spark, source_dir))
