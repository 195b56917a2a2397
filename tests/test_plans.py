"""Physical plans: everything stays in the JVM, no Cartesian products, and scans read only what they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from staymart import jobs

EXCLUDED = {
    # Jobs that train models run MLlib stages; the rest are plain SQL plans.
    "listing_clusters", "price_model", "superhost_classifier",
}

PLAIN_JOBS = [
    "top_neighbourhoods", "fact_listing", "listing_extract", "star_join_rows", "build_boundaries",
    "price_trend_monthly", "occupancy_monthly", "host_performance", "city_kpis", "availability_streaks",
    "rolling_occupancy_30d", "daily_supply", "stay_length_policy", "supply_cube", "amenity_price_lift",
    "locate_listings_in_polygons", "neighbourhood_density", "rejected_rows", "column_quality_profile",
    "grain_violations", "listing_change_log", "host_history", "dim_host_current", "duplicate_listing_groups",
    "price_outliers", "approx_price_quantiles", "occupancy_forecast",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_city_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    from staymart.sources.tables import RawTables

    raw = RawTables(spark, sf0001)
    plan = plan_text(raw.calendar.where(F.col("city") == "Brindlemoor").select("listing_id"))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Brindlemoor)]" in plan
    assert "ReadSchema: struct<listing_id:string,city:string>" in plan


MONTHLY_JOBS = [
    "price_trend_seasonal",
    "price_trend_monthly",
    "daily_supply",
    "seasonal_price_index",
    "price_change_events",
    "investment_opportunities",
    "rolling_occupancy_30d",
    "occupancy_forecast",
]


@pytest.mark.parametrize("name", MONTHLY_JOBS)
def test_days_travel_as_months(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert re.search(r"hashpartitioning\(city#\d+, listing_key#\d+, month#", plan)
    assert not re.search(r"hashpartitioning\(city#\d+, listing_key#\d+, date#", plan)
