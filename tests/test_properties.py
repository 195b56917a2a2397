"""Properties: results depend neither on row order nor on partitioning, and one
plan over all cities equals the union of per-city runs."""

from __future__ import annotations

import random
from datetime import date, timedelta
from functools import reduce
from pyspark.sql import functions as F

from staymart.plans import clean, insights
from tests import fixtures


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_plan_equals_per_city_runs(spark, sf0001):
    from staymart.sources.tables import RawTables

    raw = RawTables(spark, sf0001)
    cities = [r.city for r in raw.listings.select("city").distinct().collect()]
    whole = insights.occupancy_monthly(clean.CleanModel(raw.listings, raw.calendar, raw.shapes))
    parts = []
    for city in cities:
        pick = F.col("city") == city
        parts.append(insights.occupancy_monthly(
            clean.CleanModel(raw.listings.where(pick), raw.calendar.where(pick), raw.shapes.where(pick))))
    assert rows_of(whole) == rows_of(reduce(lambda a, b: a.unionByName(b), parts))


def test_runs_of_availability_cross_months(spark):
    """Random made-up calendars: months give whole runs, which are united across months."""
    rng = random.Random(3)
    first, taken = date(2024, 11, 20), {}
    for listing in ("1", "2", "5"):
        state = False
        for i in range(130):
            state ^= rng.random() < 0.1
            if rng.random() > 0.03:
                taken[listing, first + timedelta(i)] = state
    taken |= {("6", first + timedelta(i)): True for i in range(100)}
    days = [(listing, str(day), "f" if state else "t") for (listing, day), state in taken.items()]
    ids = fixtures.listings(spark).select("id", "city")
    calendar = spark.createDataFrame(days, "listing_id string, date string, available string").join(ids.withColumnRenamed("id", "listing_id"), "listing_id")
    nothing = [F.lit(None).cast("string").alias(c) for c in ("adjusted_price", "minimum_nights", "maximum_nights")]
    model = clean.CleanModel(fixtures.listings(spark), calendar.select("*", *nothing), fixtures.shapes(spark))
    want = set()
    for listing, day in taken:
        if taken[listing, day] and not taken.get((listing, day - timedelta(1))):
            end = day
            while taken.get((listing, end + timedelta(1))):
                end += timedelta(1)
            want.add((int(listing), day, end, (end - day).days + 1))
    got = [(r.listing_id, r.start_date, r.end_date, r.nights) for r in insights.blocked_stays(model).collect()]
    assert len(got) == len(want) and set(got) == want
    assert model.availability_runs().where("listing_id = 6").count() == 4  # one row for each month
