"""Analyses give the same results from stored clean tables as from raw ones."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from staymart.plans import insights
from staymart.plans.clean import CleanModel
from tests import fixtures


@pytest.fixture(scope="module")
def models(spark):
    # City B is called 007 here: a name that must stay text.
    def renamed(df):
        return df.withColumn("city", F.when(F.col("city") == "B", "007").otherwise(F.col("city")))

    raw = CleanModel(renamed(fixtures.listings(spark)), renamed(fixtures.calendar(spark)), renamed(fixtures.shapes(spark)))
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"clean-{uuid.uuid4().hex[:8]}")
    raw.store(root)
    return raw, CleanModel.stored(spark, root)


@pytest.mark.parametrize("analysis", [
    CleanModel.table, insights.occupancy_monthly, insights.price_trend_monthly, insights.host_performance,
    insights.city_kpis, insights.availability_streaks, insights.stay_length_policy,
])
def test_stored_equals_raw(models, analysis):
    raw, stored = (sorted(map(repr, analysis(model).collect())) for model in models)
    assert raw and raw == stored
