"""Learned models against constant baselines on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from staymart import jobs
from staymart.plans import models


def test_price_model_beats_the_mean_on_held_out_listings(spark, sf001):
    out = jobs.price_model(spark, sf001).where("price IS NOT NULL").collect()
    train = [math.log1p(float(r.price)) for r in out if not r.held_out]
    test = [r for r in out if r.held_out]
    assert len(out) == jobs._listing_level(spark, sf001).where("price IS NOT NULL").count()
    mean = sum(train) / len(train)
    model_err = sum(abs(math.log1p(float(r.suggested_price)) - math.log1p(float(r.price))) for r in test) / len(test)
    base_err = sum(abs(mean - math.log1p(float(r.price))) for r in test) / len(test)
    assert model_err < base_err


def test_superhost_scores_every_host_and_are_calibrated(spark, sf001):
    out = jobs.superhost_classifier(spark, sf001).collect()
    hosts = jobs._listing_level(spark, sf001).where("host_id IS NOT NULL").select("host_id").distinct().count()
    assert len(out) == hosts
    assert all(0.0 <= r.score <= 1.0 for r in out)
    train_rate = sum(r.superhost for r in out if not r.held_out) / max(1, sum(1 for r in out if not r.held_out))
    mean_score = sum(r.score for r in out if not r.held_out) / max(1, sum(1 for r in out if not r.held_out))
    assert abs(train_rate - mean_score) < 0.05


def test_occupancy_forecast_backtest(spark, sf001):
    model = jobs._clean(spark, sf001)
    history = models.daily_occupancy(model.days, model.listings)
    cutoff = history.agg(F.date_sub(F.max("date"), 28)).first()[0]
    past, future = history.where(F.col("date") <= cutoff), history.where(F.col("date") > cutoff)
    forecast = models.occupancy_forecast(past, horizon=28)
    joined = future.join(forecast, ["city", "neighbourhood", "date"]).collect()
    assert joined
    base = past.agg((F.sum("unavailable") / F.sum("days"))).first()[0]
    model_err = sum(abs(r.forecast_occupancy - r.occupancy) * r.days for r in joined)
    base_err = sum(abs(base - r.occupancy) * r.days for r in joined)
    assert model_err <= base_err * 1.1


def test_clusters_cover_every_listing(spark, sf001):
    out = jobs.listing_clusters(spark, sf001).collect()
    assert len(out) == jobs._listing_level(spark, sf001).count()
    segments = {r.segment for r in out}
    assert segments <= set(range(8)) and len(segments) > 1
    assert all(r.distance >= 0 for r in out)
