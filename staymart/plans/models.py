"""Learned models over the listings, trained and applied with Spark MLlib.

Training runs on the executors (MLlib's distributed estimators); only model
coefficients or trees come back to the driver, never the rows. Every listing
or host gets a result: missing numeric features are imputed with the
training median instead of dropping the row. Rows are split into training
and held-out sets by a hash of their key, so the split is reproducible and
independent of partitioning; ``held_out`` marks the evaluation rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions import dates
from staymart.operators.relational import count_where

HELD_OUT_SHARE = 0.2


def held_out(*keys: str, seed: int = 11) -> Column:
    """True for about a fifth of the rows, chosen by a hash of their key."""
    u = F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return u < HELD_OUT_SHARE


def _listing_features(listings: DataFrame) -> DataFrame:
    return listings.select(
        "city", "id", "room_type", "property_type", "neighbourhood_cleansed", "price",
        F.col("latitude"), F.col("longitude"),
        F.col("accommodates").cast("double").alias("accommodates_f"),
        F.col("bedrooms").cast("double").alias("bedrooms_f"),
        F.col("beds").cast("double").alias("beds_f"),
        F.coalesce(F.size("amenities"), F.lit(0)).cast("double").alias("amenity_count"),
        F.col("number_of_reviews").cast("double").alias("reviews_f"),
        F.col("review_scores_rating").cast("double").alias("rating_f"),
        F.log1p(F.col("price").cast("double")).alias("log_price"),
    )


def listing_clusters(listings: DataFrame, k: int = 8, seed: int = 3) -> DataFrame:
    """Market segments: k-means over location, log price, capacity and amenity count.

    Features are imputed and standardised, so no feature dominates by its
    unit. One row per listing with its segment and distance to the segment
    centre (in standardised units).
    """
    rows = _listing_features(listings)
    numeric = ["latitude", "longitude", "log_price", "accommodates_f", "amenity_count"]
    imputed = [f"{c}_i" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(rows)
    centre_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array("features")
    distance = F.sqrt(
        F.aggregate(
            F.sequence(F.lit(0), F.lit(len(numeric) - 1)),
            F.lit(0.0),
            lambda acc, i: acc + F.pow(feats[i] - centre_col[F.col("segment")][i], 2),
        )
    )
    return out.select(
        "city", "id", F.col("segment").cast("int").alias("segment"), distance.alias("distance"),
        "price", F.col("accommodates_f").cast("int").alias("accommodates"), F.col("amenity_count").cast("int").alias("amenity_count"),
    )


def price_model(listings: DataFrame, regularization: float = 0.05) -> DataFrame:
    """A nightly price model and a suggested price for every listing.

    Ridge regression of log price on one-hot city, neighbourhood, room and
    property type plus standardised capacity, rooms, amenity count, reviews
    and rating, so each category shifts the price by a factor. Trained
    on priced listings outside the held-out fifth; every listing, priced or
    not, gets ``suggested_price``.
    """
    rows = _listing_features(listings).withColumn("held_out", held_out("city", "id"))
    categorical = ["city", "room_type", "property_type", "neighbourhood_cleansed"]
    numeric = ["accommodates_f", "bedrooms_f", "beds_f", "amenity_count", "reviews_f", "rating_f"]
    imputed = [f"{c}_i" for c in numeric]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                      handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["numeric_scaled"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_suggested",
                         regParam=regularization, elasticNetParam=0.0),
    ]
    train = rows.where(F.col("log_price").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=stages).fit(train)
    out = model.transform(rows)
    return out.select(
        "city", "id", "price",
        F.round(F.expm1("log_suggested"), 2).cast("decimal(12,2)").alias("suggested_price"),
        "held_out",
    )


RESPONSE_TIMES = ["within an hour", "within a few hours", "within a day", "a few days or more"]


def host_features(listings: DataFrame) -> DataFrame:
    """Per host: the superhost label of its latest row and activity features over its listings."""
    hosted = listings.where(F.col("host_id").isNotNull())
    latest = Window.partitionBy("host_id").orderBy(F.col("last_scraped").desc_nulls_last(), F.col("id").asc())
    label = hosted.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(
        "host_id", F.col("host_is_superhost").cast("double").alias("label"),
        F.col("host_response_time"), F.col("host_since"), F.col("last_scraped"),
    )
    activity = hosted.groupBy("host_id").agg(
        F.count(F.lit(1)).cast("double").alias("listings"),
        F.sum(F.coalesce(F.col("number_of_reviews"), F.lit(0))).cast("double").alias("reviews"),
        F.avg(F.col("review_scores_rating").cast("double")).alias("rating"),
        F.avg(F.col("review_scores_communication").cast("double")).alias("communication"),
        F.avg("reviews_per_month").alias("reviews_per_month"),
        (count_where(F.col("number_of_reviews") > 0) / F.count(F.lit(1))).alias("reviewed_share"),
    )
    feats = label.join(activity, "host_id").withColumn(
        "tenure_years", F.datediff("last_scraped", "host_since") / 365.25
    )
    for i, phrase in enumerate(RESPONSE_TIMES):
        feats = feats.withColumn(f"response_{i}", (F.col("host_response_time") == phrase).cast("double"))
    return feats


def superhost_classifier(listings: DataFrame) -> DataFrame:
    """Which hosts look like superhosts: logistic regression, and a score for every host."""
    feats = host_features(listings).withColumn("held_out", held_out("host_id"))
    numeric = ["listings", "reviews", "rating", "communication", "reviews_per_month", "reviewed_share",
               "tenure_years", *[f"response_{i}" for i in range(len(RESPONSE_TIMES))]]
    imputed = [f"{c}_i" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(feats.where(~F.col("held_out")))
    out = model.transform(feats)
    return out.select(
        "host_id", F.col("label").cast("int").alias("superhost"),
        vector_to_array("probability")[1].alias("score"), "held_out",
    )


def daily_occupancy(days: DataFrame, listings: DataFrame) -> DataFrame:
    """Observed occupancy per city, neighbourhood and day, from clean days."""
    return occupancy_by_day(days.join(listings.select("city", "listing_id", "neighbourhood"), ["city", "listing_id"]))


def occupancy_by_day(days: DataFrame) -> DataFrame:
    """As :func:`daily_occupancy`, from days that have their listing's neighbourhood."""
    return days.groupBy("city", "neighbourhood", "date").agg(
        F.count(F.lit(1)).alias("days"), count_where(F.col("available") == 0).alias("unavailable")
    ).withColumn("occupancy", F.col("unavailable") / F.col("days"))


def occupancy_forecast(history: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast each neighbourhood's daily occupancy for ``horizon`` days after its last observed day.

    A seasonal-naive model by weekday: the forecast for a day is the mean
    occupancy of the same weekday over the neighbourhood's whole history,
    weighted by listing-days.
    """
    by_weekday = history.groupBy("city", "neighbourhood", dates.iso_day_of_week("date").alias("dow")).agg(
        (F.sum("unavailable") / F.sum("days")).alias("forecast_occupancy"),
        F.sum("days").alias("history_days"),
        F.max("date").alias("last_date"),
    )
    known = by_weekday.groupBy("city", "neighbourhood").agg(
        F.max("last_date").alias("last_date"),
        F.map_from_entries(F.collect_list(F.struct("dow", F.struct("forecast_occupancy", "history_days")))).alias("weekdays"),
    )
    future = known.select(
        "city", "neighbourhood", "weekdays",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
    )
    weekday = F.try_element_at("weekdays", dates.iso_day_of_week("date"))
    return future.select("city", "neighbourhood", "date", weekday["forecast_occupancy"].alias("forecast_occupancy"), weekday["history_days"].alias("history_days"))
