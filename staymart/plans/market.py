"""Market analyses at listing level: each listing's latest scrape, typed.

These read only the listings table (see :func:`staymart.plans.clean.listing_level`).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.functions import parse
from staymart.operators.relational import count_where, mean_double, safe_ratio, top_per_group
from staymart.sources.tables import REVIEW_SCORES

ROOM_TYPE_COLUMNS = {
    "Entire home/apt": "entire_home_apt",
    "Private room": "private_room",
    "Shared room": "shared_room",
    "Hotel room": "hotel_room",
}


def amenity_frequency(listings: DataFrame) -> DataFrame:
    """Per city and amenity: listings offering it and their share of the city's listings."""
    per_city = listings.groupBy("city").agg(F.count(F.lit(1)).alias("city_listings"))
    offered = listings.select("city", "id", F.explode(parse.trimmed_set("amenities")).alias("amenity"))
    counts = offered.groupBy("city", "amenity").agg(F.count(F.lit(1)).alias("listings"))
    return counts.join(per_city, "city").select(
        "city", "amenity", "listings", safe_ratio(F.col("listings"), F.col("city_listings")).alias("share")
    )


def amenity_price_lift(listings: DataFrame) -> DataFrame:
    """Per amenity: mean price of listings with it against those without it.

    The "without" side is the total minus the "with" side, summed exactly, so
    no listing is ever paired with every amenity it lacks.
    """
    priced = listings.where(F.col("price").isNotNull() & F.col("amenities").isNotNull())
    totals = priced.agg(F.sum("price").alias("all_sum"), F.count(F.lit(1)).alias("all_n"))
    all_sum = totals.select("all_sum").scalar()
    all_n = totals.select("all_n").scalar()
    offered = priced.select("price", F.explode(parse.trimmed_set("amenities")).alias("amenity"))
    per = offered.groupBy("amenity").agg(F.count(F.lit(1)).alias("with_listings"), F.sum("price").alias("with_sum"))
    out = per.select(
        "amenity",
        "with_listings",
        safe_ratio(F.col("with_sum"), F.col("with_listings")).alias("with_price"),
        safe_ratio(all_sum - F.col("with_sum"), all_n - F.col("with_listings")).alias(
            "without_price"
        ),
    )
    return out.withColumn("lift", F.try_divide(F.col("with_price"), F.col("without_price")) - 1)


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile prices per city and room type, within 1/accuracy rank error.

    Spark's quantile sketch keeps a bounded summary per group, so a group of
    any size is summarised without collecting it.
    """
    priced = listings.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    out = priced.groupBy("city", "room_type").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
    return out.select(
        "city", "room_type", "listings",
        F.col("q")[0].cast("decimal(12,2)").alias("p10"),
        F.col("q")[1].cast("decimal(12,2)").alias("p50"),
        F.col("q")[2].cast("decimal(12,2)").alias("p90"),
    )


def stratified_listing_sample(listings: DataFrame, seed: int = 7, fraction: float = 0.1) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the listings of every city.

    Each listing is kept independently when a hash of (seed, city, id) falls
    under the fraction, so the same seed gives the same sample whatever the
    partitioning, and every city is sampled at the same rate.
    """
    u = F.xxhash64(F.lit(seed), "city", "id").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return listings.where(u < fraction).select("city", "id", "room_type", "price", "neighbourhood_cleansed")


COORDINATE = "decimal(38,20)"  # holds every digit of a coordinate, so it is rounded once


def duplicate_listing_groups(listings: DataFrame) -> DataFrame:
    """Listings that are likely one unit posted several times.

    Two listings are linked when city, host and room type are equal and both
    coordinates agree after rounding half-up to 3 decimals. Equality on that
    key is transitive, so the connected components of the links are exactly
    the key's groups: no pairs are ever formed.
    """
    keyed = listings.where(
        F.col("host_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "city", "id", "host_id", "room_type",
        F.round(F.col("latitude").try_cast(COORDINATE), 3).alias("lat3"),
        F.round(F.col("longitude").try_cast(COORDINATE), 3).alias("lon3"),
    )
    key = ["city", "host_id", "room_type", "lat3", "lon3"]
    groups = keyed.groupBy(*key).agg(F.min("id").alias("group_id"), F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return keyed.join(groups, key).select("city", "id", "group_id", "group_size")


def geo_grid_heatmap(listings: DataFrame, cell: float = 0.005) -> DataFrame:
    """Listings and mean price per square grid cell, for heat maps."""
    located = listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        "city",
        F.floor(F.col("latitude") / F.lit(cell)).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("int").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("listings"), mean_double("price").alias("mean_price"))


def review_recency(listings: DataFrame) -> DataFrame:
    """Per city: listings reviewed within the year before their scrape."""
    active = F.col("last_review").between(F.date_sub("last_scraped", 365), F.col("last_scraped"))
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("last_review").alias("reviewed"),
        count_where(active).alias("active"),
    ).withColumn("active_share", safe_ratio(F.col("active"), F.col("listings")))


def license_coverage(listings: DataFrame) -> DataFrame:
    """Per city and room type: licensed, exempt and unlicensed listings."""
    text = F.lower(F.trim(F.col("license")))
    missing = text.isNull() | (text == "")
    exempt = ~missing & text.contains("exempt")
    return listings.groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        count_where(~missing & ~exempt).alias("licensed"),
        count_where(exempt).alias("exempt"),
        count_where(missing).alias("missing"),
    )


def host_tenure(listings: DataFrame) -> DataFrame:
    """Per city and year the host joined: hosts, their listings and mean rating."""
    hosted = listings.where(F.col("host_id").isNotNull())
    return hosted.groupBy("city", F.year("host_since").alias("joined_year")).agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count(F.lit(1)).alias("listings"),
        mean_double("review_scores_rating").alias("mean_rating"),
    )


def room_type_mix(listings: DataFrame) -> DataFrame:
    """Listings per city, one column per room type, with the rest and a total."""
    counts = [count_where(F.col("room_type") == F.lit(v)).alias(c) for v, c in ROOM_TYPE_COLUMNS.items()]
    other = count_where(~F.coalesce(F.col("room_type").isin(*ROOM_TYPE_COLUMNS), F.lit(False))).alias("other_room")
    return listings.groupBy("city").agg(*counts, other, F.count(F.lit(1)).alias("total"))


SUPPLY_CUBE_SETS = [
    ("city", "neighbourhood", "room_type"),
    ("city", "neighbourhood"),
    ("city", "room_type"),
    ("city",),
    ("room_type",),
    (),
]


def supply_cube(listings: DataFrame) -> DataFrame:
    """Listing counts and mean price for every grouping of city, neighbourhood and room type.

    One aggregation with grouping sets: Spark expands each row once per set
    and aggregates them together, so the listings are read once.
    """
    rows = listings.select("city", F.col("neighbourhood_cleansed").alias("neighbourhood"), "room_type", "price")
    sets = [[F.col(c) for c in s] for s in SUPPLY_CUBE_SETS]
    cube = rows.groupingSets(sets, "city", "neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        mean_double("price").alias("mean_price"),
        F.grouping_id("city", "neighbourhood", "room_type").alias("gid"),
    )
    # grouping_id has one bit per column, set when the column is NOT grouped.
    names = {}
    for s in SUPPLY_CUBE_SETS:
        gid = sum(1 << (2 - i) for i, c in enumerate(["city", "neighbourhood", "room_type"]) if c not in s)
        names[gid] = "+".join(s) if s else "all"
    level = F.create_map(*[x for gid, n in names.items() for x in (F.lit(gid), F.lit(n))])[F.col("gid")]
    return cube.select(
        level.alias("level"), "city", "neighbourhood", "room_type", "listings", "mean_price"
    )


def multi_listing_hosts(listings: DataFrame) -> DataFrame:
    """Per city: hosts with several listings and the share of listings they control."""
    per_host = listings.where(F.col("host_id").isNotNull()).groupBy("city", "host_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    multi = F.col("n") >= 2
    return per_host.groupBy("city").agg(
        F.count(F.lit(1)).alias("hosts"),
        count_where(multi).alias("multi_hosts"),
        F.sum("n").alias("listings"),
        F.coalesce(F.sum(F.when(multi, F.col("n"))), F.lit(0)).alias("multi_listings"),
    ).withColumn("multi_share", safe_ratio(F.col("multi_listings"), F.col("listings")))


def top_hosts_by_city(listings: DataFrame, k: int = 5) -> DataFrame:
    """The k hosts with the most listings in each city, with the name on their latest listing."""
    hosted = listings.where(F.col("host_id").isNotNull())
    named = top_per_group(
        hosted, ["city", "host_id"], [F.col("last_scraped").desc_nulls_last(), F.col("id").asc()], 1, "_pick"
    ).select("city", "host_id", "host_name")
    counts = hosted.groupBy("city", "host_id").agg(F.count(F.lit(1)).alias("listings"))
    ranked = top_per_group(counts, ["city"], [F.col("listings").desc(), F.col("host_id").asc()], k)
    return ranked.join(named, ["city", "host_id"]).select(
        "city", F.col("rank").cast("int"), "host_id", "host_name", "listings"
    )


def top_reviewed_listings(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k listings with the most reviews in each city."""
    reviewed = listings.where(F.col("number_of_reviews").isNotNull())
    ranked = top_per_group(reviewed, ["city"], [F.col("number_of_reviews").desc(), F.col("id").asc()], k)
    return ranked.select(
        "city", F.col("rank").cast("int"), "id", "name", "number_of_reviews", "review_scores_rating"
    )


def price_outliers(listings: DataFrame, min_group: int = 4) -> DataFrame:
    """Listings priced outside 1.5 interquartile ranges of their neighbourhood and room type."""
    priced = listings.where(F.col("price").isNotNull()).select(
        "city", F.col("neighbourhood_cleansed").alias("neighbourhood"), "room_type", "id", "price"
    )
    group = ["city", "neighbourhood", "room_type"]
    p = F.col("price").cast("double")
    bounds = priced.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(p, F.lit(0.25)).alias("q1"),
        F.percentile(p, F.lit(0.75)).alias("q3"),
    ).where(F.col("n") >= min_group)
    p_, b_ = priced.alias("p"), bounds.alias("b")
    on = [F.col(f"p.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    joined = p_.join(b_, on).select(*[F.col(f"p.{c}").alias(c) for c in group], "p.id", "p.price", "b.q1", "b.q3")
    iqr = F.col("q3") - F.col("q1")
    direction = (
        F.when(p < F.col("q1") - 1.5 * iqr, F.lit("low")).when(p > F.col("q3") + 1.5 * iqr, F.lit("high"))
    )
    return joined.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        *group, "id", "price", "q1", "q3", "direction"
    )


def approx_distinct_listings(calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city and month of the calendar: exact rows and approximate distinct listings.

    HyperLogLog++ sketches merge map-side, so the distinct count of any group,
    however large, costs a fixed amount of memory.
    """
    d = parse.strict_date("date")
    dated = calendar.select("city", "listing_id", d.alias("date")).where(F.col("date").isNotNull())
    return dated.groupBy("city", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("listing_id", rsd).alias("listings")
    )


def bathrooms(text: Column) -> Column:
    """The number that a bathroom text begins with ('1.5 shared baths'), else 0.5 for a half-bath."""
    number = F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(number != "", number.try_cast("double")).when(F.lower(text).contains("half-bath"), 0.5)


FEATURES = ["accommodates", "amenities", "bathrooms", "bedrooms", "beds", "number_of_reviews", "price", *sorted(REVIEW_SCORES)]


def feature_correlations(listings: DataFrame) -> DataFrame:
    """Per city and pair of numeric features: listings with both, and their correlation.

    Every listing gives one narrow row per pair, which is added up before the only
    shuffle. A listing without one of the values doesn't count for the pair. The
    correlation is NULL where a feature is constant.
    """
    derived = {"amenities": F.when(F.col("amenities").isNotNull(), F.size("amenities")), "bathrooms": bathrooms(F.col("bathrooms_text"))}
    values = listings.select("city", *(derived.get(name, F.col(name)).cast("double").alias(name) for name in FEATURES))
    pairs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in combinations(FEATURES, 2)]
    rows = values.select("city", F.explode(F.array(*pairs)).alias("pair")).select("city", "pair.*")
    spread = F.sqrt(F.regr_sxx("a", "b")) * F.sqrt(F.regr_syy("a", "b"))
    correlation = F.try_divide(F.regr_sxy("a", "b"), spread)
    return rows.groupBy("city", "feature_a", "feature_b").agg(
        count_where(F.col("a").isNotNull() & F.col("b").isNotNull()).alias("listings"),
        F.when(correlation.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )
