"""Analyses over the clean listing-day table.

Listing-level values (price, scores, reviews, capacity) count once per
listing, never once per day, so they are read from ``CleanModel.listings``.
Day-level measures (occupancy, daily prices) are read from the days; where a
result groups days by a listing attribute, days are first reduced per listing
and period, and only those partial counts are joined to the listing rows.

Occupancy counts every unavailable day, blocked and unknown days included, so
it is an upper bound on bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions import dates, parse
from staymart.operators.relational import count_where, mean_double, safe_ratio, top_per_group
from staymart.plans.clean import CleanModel

PRICE = "decimal(12,2)"


def _price_parts(model: CleanModel, period: dict, attributes: list[str]) -> DataFrame:
    """Per listing and period: day counts and effective-price sums, minima and maxima.

    A day's effective price is its adjusted price, else the listing's price.
    Days are first reduced per listing and period over their adjusted prices;
    the listing's price then stands in for the days without one. The result
    equals aggregating the effective price day by day, but only one row per
    listing and period meets the listing attributes.
    """
    adj = F.col("adjusted_price")
    per = (
        model.prices.withColumns(period)
        .groupBy("city", "listing_id", *period.keys())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(adj).alias("n_adj"),
            F.sum(adj).alias("s_adj"),
            F.min(adj).alias("lo_adj"),
            F.max(adj).alias("hi_adj"),
        )
    )
    joined = per.join(model.listing_rows.select("city", "listing_id", "price", *attributes), ["city", "listing_id"])
    fill = F.col("n") - F.col("n_adj")
    listed = F.when((fill > 0) & F.col("price").isNotNull(), F.col("price"))
    return joined.select(
        "city", "listing_id", *attributes, *period.keys(), "n",
        (F.col("n_adj") + F.when(listed.isNotNull(), fill).otherwise(0)).alias("priced"),
        (F.coalesce(F.col("s_adj"), F.lit(0)) + F.coalesce(listed * fill, F.lit(0))).alias("s"),
        F.least(F.col("lo_adj"), listed).alias("lo"),
        F.greatest(F.col("hi_adj"), listed).alias("hi"),
    )


def _price_stats(group: list[str], parts: DataFrame) -> DataFrame:
    return parts.groupBy(*group).agg(
        F.sum("n").alias("days"),
        F.sum("priced").alias("priced_days"),
        F.min("lo").cast(PRICE).alias("min_price"),
        safe_ratio(F.sum("s"), F.sum("priced")).alias("mean_price"),
        F.max("hi").cast(PRICE).alias("max_price"),
    )


def price_trend_monthly(model: CleanModel) -> DataFrame:
    """Per city, neighbourhood and month: day counts and min/mean/max price, with the month-on-month change."""
    parts = _price_parts(model, {"year": F.year("date"), "month": F.month("date")}, ["neighbourhood"])
    stats = _price_stats(["city", "neighbourhood", "year", "month"], parts)
    previous = Window.partitionBy("city", "neighbourhood").orderBy("year", "month")
    return stats.withColumn("change", F.col("mean_price") - F.lag("mean_price").over(previous)).select(
        "city", "neighbourhood", "year", "month", "days", "priced_days", "min_price", "mean_price", "max_price", "change"
    )


def price_trend_seasonal(model: CleanModel) -> DataFrame:
    """Per city, neighbourhood and season (all years together): day counts and min/mean/max price."""
    parts = _price_parts(model, {"season": dates.season("date")}, ["neighbourhood"])
    return _price_stats(["city", "neighbourhood", "season"], parts)


def _occupancy(group: list[str], days: DataFrame) -> DataFrame:
    return days.groupBy(*group).agg(
        F.count(F.lit(1)).alias("days"),
        count_where(F.col("available") == 0).alias("unavailable_days"),
    ).withColumn("occupancy", safe_ratio(F.col("unavailable_days"), F.col("days")))


def _occupancy_by_listing_attribute(model: CleanModel, period: dict, attributes: list[str]) -> DataFrame:
    """Occupancy per (city, attributes, period): days are counted per listing and period first."""
    per_listing = (
        model.availability.withColumns(period)
        .groupBy("city", "listing_id", *period.keys())
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("available") == 0).alias("u"))
    )
    joined = per_listing.join(model.listing_rows.select("city", "listing_id", *attributes), ["city", "listing_id"])
    return joined.groupBy("city", *attributes, *period.keys()).agg(
        F.sum("n").alias("days"), F.sum("u").alias("unavailable_days")
    ).withColumn("occupancy", safe_ratio(F.col("unavailable_days"), F.col("days")))


def occupancy_monthly(model: CleanModel) -> DataFrame:
    """Per city, neighbourhood and month: days, unavailable days and their ratio."""
    return _occupancy_by_listing_attribute(
        model, {"year": F.year("date"), "month": F.month("date")}, ["neighbourhood"]
    ).select("city", "neighbourhood", "year", "month", "days", "unavailable_days", "occupancy")


def occupancy_seasonal(model: CleanModel) -> DataFrame:
    """Per city, neighbourhood and season: days, unavailable days and their ratio."""
    return _occupancy_by_listing_attribute(model, {"season": dates.season("date")}, ["neighbourhood"]).select(
        "city", "neighbourhood", "season", "days", "unavailable_days", "occupancy"
    )


def host_performance(model: CleanModel) -> DataFrame:
    """Per host: listings, reviews, mean rating, occupancy and superhost status."""
    listings = model.listings_with_days()
    return listings.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.coalesce(F.col("number_of_reviews"), F.lit(0))).cast("bigint").alias("total_reviews"),
        mean_double("review_scores_rating").alias("mean_rating"),
        F.sum("days").alias("days"),
        F.sum("unavailable_days").alias("unavailable_days"),
        safe_ratio(F.sum("unavailable_days"), F.sum("days")).alias("occupancy"),
        F.max("host_is_superhost").alias("superhost"),
    )


SCORE_NAMES = {
    "review_scores_rating": "mean_rating",
    "review_scores_accuracy": "mean_accuracy",
    "review_scores_cleanliness": "mean_cleanliness",
    "review_scores_checkin": "mean_checkin",
    "review_scores_communication": "mean_communication",
    "review_scores_location": "mean_location",
    "review_scores_value": "mean_value",
}


def guest_satisfaction(model: CleanModel) -> DataFrame:
    """Per city and neighbourhood: rated listings and the mean of each review score."""
    return model.listings.groupBy("city", "neighbourhood").agg(
        F.count("review_scores_rating").alias("rated_listings"),
        *[mean_double(score).alias(name) for score, name in SCORE_NAMES.items()],
    )


def pearson(x: str, y: str):
    """Pearson correlation as an aggregate; NULL when undefined (fewer than two pairs, or constant)."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def compare_properties(model: CleanModel) -> DataFrame:
    """Per property and room type: listings, mean price, capacity, amenity count and price-capacity correlation."""
    rows = model.listings.select(
        "property_type",
        "room_type",
        F.col("price").cast("double").alias("price_d"),
        "price",
        F.col("accommodates").cast("double").alias("accommodates_d"),
        "accommodates",
        F.size("amenities").alias("amenity_count"),
        "amenities",
    )
    return rows.groupBy("property_type", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        mean_double("price").alias("mean_price"),
        mean_double("accommodates").alias("mean_accommodates"),
        mean_double(F.when(F.col("amenities").isNotNull(), F.col("amenity_count"))).alias("mean_amenities"),
        pearson("price_d", "accommodates_d").alias("price_capacity_corr"),
    )


def spatial_distribution(model: CleanModel) -> DataFrame:
    """Per city and neighbourhood: distinct listings, share of the city, bounding box of their points."""
    per = model.listings.groupBy("city", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("latitude").alias("min_latitude"),
        F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"),
        F.max("longitude").alias("max_longitude"),
    )
    city = Window.partitionBy("city")
    return per.withColumn("share", safe_ratio(F.col("listings"), F.sum("listings").over(city))).select(
        "city", "neighbourhood", "listings", "share", "min_latitude", "max_latitude", "min_longitude", "max_longitude"
    )


def city_kpis(model: CleanModel) -> DataFrame:
    """One headline row per city."""
    per_city = model.listings_with_days().groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.median(F.col("price").cast("double")).alias("median_price"),
        mean_double("price").alias("mean_price"),
        mean_double("review_scores_rating").alias("mean_rating"),
        F.sum("days").alias("listing_days"),
        F.sum("unavailable_days").alias("unavailable"),
    )
    return per_city.select(
        "city", "listings", "hosts", "listing_days",
        safe_ratio(F.col("unavailable"), F.col("listing_days")).alias("occupancy"),
        "median_price", "mean_price", "mean_rating",
    )


def neighbourhood_rank_by_city(model: CleanModel, k: int = 3) -> DataFrame:
    """The k neighbourhoods with the most distinct listings in each city."""
    counts = model.listings.groupBy("city", "neighbourhood").agg(F.count(F.lit(1)).alias("listings"))
    ranked = top_per_group(counts, ["city"], [F.col("listings").desc(), F.col("neighbourhood").asc()], k)
    return ranked.select("city", F.col("rank").cast("int"), "neighbourhood", "listings")


def _listing_days(model: CleanModel, *columns: str) -> DataFrame:
    """Clean days restricted to listings that reach the clean table."""
    return model.days_with(*columns)


def _listing_availability(model: CleanModel) -> DataFrame:
    """Clean listing-days with their availability only, for listings that reach the clean table."""
    return model.availability_with()


def listing_calendar_coverage(model: CleanModel) -> DataFrame:
    """Per listing: first and last day, days present and days missing in between."""
    days = _listing_availability(model)
    return days.groupBy("city", "listing_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_present")
    ).withColumn(
        "days_missing", (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint")
    )


def _runs(model: CleanModel) -> DataFrame:
    """Maximal runs of consecutive days with the same availability, per listing.

    Months give their runs, and those that touch across months are united: within a
    listing and availability state, a run's first day minus the nights of all runs
    before it is constant exactly along consecutive days.
    """
    before = Window.partitionBy("city", "listing_id", "available").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    island = F.unix_date("start_date") - F.coalesce(F.sum("nights").over(before), F.lit(0))
    return model.availability_runs().withColumn("island", island).groupBy("city", "listing_id", "available", "island").agg(
        F.min("start_date").alias("start_date"), F.expr("max(date_add(start_date, nights - 1))").alias("end_date"), F.sum("nights").cast("int").alias("nights")
    )


def availability_streaks(model: CleanModel) -> DataFrame:
    """Per listing: longest run of consecutive unavailable days, and of available days."""
    return _runs(model).groupBy("city", "listing_id").agg(
        F.coalesce(F.max(F.when(F.col("available") == 0, F.col("nights"))), F.lit(0)).alias("longest_unavailable"),
        F.coalesce(F.max(F.when(F.col("available") == 1, F.col("nights"))), F.lit(0)).alias("longest_available"),
    )


def blocked_stays(model: CleanModel) -> DataFrame:
    """Every maximal run of consecutive unavailable days, as a stay."""
    return _runs(model).where(F.col("available") == 0).select("city", "listing_id", "start_date", "end_date", "nights")


def price_change_events(model: CleanModel) -> DataFrame:
    """Days whose effective price differs from the listing's previous calendar day."""
    days = model.prices_with("price").withColumn("p", parse.effective_price("adjusted_price", "price"))
    order = Window.partitionBy("city", "listing_id").orderBy("date")
    with_prev = days.withColumn("old_price", F.lag("p").over(order))
    return with_prev.where(
        F.col("p").isNotNull() & F.col("old_price").isNotNull() & (F.col("p") != F.col("old_price"))
    ).select(
        "city", "listing_id", "date",
        F.col("old_price").cast(PRICE).alias("old_price"),
        F.col("p").cast(PRICE).alias("new_price"),
        (F.try_divide(F.col("p").cast("double"), F.col("old_price").cast("double")) - 1).alias("change_ratio"),
    )


def rolling_occupancy_30d(model: CleanModel) -> DataFrame:
    """For every clean listing-day: occupancy over the trailing 30 calendar days present."""
    days = _listing_availability(model).withColumn("day_no", F.unix_date("date"))
    window = Window.partitionBy("city", "listing_id").orderBy("day_no").rangeBetween(-29, 0)
    return days.select(
        "city", "listing_id", "date",
        F.count(F.lit(1)).over(window).cast("int").alias("window_days"),
        F.sum(F.when(F.col("available") == 0, 1).otherwise(0)).over(window).cast("int").alias("window_unavailable"),
    ).withColumn("occupancy_30d", safe_ratio(F.col("window_unavailable"), F.col("window_days")))


def weekend_premium(model: CleanModel) -> DataFrame:
    """Per city and room type: mean price on Friday and Saturday nights against other nights."""
    parts = _price_parts(model, {"weekend": dates.is_friday_or_saturday("date")}, ["room_type"])
    weekend, weekday = F.col("weekend"), ~F.col("weekend")
    out = parts.groupBy("city", "room_type").agg(
        safe_ratio(F.sum(F.when(weekend, F.col("s"))), F.sum(F.when(weekend, F.col("priced")))).alias("weekend_price"),
        safe_ratio(F.sum(F.when(weekday, F.col("s"))), F.sum(F.when(weekday, F.col("priced")))).alias("weekday_price"),
    )
    return out.withColumn("premium", F.try_divide(F.col("weekend_price"), F.col("weekday_price")) - 1)


def revenue_estimate(model: CleanModel) -> DataFrame:
    """Per listing: unavailable nights and the upper-bound revenue of their prices."""
    days = model.prices_with("host_id", "price").withColumn(
        "booked_price", F.when(F.col("available") == 0, parse.effective_price("adjusted_price", "price"))
    )
    return days.groupBy("city", "listing_id", "host_id").agg(
        count_where(F.col("available") == 0).alias("booked_nights"),
        F.count("booked_price").alias("priced_nights"),
        F.coalesce(F.sum("booked_price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    ).select("city", "listing_id", "host_id", "booked_nights", "priced_nights", "revenue")


def daily_supply(model: CleanModel) -> DataFrame:
    """Per city and day: listings with a row, those available and their mean price."""
    days = model.prices_with("price").withColumn("p", parse.effective_price("adjusted_price", "price"))
    available = F.col("available") == 1
    return days.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("listings"),
        count_where(available).alias("available_listings"),
        mean_double(F.when(available, F.col("p"))).alias("mean_available_price"),
    )


def stay_length_policy(model: CleanModel) -> DataFrame:
    """Per city: listings by minimum-stay class, from each listing's most frequent minimum nights."""
    counts = (
        _listing_days(model)
        .where(F.col("minimum_nights").isNotNull())
        .groupBy("city", "listing_id", "minimum_nights")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mode = top_per_group(counts, ["city", "listing_id"], [F.col("n").desc(), F.col("minimum_nights").asc()], 1)
    listings = model.listings.select("city", "listing_id").join(
        mode.select("city", "listing_id", "minimum_nights"), ["city", "listing_id"], "left"
    )
    m = F.col("minimum_nights")
    cls = (
        F.when(m.isNull(), "unknown")
        .when(m.between(1, 6), "short")
        .when(m.between(7, 29), "week")
        .when(m >= 30, "long")
        .otherwise("unknown")
    )
    per = listings.groupBy("city", cls.alias("class")).agg(F.count(F.lit(1)).alias("listings"))
    return per.withColumn("share", safe_ratio(F.col("listings"), F.sum("listings").over(Window.partitionBy("city"))))


def seasonal_price_index(model: CleanModel) -> DataFrame:
    """Per city and month: mean price relative to the city's mean over all its priced days."""
    parts = _price_parts(model, {"year": F.year("date"), "month": F.month("date")}, [])
    per = parts.groupBy("city", "year", "month").agg(F.sum("s").alias("s"), F.sum("priced").alias("n")).where(
        F.col("n") > 0
    )
    city = Window.partitionBy("city")
    return per.select(
        "city", "year", "month",
        safe_ratio(F.col("s"), F.col("n")).alias("mean_price"),
        safe_ratio(F.sum("s").over(city), F.sum("n").over(city)).alias("city_mean"),
    ).withColumn("price_index", F.try_divide(F.col("mean_price"), F.col("city_mean")))


def superhost_comparison(model: CleanModel) -> DataFrame:
    """Per city: superhost listings against the others on rating, price and occupancy."""
    listings = model.listings_with_days()
    return listings.groupBy("city", F.col("host_is_superhost").alias("superhost")).agg(
        F.count(F.lit(1)).alias("listings"),
        mean_double("review_scores_rating").alias("mean_rating"),
        mean_double("price").alias("mean_price"),
        safe_ratio(F.sum("unavailable_days"), F.sum("days")).alias("occupancy"),
    )


def unbookable_nights(model: CleanModel) -> DataFrame:
    """Gaps between two stays that no guest can book, and the revenue missed.

    A gap is a run of consecutive available days with an unavailable day right
    before and right after it; runs beside a missing day are none. A stay may
    arrive on any day, takes that day's minimum nights (1 if unknown or less), and
    must leave by the day after the gap. So a gap is unbookable when even the
    earliest possible departure, over all its days, comes later than that.
    """
    by_listing = Window.partitionBy("city", "listing_id").orderBy("date")
    day = F.unix_date("date")

    def taken(step: int) -> Column:
        """Whether the day before (-1) or after (1) is there and unavailable."""
        beside = F.lead if step > 0 else F.lag
        return F.coalesce((beside(day).over(by_listing) == day + step) & (beside("available").over(by_listing) == 0), F.lit(False))

    days = model.days.select("city", "listing_id", "date", "available", "adjusted_price", "minimum_nights")
    days = days.withColumns({"opens": taken(-1), "closes": taken(1)}).where("available = 1")
    needed = F.greatest(F.coalesce("minimum_nights", F.lit(1)), F.lit(1)).cast("long")
    gaps = (
        days.withColumn("run", day - F.row_number().over(by_listing))
        .groupBy("city", "listing_id", "run")
        .agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("nights"),
            F.max("opens").alias("opens"), F.max("closes").alias("closes"), F.min(day + needed).alias("departure"),
            F.coalesce(F.sum("adjusted_price"), F.lit(0)).alias("adjusted"), count_where(F.col("adjusted_price").isNull()).alias("others"),
        )
        .where(F.col("opens") & F.col("closes") & (F.col("departure") > F.unix_date("end_date") + 1))
    )
    hosts = model.listing_rows.select("city", "listing_id", "host_id", "price")
    missed = F.col("adjusted") + F.coalesce("price", F.lit(0)) * F.col("others").cast("decimal(9,0)")
    return gaps.join(hosts, ["city", "listing_id"]).select(
        "city", "listing_id", "host_id", "start_date", "end_date", "nights", missed.cast("decimal(22,2)").alias("missed_revenue")
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """A fraction of whole numbers as a value that orders and compares exactly.

    Long division gives the whole part and 27 decimals, in pieces that fit a
    long. Different fractions with denominators below nine billion differ there.
    """
    def quotient(whole: Column) -> Column:
        return F.call_function("div", whole, denominator)

    pieces, rest = [quotient(numerator)], numerator % denominator
    for _ in range(3):
        scaled = rest * F.lit(1_000_000_000)
        pieces.append(quotient(scaled))
        rest = scaled % denominator
    return F.struct(*(piece.alias(f"part_{i}") for i, piece in enumerate(pieces)))


def investment_opportunities(model: CleanModel) -> DataFrame:
    """Neighbourhoods and room types of each city, ranked by what a listing there
    earns per calendar day.

    Unavailable days count as sold, blocked ones among them, so earnings are an
    upper bound. Days are reduced per listing and month before they meet the
    listings' attributes.
    """
    sold = F.col("available") == 0
    months = (
        model.prices.groupBy("city", "listing_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"), count_where(sold).alias("sold"), count_where(sold & F.col("adjusted_price").isNotNull()).alias("adjusted_days"),
            F.coalesce(F.sum(F.when(sold, F.col("adjusted_price"))), F.lit(0)).alias("adjusted"),
        )
        .groupBy("city", "listing_id")
        .agg(F.collect_list(F.struct("month", "days", "sold", "adjusted_days", "adjusted")).alias("months"))
    )
    listings = model.listing_rows.select("city", "listing_id", "neighbourhood", "room_type", "price")
    rows = months.join(listings, ["city", "listing_id"]).select("city", "neighbourhood", "room_type", "price", F.posexplode("months").alias("place", "m"))
    others = F.col("m.sold") - F.col("m.adjusted_days")
    cents = (F.col("m.adjusted") + F.coalesce("price", F.lit(0)) * others.cast("decimal(9,0)")) * 100
    group = ["city", "neighbourhood", "room_type"]
    groups = (
        rows.groupBy(*group, "m.month")
        .agg(
            count_where(F.col("place") == 0).alias("listings"), F.sum("m.days").alias("days"), F.sum("m.sold").alias("sold"), F.sum(cents.cast("long")).alias("cents"),
            F.sum(F.when(F.col("price").isNull(), F.col("m.adjusted_days")).otherwise(F.col("m.sold"))).alias("priced"),
        )
        .groupBy(*group)
        .agg(*(F.sum(name).alias(name) for name in ("listings", "days", "sold", "cents", "priced")), F.min(F.col("cents") / 100 / F.col("days")).alias("weakest_month_yield"))
    )
    city = Window.partitionBy("city")
    day_yield = F.col("cents") / 100 / F.col("days")
    city_yield = F.sum("cents").over(city) / 100 / F.sum("days").over(city)
    rank = F.rank().over(city.orderBy(exact_ratio(F.col("cents"), F.col("days")).desc()))
    return groups.select(
        *group, "listings", "days", safe_ratio(F.col("sold"), F.col("days")).alias("occupancy"), F.try_divide(F.col("cents") / 100, F.col("priced").cast("double")).alias("night_price"),
        day_yield.alias("day_yield"), "weakest_month_yield", F.try_divide(day_yield, city_yield).alias("yield_index"), rank.alias("rank"),
    )
