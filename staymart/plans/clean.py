"""Typed and cleaned layers.

* :func:`normalize_listings` / :func:`normalize_calendar` type the landed
  text row by row; nothing is dropped.
* :func:`listing_level` keeps one row per listing: its latest scrape, typed.
* :class:`CleanModel` is the clean listing-day table every analysis reads:
  typed silver with one row per (city, listing_id, date), without rows
  lacking a host or a valid date. It is kept as two parts, the listing level
  and the day level, so that analyses can aggregate days per listing before
  joining listing attributes; ``days_with`` joins the two when needed.

Deduplicating the calendar before the join is exact: every calendar row meets
at most one listing row (the latest scrape), and every column that orders
the duplicates of a listing-day is a calendar column. Because the order is a
``row_number`` filtered to the first row, Spark thins repeated listing-days
map-side before the shuffle, which keeps a listing with thousands of copies
of each day from landing whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from staymart.functions import parse
from staymart.operators.relational import first_per_key, latest_scrape
from staymart.plans import silver as silver_plan
from staymart.sources import files
from staymart.sources.tables import REVIEW_SCORES

# Logical types of the listings columns; the rest stay text.
LISTING_INTEGERS = [
    "host_listings_count", "host_total_listings_count", "accommodates", "bedrooms",
    "beds", "minimum_nights", "maximum_nights", "availability_365", "number_of_reviews",
]
LISTING_DATES = ["last_scraped", "host_since", "calendar_last_scraped", "first_review", "last_review"]
LISTING_FLAGS = ["host_is_superhost", "instant_bookable"]
LISTING_DOUBLES = ["latitude", "longitude", "reviews_per_month"]
LISTING_IDS = ["id", "host_id"]


def listing_typed_columns() -> dict[str, object]:
    """Column name -> typed expression, for every listings column that is typed."""
    exprs: dict[str, object] = {}
    for c in LISTING_IDS:
        exprs[c] = parse.big_integer(c)
    for c in LISTING_INTEGERS:
        exprs[c] = parse.integer(c)
    for c in LISTING_DATES:
        exprs[c] = parse.strict_date(c)
    for c in LISTING_FLAGS:
        exprs[c] = parse.flag(c)
    for c in LISTING_DOUBLES:
        exprs[c] = parse.double(c)
    for c in REVIEW_SCORES:
        exprs[c] = parse.decimal(c, parse.SCORE_TYPE)
    exprs["price"] = parse.money("price")
    exprs["amenities"] = parse.string_list("amenities")
    return exprs


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Every listings row, typed; unparseable text becomes NULL."""
    return listings.withColumns(listing_typed_columns())


def normalize_calendar(calendar: DataFrame) -> DataFrame:
    """Every calendar row, typed; unparseable text becomes NULL."""
    return calendar.select(
        parse.big_integer("listing_id").alias("listing_id"),
        parse.strict_date("date").alias("date"),
        parse.flag("available").alias("available"),
        parse.money("price").alias("price"),
        parse.money("adjusted_price").alias("adjusted_price"),
        parse.integer("minimum_nights").alias("minimum_nights"),
        parse.integer("maximum_nights").alias("maximum_nights"),
        "city",
    )


def listing_level(listings: DataFrame) -> DataFrame:
    """One typed row per (city, id): greatest last_scraped, then greatest scrape_id."""
    return normalize_listings(latest_scrape(listings))


CLEAN_LISTING_COLUMNS = [
    "host_id", "host_is_superhost", "neighbourhood", "room_type", "property_type",
    "accommodates", "latitude", "longitude", "amenities", "price", "number_of_reviews",
    *REVIEW_SCORES,
]
CLEAN_DAY_COLUMNS = ["date", "adjusted_price", "available", "minimum_nights", "maximum_nights"]
CLEAN_COLUMNS = [
    "city", "listing_id", "date", "host_id", "host_is_superhost", "neighbourhood", "room_type",
    "property_type", "accommodates", "latitude", "longitude", "amenities", "price", "adjusted_price",
    "available", "minimum_nights", "maximum_nights", "number_of_reviews", *REVIEW_SCORES,
]


# A listing's days travel between tasks as months: one row holds up to 31 days,
# repeated days are settled while it is built, and rows are taken apart into days
# only where all days of the listing have met.

#: A day's price in cents stands below this number, which marks a missing price.
NO_PRICE = 1 << 40


def _by_month(calendar: DataFrame, *columns: Column) -> GroupedData:
    """Rows with a valid date by city, listing and month; ``_day`` counts from 0."""
    date = parse.strict_date("date")
    dated = calendar.select("city", F.col("listing_id").alias("listing_key"), date.alias("date"), *columns).where("date is not null")
    return dated.withColumns({"month": F.trunc("date", "month"), "_day": F.dayofmonth("date") - 1}).groupBy("city", "listing_key", "month")


def _with_id(months: DataFrame) -> DataFrame:
    return months.select("city", parse.big_integer("listing_key").alias("listing_id"), *months.columns[2:])


def _joined(rows: DataFrame, listings: DataFrame | None) -> DataFrame:
    return rows if listings is None else rows.join(listings, ["city", "listing_id"])


def _day_bits() -> list[Column]:
    return [F.expr("bit_or(shiftleft(1, _day))").alias("seen"), F.expr("bit_or(if(available = 0, shiftleft(1, _day), 0))").alias("taken")]


def months_of_availability(calendar: DataFrame) -> DataFrame:
    """(city, listing_key, month, seen, taken): a bit for each day that is there, and
    for each that some row calls unavailable. ``listing_key`` is the id as landed."""
    months = _by_month(calendar, parse.flag("available").alias("available"))
    return months.agg(*_day_bits())


def days_of_availability(months: DataFrame) -> DataFrame:
    """date and available of every day, with the other columns of the months."""
    days = months.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(30)))).where("shiftright(seen, _day) % 2 = 1")
    return days.withColumns({"date": F.expr("date_add(month, _day)"), "available": F.expr("1 - shiftright(taken, _day) % 2")}).drop("month", "seen", "taken", "_day")


def runs_of_availability(months: DataFrame) -> DataFrame:
    """available, start_date and nights of every run of consecutive days with the same
    availability within a month, with the other columns of the months."""
    free = months.withColumn("free", F.expr("seen & ~taken"))
    begun = free.withColumn("_begins", F.expr("(taken & ~shiftleft(taken, 1)) | (free & ~shiftleft(free, 1))"))
    runs = begun.withColumn("_day", F.explode(F.sequence(F.lit(0), F.lit(30)))).where("shiftright(_begins, _day) % 2 = 1")
    runs = runs.withColumn("available", F.expr("1 - shiftright(taken, _day) % 2"))
    # The run's days are the lowest bits from its first day on; adding 1 carries past them.
    runs = runs.withColumn("_rest", F.expr("cast(shiftright(if(available = 0, taken, free), _day) as bigint)"))
    runs = runs.withColumns({"start_date": F.expr("date_add(month, _day)"), "nights": F.expr("bit_count((~_rest & (_rest + 1)) - 1)")})
    return runs.drop("month", "seen", "taken", "free", "_begins", "_day", "_rest")


def months_of_prices(calendar: DataFrame) -> DataFrame:
    """(city, listing_key, month, day_0 to day_30): each day's smallest availability
    and, among its rows, the smallest adjusted price, as one number."""
    cents = F.coalesce((parse.money("adjusted_price") * 100).cast("long"), F.lit(NO_PRICE))
    months = _by_month(calendar, (parse.flag("available") * F.lit(2 * NO_PRICE) + cents).alias("packed"))
    return months.agg(*(F.min(F.when(F.col("_day") == i, F.col("packed"))).alias(f"day_{i}") for i in range(31)))


def days_of_prices(months: DataFrame) -> DataFrame:
    """date, available and adjusted_price of every day, with the other columns of the months."""
    slots = [f"day_{i}" for i in range(31)]
    others = [c for c in months.columns if c not in slots]
    days = months.select(*others, F.posexplode(F.array(*slots)).alias("_day", "packed")).where("packed is not null")
    cents = F.col("packed") % (2 * NO_PRICE)
    price = F.when(cents < NO_PRICE, (cents.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast(parse.MONEY_TYPE))
    available = F.when(F.col("packed") >= 2 * NO_PRICE, 1).otherwise(0)
    return days.withColumns({"date": F.expr("date_add(month, _day)"), "available": available, "adjusted_price": price}).drop("month", "packed", "_day")


class CleanModel:
    """The clean listing-day table, as a listing part and a day part.

    ``listings``: one typed row per listing that has at least one clean day,
    keyed by (city, listing_id), with the listing-level columns.
    ``days``: one typed row per (city, listing_id, date) of the calendar, for
    any listing; join it to ``listings`` (inner) to keep the clean days.
    """

    def __init__(self, listings: DataFrame, calendar: DataFrame, shapes: DataFrame):
        names = silver_plan.boundary_keys(shapes)
        latest = latest_scrape(listings)
        named = latest.join(
            names.withColumnRenamed("neighbourhood", "neighbourhood_cleansed"),
            ["city", "neighbourhood_cleansed"],
            "left_semi",
        )
        typed = normalize_listings(named).where(F.col("host_id").isNotNull())
        listing_rows = typed.select(
            "city",
            F.col("id").alias("listing_id"),
            *[F.col("neighbourhood_cleansed").alias("neighbourhood") if c == "neighbourhood" else F.col(c)
              for c in CLEAN_LISTING_COLUMNS],
        )
        # Calendar rows joined by listing id text, as silver joins them.
        typed_days = calendar.select(
            "city",
            parse.big_integer("listing_id").alias("listing_id"),
            F.col("listing_id").alias("listing_key"),
            parse.strict_date("date").alias("date"),
            parse.flag("available").alias("available"),
            parse.money("adjusted_price").alias("adjusted_price"),
            parse.integer("minimum_nights").alias("minimum_nights"),
            parse.integer("maximum_nights").alias("maximum_nights"),
        ).where(F.col("date").isNotNull())
        days = first_per_key(
            typed_days,
            ["city", "listing_key", "date"],
            [
                F.col("available").asc_nulls_last(),
                F.col("adjusted_price").asc_nulls_last(),
                F.col("minimum_nights").asc_nulls_last(),
                F.col("maximum_nights").asc_nulls_last(),
            ],
        ).drop("listing_key")
        self._hold(listing_rows, days, _with_id(months_of_availability(calendar)), _with_id(months_of_prices(calendar)))

    def _hold(self, listing_rows: DataFrame, days: DataFrame, available_months: DataFrame | None = None, price_months: DataFrame | None = None) -> None:
        """Without months, availability and prices are read from the days."""
        self._listing_rows, self._days = listing_rows, days
        self._available_months, self._price_months = available_months, price_months
        self._per_listing = self.availability.groupBy("city", "listing_id").agg(
            F.count(F.lit(1)).alias("days"),
            F.count(F.when(F.col("available") == 0, 1)).alias("unavailable_days"),
        )

    def store(self, root: str) -> None:
        """Write the listing part and the day part under ``root``, partitioned by city."""
        files.write_parquet({"listings": self._listing_rows, "days": self._days}, root, partition_by=["city"])

    @classmethod
    def stored(cls, spark: SparkSession, root: str) -> CleanModel:
        """The model that ``store`` wrote under ``root``.

        Analyses then read typed, deduplicated days instead of parsing and
        deduplicating the whole calendar again.
        """
        model = cls.__new__(cls)
        days = files.read_by_city(spark, f"{root}/days")
        model._hold(files.read_by_city(spark, f"{root}/listings"), days)
        return model

    @classmethod
    def of_table(cls, table: DataFrame, listings_path: str) -> CleanModel:
        """The model of a stored clean listing-day table, as ``table()`` gives it.

        Listing columns are the same on all of a listing's days. They are taken
        out once, to ``listings_path``, so that analyses needn't read them per day.
        """
        keys = ["city", "listing_id"]
        one = table.groupBy(*keys).agg(F.first(F.struct(*CLEAN_LISTING_COLUMNS)).alias("listing")).select(*keys, "listing.*")
        files.overwrite_table(one, listings_path, partition_by=["city"])
        model = cls.__new__(cls)
        days = table.select(*keys, *CLEAN_DAY_COLUMNS)
        model._hold(files.read_by_city(table.sparkSession, listings_path, one.schema), days)
        return model

    @property
    def availability(self) -> DataFrame:
        """(city, listing_id, date, available) of every clean-eligible listing-day.

        The deduplicated row of a listing-day is the first by availability, so
        its ``available`` is the smallest of the day's values. Analyses that
        need nothing else read this instead of the full deduplication.
        """
        return self._availability_of()

    def availability_with(self, *listing_columns: str) -> DataFrame:
        """Listing-day availability joined to the chosen listing-level columns."""
        return self._availability_of(self._listing_rows.select("city", "listing_id", *listing_columns))

    def _availability_of(self, listings: DataFrame | None = None) -> DataFrame:
        if self._available_months is None:
            return _joined(self._days.select("city", "listing_id", "date", "available"), listings)
        return days_of_availability(_joined(self._available_months, listings))

    def availability_runs(self) -> DataFrame:
        """(city, listing_id, available, start_date, nights): runs of consecutive days with
        the same availability, for listings that reach the clean table. A run that
        crosses months has a row for each month."""
        months = self._available_months
        if months is None:
            days = self._days.withColumns({"month": F.trunc("date", "month"), "_day": F.dayofmonth("date") - 1})
            months = days.groupBy("city", "listing_id", "month").agg(*_day_bits())
        return runs_of_availability(_joined(months, self._listing_rows.select("city", "listing_id")))

    @property
    def prices(self) -> DataFrame:
        """(city, listing_id, date, available, adjusted_price) of every clean-eligible listing-day.

        The night limits come last in the order that picks a listing-day's row, so
        these columns are the same without them.
        """
        return self._prices_of()

    def prices_with(self, *listing_columns: str) -> DataFrame:
        """Listing-day availability and prices joined to the chosen listing-level columns."""
        return self._prices_of(self._listing_rows.select("city", "listing_id", *listing_columns))

    def _prices_of(self, listings: DataFrame | None = None) -> DataFrame:
        if self._price_months is None:
            return _joined(self._days.select("city", "listing_id", "date", "available", "adjusted_price"), listings)
        return days_of_prices(_joined(self._price_months, listings))

    @property
    def days(self) -> DataFrame:
        """Deduplicated, typed calendar days with a valid date (any listing)."""
        return self._days

    @property
    def listing_rows(self) -> DataFrame:
        """Listing-level rows eligible for the clean table (a host and a boundary), with or without days.

        Inner-join day-level rows to these; the join itself keeps only
        listings that have clean days.
        """
        return self._listing_rows

    def listings_with_days(self) -> DataFrame:
        """Listing-level rows of listings with at least one clean day, with ``days`` and
        ``unavailable_days`` counted over those days.

        Days are counted per listing before the join, so only one row per
        listing meets the listing attributes.
        """
        return self._listing_rows.join(self._per_listing, ["city", "listing_id"])

    @property
    def listings(self) -> DataFrame:
        """Listing-level rows of listings with at least one clean day."""
        return self.listings_with_days().drop("days", "unavailable_days")

    def days_with(self, *listing_columns: str) -> DataFrame:
        """Clean days joined to the chosen listing-level columns."""
        cols = ["city", "listing_id", *listing_columns]
        return self._days.join(self._listing_rows.select(*cols), ["city", "listing_id"])

    def table(self) -> DataFrame:
        """The whole clean listing-day table, in its documented column order.

        A merge join leaves the rows in order of city, ready to be stored by city.
        """
        return self._days.hint("merge").join(self._listing_rows, ["city", "listing_id"]).select(*CLEAN_COLUMNS)
