"""A hand-sized set of raw tables, small enough to check every result by hand.

All values are made up for the tests. Cities A and B; unlisted columns are
NULL. The cases: an exact duplicate calendar row, a conflicting duplicate, a
listing without host, a listing whose neighbourhood has no boundary, a
listing without calendar, a calendar row without listing, a name (Centrum)
used in both cities, an upper-case flag, a NULL flag and a NULL date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.sources.tables import CALENDAR_COLUMNS, LISTINGS_COLUMNS

LISTING_ROWS = [
    # city, id, host_id, host_is_superhost, host_response_time, neighbourhood_cleansed, price
    ("A", "1", "10", "t", "within an hour", "Centrum", "$100.00"),
    ("A", "2", "10", "t", "within an hour", "Haven", "$1,250.00"),
    ("A", "3", None, None, None, "Haven", "$80.00"),
    ("A", "4", "11", "f", "within a day", "Nowhere", "$60.00"),
    ("A", "5", "12", "f", "within a day", "Centrum", "$70.00"),
    ("B", "6", "10", "f", "within a day", "Centrum", "$90.00"),
    ("B", "7", "13", "T", None, "Park", None),
]

CALENDAR_ROWS = [
    # city, listing_id, date, available, adjusted_price
    ("A", "1", "2024-02-29", "t", "$100.00"),
    ("A", "1", "2024-03-01", "f", "$110.00"),
    ("A", "1", "2024-03-01", "f", "$110.00"),
    ("A", "2", "2024-06-01", "t", "$1,250.00"),
    ("A", "2", "2024-06-01", "f", "$1,250.00"),
    ("A", "3", "2024-09-01", "t", "$80.00"),
    ("A", "4", "2024-03-01", "t", "$60.00"),
    ("A", "99", "2024-03-01", "t", "$10.00"),
    ("B", "6", "2024-11-30", None, "$90.00"),
    ("B", "7", "2024-12-01", "t", None),
    ("B", "7", None, "t", None),
]


def square(x: float, y: float, w: float) -> str:
    return f"[[[[{x},{y}],[{x + w},{y}],[{x + w},{y + w}],[{x},{y + w}],[{x},{y}]]]]"


BOUNDARIES = {
    "A": [("Centrum", square(0, 0, 1)), ("Haven", square(2, 0, 1)), ("Empty", square(4, 0, 1))],
    "B": [("Centrum", square(10, 10, 1)), ("Park", square(12, 10, 1))],
}

SHAPES_SCHEMA = (
    "city string, type string, features array<struct<type: string, geometry: struct<type: string, "
    "coordinates: string>, properties: struct<neighbourhood: string, neighbourhood_group: string>>>"
)


def listings(spark: SparkSession) -> DataFrame:
    rows = []
    for city, id_, host, superhost, response, hood, price in LISTING_ROWS:
        values = dict.fromkeys(LISTINGS_COLUMNS)
        values.update(
            city=city, id=id_, host_id=host, host_is_superhost=superhost, host_response_time=response,
            neighbourhood_cleansed=hood, price=price, listing_url=f"https://example.test/{id_}",
            scrape_id="1", last_scraped="2024-02-01",
        )
        rows.append(tuple(values[c] for c in LISTINGS_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTINGS_COLUMNS))


def calendar(spark: SparkSession) -> DataFrame:
    rows = []
    for city, lid, date, available, adjusted in CALENDAR_ROWS:
        values = dict.fromkeys(CALENDAR_COLUMNS)
        values.update(city=city, listing_id=lid, date=date, available=available, adjusted_price=adjusted)
        rows.append(tuple(values[c] for c in CALENDAR_COLUMNS))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CALENDAR_COLUMNS))


def shapes(spark: SparkSession) -> DataFrame:
    rows = []
    for city, feats in BOUNDARIES.items():
        rows.append((city, "FeatureCollection",
                     [("Feature", ("MultiPolygon", coords), (name, None)) for name, coords in feats]))
    return spark.createDataFrame(rows, SHAPES_SCHEMA)
