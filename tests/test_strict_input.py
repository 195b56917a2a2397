"""Odd text and geometry, with expected values worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from staymart.functions import geometry, parse
from staymart.operators.spatial import haversine_km, nearest_neighbours
from staymart.plans import clean, landing, market, models
from staymart.sources import files
from tests import fixtures


def one(spark, expression, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"x {type_name}").select(expression(F.col("x"))).first()[0]


def test_trailing_newline_is_not_a_date_number_or_price(spark):
    for expression, text in ((parse.strict_date, "2025-01-31"), (parse.integer, "7"), (parse.money, "$7.00"), (parse.double, "1.5")):
        assert one(spark, expression, text) is not None
        assert one(spark, expression, text + "\n") is None


def test_only_json_arrays_of_strings_are_lists(spark):
    assert one(spark, parse.string_list, ' ["Wifi", "a\\"b", "caf\\u00e9"] ') == ["Wifi", 'a"b', "café"]
    assert one(spark, parse.string_list, "[]") == []
    for text in ("['Wifi']", '["a"] junk', "[1,2]", '["a",]', '["a"', "x", ""):
        assert one(spark, parse.string_list, text) is None


def test_numbers_in_boundary_text_read_back_to_the_same_double(spark):
    for value in (0.012345678901234567, 1e-17, 4.0, -73.123456, 0.1 + 0.2, 5e-324):
        text = one(spark, geometry.plain_number, value, "double")
        assert float(text) == value and "E" not in text
    assert one(spark, geometry.plain_number, 4.0, "double") == "4"


def test_polygons_without_rings_or_coordinates(spark):
    rows = spark.createDataFrame([("Polygon", None), ("Polygon", "[]"), ("Polygon", "[[[0,0],[1,0],[0,1],[0,0]]]")], "t string, c string")
    text = geometry.multipolygon_wkt(geometry.multipolygon(F.col("t"), F.col("c")))
    assert [r[0] for r in rows.select(text).collect()] == [None, "MULTIPOLYGON EMPTY", "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)))"]


def test_coordinates_are_rounded_once(spark):
    rows = [("A", i, 1, "Private room", lat, 5.0) for i, lat in enumerate((47.1234996, 47.1231, 47.1239))]
    listings = spark.createDataFrame(rows, "city string, id long, host_id long, room_type string, latitude double, longitude double")
    assert {(r["id"], r["group_id"]) for r in market.duplicate_listing_groups(listings).collect()} == {(0, 0), (1, 0)}


def test_temporary_files_are_told_by_name_alone(spark):
    paths = ["in/a.tmp-1/x.csv", "in/x.csv.tmp-1", "in/_SUCCESS", "in/x.csv"]
    kept = spark.createDataFrame([(p,) for p in paths], "path string").where(landing.is_data_file(F.col("path")))
    assert {r[0] for r in kept.collect()} == {"in/a.tmp-1/x.csv", "in/x.csv"}


def test_forecast_uses_the_whole_history(spark):
    days = spark.sql("select 'A' city, 'N' neighbourhood, explode(sequence(date'2024-01-01', date'2024-12-31')) date")
    history = days.selectExpr("*", "10L days", "if(date < date'2024-07-01', 10L, 0L) unavailable")
    forecast = models.occupancy_forecast(history).collect()
    assert len(forecast) == 28
    assert all(0.4 < r["forecast_occupancy"] < 0.6 and r["history_days"] >= 520 for r in forecast)


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    rows = spark.range(4000, numPartitions=32).select("id", (F.col("id") % 8).cast("string").alias("city"))
    files.overwrite_table(rows, str(tmp_path / "t"), partition_by=["city"])
    assert len(list((tmp_path / "t").rglob("part-*.parquet"))) == 8


def test_emptied_city_keeps_no_old_rows(spark, tmp_path):
    path = str(tmp_path / "fact")
    fact = spark.createDataFrame([(1, "New Town"), (2, "B")], "n int, city string")
    files.overwrite_table(fact, path, partition_by=["city"])
    changed = spark.createDataFrame([(3, "C")], "n int, city string")
    files.replace_partitions(changed, path, ["city"], [("New Town",), ("C",), ("never there",)])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(2, "B"), (3, "C")]


def test_neighbours_of_a_stray_point_and_of_a_crowd(spark):
    crowd = [("A", i, 50 + (i * 37 % 1000) * 1e-6, 5 + (i * 91 % 1000) * 1e-6) for i in range(1, 400)]
    points = spark.createDataFrame([("A", 0, 0.0, 0.0), *crowd], "city string, id long, latitude double, longitude double")
    found = {(r["id"], r["rank"]): r["distance_km"] for r in nearest_neighbours(points, ["city"], k=2).collect()}
    other = points.select("city", F.col("id").alias("o"), F.col("latitude").alias("a"), F.col("longitude").alias("b"))
    pairs = points.join(other, "city").where("id <> o").select("id", haversine_km(F.col("latitude"), F.col("longitude"), F.col("a"), F.col("b")).alias("d"))
    exact = {r["id"]: sorted(r["ds"])[:2] for r in pairs.groupBy("id").agg(F.collect_list("d").alias("ds")).collect()}
    assert len(found) == 800
    assert all(abs(found[i, k + 1] - d) < 1e-9 for i, ds in exact.items() for k, d in enumerate(ds))


def test_impossible_coordinates_stop_nothing(spark):
    listings = fixtures.listings(spark).withColumns({"latitude": F.lit("12345.6"), "longitude": F.lit("1e300")})
    assert market.duplicate_listing_groups(clean.listing_level(listings)).count() >= 0


def test_cities_named_by_digits_stay_text(spark, tmp_path):
    files.overwrite_table(spark.createDataFrame([("007", 1), ("12", 2)], "city string, n int"), str(tmp_path / "t"), partition_by=["city"])
    assert sorted(row["city"] for row in files.read_by_city(spark, str(tmp_path / "t")).collect()) == ["007", "12"]


def test_days_taken_from_months_equal_the_deduplicated_days(spark):
    """Made-up rows: repeated days, a missing price, the largest one, month ends and a leap day."""
    rows = [("A", "1", d, a, p) for d, a, p in [
        ("2024-01-31", "t", "$5.00"), ("2024-01-31", "t", "$4.99"), ("2024-02-29", "t", "$1.00"), ("2024-02-29", "f", None), ("2024-02-29", "f", "$9,999,999,999.99"),
        ("2024-03-01", None, "$0.00"), ("2024-03-02", "t", "x"), ("2024-02-30", "t", "$1.00"),
    ]]
    calendar = spark.createDataFrame(rows, "city string, listing_id string, date string, available string, adjusted_price string")
    model = clean.CleanModel(fixtures.listings(spark), calendar.withColumns({"minimum_nights": F.lit("1"), "maximum_nights": F.lit(None).cast("string")}), fixtures.shapes(spark))
    columns = ["city", "listing_id", "date", "available", "adjusted_price"]
    expected = sorted(map(tuple, model.days.select(*columns).collect()), key=str)
    assert len(expected) == 4
    assert sorted(map(tuple, model.prices.select(*columns).collect()), key=str) == expected
    assert sorted(map(tuple, model.availability.select(*columns[:4]).collect()), key=str) == [row[:4] for row in expected]
