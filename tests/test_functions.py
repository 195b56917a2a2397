"""Column functions on small made-up values, including malformed text."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from staymart.functions import geometry, parse


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_money(spark):
    assert one(spark, parse.money, "$1,234.50") == Decimal("1234.50")
    assert one(spark, parse.money, "1234") == Decimal("1234.00")
    assert one(spark, parse.money, "$90.00") == Decimal("90.00")
    for bad in ["$1,23", " $5.00", "$5.00 ", "five", "", "$", "-$5", None]:
        assert one(spark, parse.money, bad) is None, bad


def test_integer(spark):
    assert one(spark, parse.integer, "2.0") == 2
    assert one(spark, parse.integer, "007") == 7
    assert one(spark, parse.integer, "-3") == -3
    for bad in ["3.5", " 4", "4 ", "1e3", "", "99999999999", None]:
        assert one(spark, parse.integer, bad) is None, bad


def test_strict_date(spark):
    assert one(spark, parse.strict_date, "2024-02-29") == datetime.date(2024, 2, 29)
    for bad in ["2025-02-29", "2025-13-01", "20250301", "2025-3-01", " 2025-03-01", "2025-03-01T00:00", None]:
        assert one(spark, parse.strict_date, bad) is None, bad


def test_flag(spark):
    assert one(spark, parse.flag, "t") == 1
    for other in ["T", "f", "true", "", None]:
        assert one(spark, parse.flag, other) == 0


def test_decimal_and_double(spark):
    assert one(spark, parse.decimal, "4.85") == Decimal("4.85")
    assert one(spark, parse.decimal, "5.0") == Decimal("5.00")
    assert one(spark, parse.double, "47.113982") == 47.113982
    for bad in ["NaN", "Infinity", "1e5", " 4.8", None]:
        assert one(spark, parse.decimal, bad) is None
        assert one(spark, parse.double, bad) is None


def test_string_list(spark):
    assert one(spark, parse.string_list, '["Wifi", "Espresso machine \\u2013 manual"]') == [
        "Wifi", "Espresso machine – manual"
    ]
    assert one(spark, parse.string_list, "[]") == []
    assert one(spark, parse.string_list, "not json") is None
    assert one(spark, parse.string_list, None) is None


def wkt(spark, gtype, coords):
    df = spark.createDataFrame([(gtype, coords)], "t string, c string")
    return df.select(geometry.multipolygon_wkt(geometry.multipolygon(F.col("t"), F.col("c")))).first()[0]


def test_wkt_shell_hole_and_second_polygon(spark):
    coords = "[[[[0,0],[4,0],[4,4.5],[0,0]],[[2,1],[3,1],[3,2],[2,1]]],[[[5,5],[6,5],[6,6],[5,5]]]]"
    assert wkt(spark, "MultiPolygon", coords) == (
        "MULTIPOLYGON (((0 0, 4 0, 4 4.5, 0 0), (2 1, 3 1, 3 2, 2 1)), ((5 5, 6 5, 6 6, 5 5)))"
    )


def test_wkt_closes_rings_and_wraps_polygons(spark):
    assert wkt(spark, "MultiPolygon", "[[[[0,0],[1,0],[1,1]]]]") == "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"
    assert wkt(spark, "Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]") == "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"


def test_wkt_empty_null_and_small_numbers(spark):
    assert wkt(spark, "MultiPolygon", "[]") == "MULTIPOLYGON EMPTY"
    assert wkt(spark, "MultiPolygon", None) is None
    assert wkt(spark, "MultiPolygon", "[[[[0.0001,-3.25],[1,0],[1,1],[0.0001,-3.25]]]]") == (
        "MULTIPOLYGON (((0.0001 -3.25, 1 0, 1 1, 0.0001 -3.25)))"
    )


def test_area(spark):
    df = spark.createDataFrame([("MultiPolygon", "[[[[0,0],[4,0],[4,4],[0,4]],[[1,1],[2,1],[2,2],[1,2],[1,1]]]]")],
                               "t string, c string")
    area = df.select(geometry.multipolygon_area(geometry.multipolygon(F.col("t"), F.col("c")))).first()[0]
    assert area == 15.0
