"""Spatial jobs against brute-force Python versions on small made-up inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from staymart.operators import spatial
from staymart.plans import geo, silver
from tests import fixtures


def ray_inside(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_points_in_polygon_with_hole(spark):
    # Made-up boundary: a 4x4 square with a 2x2 hole, and a detached 1x1 piece.
    coords = "[[[[0,0],[4,0],[4,4],[0,4]],[[1,1],[3,1],[3,3],[1,3],[1,1]]],[[[6,6],[7,6],[7,7],[6,7],[6,6]]]]"
    shapes = spark.createDataFrame(
        [("A", "FeatureCollection", [("Feature", ("MultiPolygon", coords), ("Square", None))]),
         ("B", "FeatureCollection", [("Feature", ("MultiPolygon", coords), ("Other", None))])],
        fixtures.SHAPES_SCHEMA,
    )
    points = spark.createDataFrame(
        [("A", 1, 0.5, 0.5), ("A", 2, 2.0, 2.0), ("A", 3, 5.0, 5.0), ("A", 4, 6.5, 6.5), ("A", 5, None, 1.0),
         ("C", 6, 0.5, 0.5)],
        "city string, id long, longitude double, latitude double",
    )
    feats = silver.features(shapes).select("city", "feature_no", "neighbourhood", "polygons")
    got = spatial.points_in_polygons(points, feats, ["city", "id"], ["feature_no", "neighbourhood"])
    assert sorted((r.id, r.neighbourhood) for r in got.collect()) == [(1, "Square"), (4, "Square")]


def test_locate_matches_brute_force_on_sample(spark, sf001):
    from staymart.jobs import _listing_level
    from staymart.sources.tables import RawTables

    listings = _listing_level(spark, sf001)
    shapes = RawTables(spark, sf001).shapes
    located = {(r.city, r.id): r.located for r in geo.locate_listings(listings, shapes).collect()}
    feats = silver.features(shapes).where(F.col("polygons").isNotNull()).collect()
    for r in listings.select("city", "id", "latitude", "longitude").collect():
        want = None
        if r.latitude is not None and r.longitude is not None:
            names = [
                f.neighbourhood for f in feats if f.city == r.city and any(
                    ray_inside(r.longitude, r.latitude, p[0]) and not any(
                        ray_inside(r.longitude, r.latitude, h) for h in p[1:])
                    for p in f.polygons)
            ]
            names = [n for n in names if n is not None]
            want = min(names, key=lambda s: s.encode()) if names else None
        assert located[(r.city, r.id)] == want, (r.city, r.id)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * spatial.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def test_nearest_neighbours_equal_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        group = rng.choice(["x", "y"])
        if i % 10 == 0:
            lat, lon = 47.1, 3.2  # many made-up listings on one spot
        elif i % 7 == 0:
            lat, lon = 47.0 + rng.random() * 2.0, 3.0 + rng.random() * 2.0  # far, sparse
        else:
            lat, lon = 47.1 + rng.random() * 0.05, 3.2 + rng.random() * 0.05
        rows.append(("C", group, i, lat, lon))
    rows.append(("C", "lonely", 999, 47.1, 3.2))
    pts = spark.createDataFrame(rows, "city string, room_type string, id long, latitude double, longitude double")
    got = spatial.nearest_neighbours(pts, ["city", "room_type"], k=5, cell=0.005)
    got = {(r.id, r.rank): (r.neighbour_key, round(r.distance_km, 9)) for r in got.collect()}
    want = {}
    for c, g, i, lat, lon in rows:
        others = sorted(
            ((haversine(lat, lon, la, lo), j) for c2, g2, j, la, lo in rows if g2 == g and j != i), key=lambda t: (t[0], t[1])
        )
        for rank, (d, j) in enumerate(others[:5], start=1):
            want[(i, rank)] = (j, round(d, 9))
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0], key
        assert abs(got[key][1] - want[key][1]) < 1e-6, key


def test_crowded_places_begin_with_small_cells(spark):
    spots = spark.range(6400).selectExpr("'C' as city", "47.1 + (id % 80) * 0.00002 as lat", "3.2 + floor(id / 80) * 0.00002 as lon")
    cell = spatial.first_cell(spots, ["city"], 0.002)
    assert (cell / 0.00002) ** 2 <= 4 * spatial.CELL_SPOTS
    few = spots.where("lat = 47.1 and lon = 3.2")
    assert spatial.first_cell(few, ["city"], 0.002) == spatial.first_cell(few.limit(0), ["city"], 0.002) == 0.002


def test_neighbours_in_a_crowd_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [("C", i, 47.1 + rng.random() * 0.002, 3.2 + rng.random() * 0.002) for i in range(400)]
    rows += [("C", 1000 + i, 47.1 + rng.random(), 3.2 + rng.random()) for i in range(20)]
    pts = spark.createDataFrame(rows, "city string, id long, latitude double, longitude double")
    got = {(r.id, r.rank): r.neighbour_key for r in spatial.nearest_neighbours(pts, ["city"], k=3).collect()}
    want = {}
    for _, i, lat, lon in rows:
        others = sorted((haversine(lat, lon, la, lo), j) for _, j, la, lo in rows if j != i)
        want |= {(i, rank): j for rank, (_, j) in enumerate(others[:3], start=1)}
    assert got == want


def test_price_vs_comparables_agrees_with_neighbours(spark, sf0001):
    from staymart.jobs import _listing_level

    listings = _listing_level(spark, sf0001)
    near = geo.nearest_comparables(listings).collect()
    got = {(r.city, r.id): r for r in geo.price_vs_comparables(listings).collect()}
    prices = {}
    for r in near:
        prices.setdefault((r.city, r.id), []).append(r.neighbour_price)
    assert got.keys() == {(r.city, r.id) for r in listings.select("city", "id").collect()}
    assert all(got[key].comparables == 0 for key in got.keys() - prices.keys())
    for key, values in prices.items():
        priced = [float(v) for v in values if v is not None]
        row = got[key]
        assert row.comparables == len(values) and row.priced_comparables == len(priced)
        if priced:
            assert abs(row.comparable_mean_price - sum(priced) / len(priced)) < 1e-9
