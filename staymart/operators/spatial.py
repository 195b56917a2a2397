"""Spatial operators built from joins: point-in-polygon and k nearest neighbours.

Point in polygon
    Polygons are broken into ring edges, and each edge is filed under every
    horizontal band of height ``band`` degrees that it spans. A point meets
    only the edges of its own band (an equi-join on city and band) and counts
    those a ray running east from it crosses; an odd count means the point is
    inside that ring. Points never meet every polygon, only the few edges
    around their latitude, so the work grows with points times edges per band.

Nearest neighbours
    Distinct locations are filed in square grid cells. Each location first
    looks at the 3x3 block of cells around its own; it is done when it has
    found enough candidates all closer than anything outside the block can
    be. Locations that are not done look again at cells four times as wide, and
    so on, until the block covers their whole group. Cells start small, so that
    crowded places are settled among few candidates, and a location far from
    all others needs a few more rounds but never more than nine cells in each. The answer is exact; the
    block only bounds where candidates come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.functions import geometry
from staymart.storage import cut_lineage

EARTH_RADIUS_KM = 6371.0088


def polygon_edges(features: DataFrame, band: float, keep: list[str]) -> DataFrame:
    """Ring edges of every feature polygon, one row per edge and band it spans.

    ``features`` has ``polygons`` (array<polygon<ring<vertex>>>) and the
    ``keep`` columns. Horizontal edges are left out: an eastward ray never
    crosses them.
    """
    polys = features.select(*keep, F.posexplode("polygons").alias("poly_no", "polygon"))
    rings = polys.select(*keep, "poly_no", F.posexplode("polygon").alias("ring_no", "ring"))
    edges = rings.select(*keep, "poly_no", "ring_no", F.explode(geometry.ring_edges(F.col("ring"))).alias("e")).select(
        *keep, "poly_no", "ring_no", "e.x1", "e.y1", "e.x2", "e.y2"
    ).where(F.col("y1") != F.col("y2"))
    lo = F.floor(F.least("y1", "y2") / F.lit(band)).cast("bigint")
    hi = F.floor(F.greatest("y1", "y2") / F.lit(band)).cast("bigint")
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def points_in_polygons(
    points: DataFrame,
    features: DataFrame,
    point_key: list[str],
    feature_key: list[str],
    x: str = "longitude",
    y: str = "latitude",
    band: float = 0.001,
) -> DataFrame:
    """Pairs (point, feature) where the point lies inside the feature.

    Inside means inside the shell of one of the feature's polygons and inside
    none of that polygon's holes; rings are closed implicitly. Both inputs
    share ``city``; only features of the point's own city are tested. Points
    exactly on an edge may go either way.
    """
    keep = ["city", *feature_key]
    edges = polygon_edges(features, band, keep)
    located = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *point_key, F.col(x).alias("px"), F.col(y).alias("py"),
        F.floor(F.col(y) / F.lit(band)).cast("bigint").alias("band"),
    )
    crossing = ((F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))) & (
        F.col("px")
        < F.col("x1") + (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    )
    hits = located.join(edges, ["city", "band"]).where(crossing)
    ring_key = [*point_key, *feature_key, "poly_no", "ring_no"]
    odd = hits.groupBy(*ring_key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") % 2 == 1)
    per_polygon = odd.groupBy(*point_key, *feature_key, "poly_no").agg(
        F.max(F.col("ring_no") == 0).alias("in_shell"), F.max(F.col("ring_no") > 0).alias("in_hole")
    )
    return per_polygon.where(F.col("in_shell") & ~F.col("in_hole")).select(*point_key, *feature_key).distinct()


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of the Earth's mean radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _outside_bound_km(lat: Column, lon: Column, cy: Column, cx: Column, r: int, cell: float) -> Column:
    """A lower bound on the distance from a point to anything outside its block of cells."""
    south = (cy - r) * cell
    north = (cy + r + 1) * cell
    west = (cx - r) * cell
    east = (cx + r + 1) * cell
    dlat = F.least(lat - south, north - lat)
    dlon = F.least(lon - west, east - lon)
    band_max = F.greatest(F.abs(south), F.abs(north))
    lat_bound = F.radians(dlat) * EARTH_RADIUS_KM
    cos_term = F.sqrt(F.greatest(F.cos(F.radians(lat)) * F.cos(F.radians(F.least(band_max, F.lit(90.0)))), F.lit(0.0)))
    lon_bound = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), cos_term * F.sin(F.radians(dlon) / 2)))
    return F.least(lat_bound, lon_bound)


#: About so many locations share a location's own cell at first.
CELL_SPOTS = 4
#: Degrees; about a metre. Smaller cells would not part any more locations.
SMALLEST_CELL = 0.00001


def first_cell(spots: DataFrame, group: list[str], cell: float) -> float:
    """The width of cells to begin with: at most ``cell``, and so small that a location
    (group, lat, lon) shares its cell with few others of its group on average."""
    while cell > SMALLEST_CELL:
        cells = spots.groupBy(*group, *(F.floor(F.col(c) / F.lit(cell)) for c in ("lat", "lon"))).agg(F.count(F.lit(1)).cast("double").alias("n"))
        crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0
        if crowd <= 2 * CELL_SPOTS:
            break
        cell = max(cell / max(2.0, (crowd / CELL_SPOTS) ** 0.5), SMALLEST_CELL)
    return cell


def nearest_neighbours(
    points: DataFrame,
    group: list[str],
    k: int = 5,
    cell: float = 0.002,
    key: str = "id",
    lat: str = "latitude",
    lon: str = "longitude",
    carry: list[str] | None = None,
) -> DataFrame:
    """The k nearest other points of the same group, by distance then key.

    Returns (group..., key, rank, neighbour key, distance_km, carried columns
    of the neighbour). Exact: a search is settled only once nothing outside
    its block can be nearer than its (k+1)-th candidate, or once the block
    covers the whole group.

    The search runs per distinct location ("spot"), not per point. Points on
    one spot are equally far from anything, and ties go to the smaller key,
    so only the k+1 smallest keys of a spot can ever be somebody's neighbour;
    each spot offers just those as candidates. A spot's k+1 nearest
    candidates (its own members included) are then handed to every point on
    it, which drops itself and keeps k. Many listings on one spot therefore
    cost work linear in their number, not quadratic.
    """
    carry = carry or []
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        *group, key, F.col(lat).alias("lat"), F.col(lon).alias("lon"), *carry
    )
    pts = cut_lineage(pts)
    spot = [*group, "lat", "lon"]
    members = (
        pts.withColumn("_member", F.row_number().over(Window.partitionBy(*spot).orderBy(F.col(key).asc())))
        .where(F.col("_member") <= k + 1)
        .drop("_member")
    )
    spots = cut_lineage(pts.select(*spot).distinct())
    extent = spots.groupBy(*group).agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east")
    )
    candidates_side = members.select(
        *group, F.col(key).alias("n_key"), F.col("lat").alias("n_lat"), F.col("lon").alias("n_lon"),
        *[F.col(c).alias(f"n_{c}") for c in carry],
    )
    wanted = k + 1
    cell = first_cell(spots, group, cell)
    settled_parts = []
    pending = spots
    offsets = F.sequence(F.lit(-1), F.lit(1))

    def number(degrees: Column) -> Column:
        return F.floor(degrees / F.lit(cell)).cast("bigint")

    while True:
        pending = pending.select(*spot, number(F.col("lat")).alias("cy"), number(F.col("lon")).alias("cx"))
        filed = candidates_side.withColumns({"n_cy": number(F.col("n_lat")), "n_cx": number(F.col("n_lon"))})
        probes = pending.select("*", F.explode(offsets).alias("dy")).select("*", F.explode(offsets).alias("dx")).select(
            *spot, "cy", "cx", (F.col("cy") + F.col("dy")).alias("n_cy"), (F.col("cx") + F.col("dx")).alias("n_cx"),
        )
        pairs = probes.join(filed, [*group, "n_cy", "n_cx"]).withColumn(
            "distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("n_lat"), F.col("n_lon"))
        )
        order = Window.partitionBy(*spot).orderBy(F.col("distance_km").asc(), F.col("n_key").asc())
        best = cut_lineage(pairs.withColumn("spot_rank", F.row_number().over(order)).where(F.col("spot_rank") <= wanted))
        kth = best.groupBy(*spot).agg(F.count(F.lit(1)).alias("found"), F.max("distance_km").alias("kth"))
        status = (
            pending.join(kth, spot, "left")
            .join(extent, group)
            .withColumn("bound", _outside_bound_km(F.col("lat"), F.col("lon"), F.col("cy"), F.col("cx"), 1, cell))
            .withColumn(
                "covers",
                (F.col("cy") - 1 <= number(F.col("south"))) & (F.col("cy") + 1 >= number(F.col("north")))
                & (F.col("cx") - 1 <= number(F.col("west"))) & (F.col("cx") + 1 >= number(F.col("east"))),
            )
            .withColumn(
                "done",
                F.col("covers") | ((F.coalesce(F.col("found"), F.lit(0)) >= wanted) & (F.col("kth") < F.col("bound"))),
            )
            .select(*spot, "done")
        )
        status = cut_lineage(status)
        settled_parts.append(best.join(status.where("done").select(*spot), spot, "left_semi"))
        pending = status.where(~F.col("done")).drop("done")
        if pending.limit(1).count() == 0:
            break
        cell *= 4
    per_spot = settled_parts[0]
    for part in settled_parts[1:]:
        per_spot = per_spot.unionByName(part)
    per_spot = per_spot.select(*spot, "spot_rank", "n_key", "distance_km", *[f"n_{c}" for c in carry])
    handed = pts.select(*spot, key).join(per_spot, spot).where(F.col("n_key") != F.col(key))
    ranked = handed.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group, key).orderBy(F.col("spot_rank").asc()))
    ).where(F.col("rank") <= k)
    return ranked.select(
        *group, key, F.col("rank").cast("int").alias("rank"), F.col("n_key").alias("neighbour_key"),
        "distance_km", *[F.col(f"n_{c}") for c in carry],
    )
