"""GeoJSON polygon geometry as Spark arrays, and its well-known text.

Boundary files carry ``coordinates`` as JSON text. A MultiPolygon nests
polygon -> ring -> vertex -> [x, y]; a Polygon has one level less and is
treated as a MultiPolygon of one polygon. Everything here is built from
Spark's higher-order array functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"


def multipolygon(geometry_type: Column, coordinates: Column) -> Column:
    """Coordinates text as array<polygon<ring<vertex<double>>>>.

    A 'Polygon' with rings is wrapped into one more array; one without is an
    empty MultiPolygon. NULL coordinates give NULL.
    """
    polygon = F.from_json(coordinates, POLYGON_TYPE)
    wrapped = F.when(F.size(polygon) > 0, F.array(polygon)).when(polygon.isNotNull(), F.array().cast(MULTIPOLYGON_TYPE))
    return F.when(geometry_type == F.lit("Polygon"), wrapped).otherwise(F.from_json(coordinates, MULTIPOLYGON_TYPE))


def plain_number(x: Column) -> Column:
    """A double as the shortest plain decimal text that reads back to it: '4' not
    '4.0', '0.0001' not '1.0E-4'. No double needs more than 340 decimals."""
    return F.call_function("format_number", x, F.lit("0." + "#" * 340))


def closed_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when the last one differs."""
    first = F.try_element_at(ring, F.lit(1))
    last = F.try_element_at(ring, F.lit(-1))
    return F.when(F.size(ring) > 0, F.when(first == last, ring).otherwise(F.concat(ring, F.array(first)))).otherwise(ring)


def _ring_text(ring: Column) -> Column:
    vertices = F.transform(
        closed_ring(ring),
        lambda v: F.concat(plain_number(v[0]), F.lit(" "), plain_number(v[1])),
    )
    return F.concat(F.lit("("), F.array_join(vertices, ", "), F.lit(")"))


def _polygon_text(polygon: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(polygon, _ring_text), ", "), F.lit(")"))


def multipolygon_wkt(polygons: Column) -> Column:
    """Well-known text of a MultiPolygon given as nested arrays.

    Ring and vertex order are kept, unclosed rings are closed, an empty array
    gives 'MULTIPOLYGON EMPTY' and NULL gives NULL.
    """
    body = F.array_join(F.transform(polygons, _polygon_text), ", ")
    return (
        F.when(polygons.isNull(), F.lit(None).cast("string"))
        .when(F.size(polygons) == 0, F.lit("MULTIPOLYGON EMPTY"))
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), body, F.lit(")")))
    )


def ring_edges(ring: Column) -> Column:
    """Edges of a ring, closed implicitly, as array<struct<x1,y1,x2,y2>>."""
    n = F.size(ring)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                ring[i][0].alias("x1"),
                ring[i][1].alias("y1"),
                ring[(i + 1) % n][0].alias("x2"),
                ring[(i + 1) % n][1].alias("y2"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring on the (x, y) plane, closed implicitly."""
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + (e["x1"] * e["y2"] - e["x2"] * e["y1"]),
    ) / F.lit(2.0)


def polygon_area(polygon: Column) -> Column:
    """Area of a polygon: its shell's absolute area minus its holes'."""
    shell = F.abs(ring_signed_area(polygon[0]))
    holes = F.aggregate(
        F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0))),
        F.lit(0.0),
        lambda acc, r: acc + F.abs(ring_signed_area(r)),
    )
    return F.when(F.size(polygon) > 0, shell - holes).otherwise(F.lit(0.0))


def multipolygon_area(polygons: Column) -> Column:
    """Sum of polygon areas; NULL geometry gives 0."""
    return F.coalesce(F.aggregate(polygons, F.lit(0.0), lambda acc, p: acc + polygon_area(p)), F.lit(0.0))
