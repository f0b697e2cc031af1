"""Geometry column expressions.

A geometry is a plain nested column that built-in expressions can read::

    struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>

``kind`` is the GeoJSON type name (Point, LineString, MultiLineString, Polygon,
MultiPolygon) and the nesting is part -> ring or path -> vertex.  Rings are
closed, exterior first.  ``x`` is longitude or easting.  Everything here is a
higher-order-function expression evaluated inside the JVM, row by row, so no
geometry leaves its partition.  Multi-step computations are split into
successive ``transform`` stages so that no sub-expression is evaluated twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, StringType, StructField,
                               StructType)

from . import crs as crs_mod

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOMETRY = StructType([
    StructField("kind", StringType()),
    StructField("parts", ArrayType(ArrayType(ArrayType(VERTEX)))),
])


def vertex(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def point(x: Column, y: Column) -> Column:
    """A Point geometry from two columns."""
    return F.struct(F.lit("Point").alias("kind"),
                    F.array(F.array(F.array(vertex(x, y)))).alias("parts"))


def point_x(geom: Column) -> Column:
    """x of a Point (its first vertex)."""
    return geom["parts"][0][0][0]["x"]


def point_y(geom: Column) -> Column:
    return geom["parts"][0][0][0]["y"]


def map_rings(geom: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to every ring or path (an array of vertices), keeping kind and nesting."""
    parts = F.transform(geom["parts"], lambda p: F.transform(p, fn))
    return F.when(geom.isNotNull(), F.struct(geom["kind"].alias("kind"), parts.alias("parts")))


def reproject(geom: Column, source: str, target: str) -> Column:
    """Reproject every vertex of a geometry column between coordinate systems."""
    stages = crs_mod.conversion_stages(source, target)
    if not stages:
        return geom
    return map_rings(geom, lambda ring: crs_mod.map_points(ring, stages))


def all_vertices(geom: Column) -> Column:
    """Flat array of all vertices of a geometry."""
    return F.flatten(F.flatten(geom["parts"]))


def extent(geom: Column) -> Column:
    """Bounding box struct(xmin, ymin, xmax, ymax) of one geometry, in one pass over its vertices."""
    inf = F.lit(float("inf"))
    start = F.struct(inf.alias("xmin"), inf.alias("ymin"), (-inf).alias("xmax"), (-inf).alias("ymax"))
    return F.aggregate(all_vertices(geom), start, lambda b, v: F.struct(
        F.least(b["xmin"], v["x"]).alias("xmin"), F.least(b["ymin"], v["y"]).alias("ymin"),
        F.greatest(b["xmax"], v["x"]).alias("xmax"), F.greatest(b["ymax"], v["y"]).alias("ymax")))


def _ring_sums(ring: Column, index: Column) -> Column:
    """struct(exterior, a2, mx, my): doubled signed area and first moments of a closed ring.

    Coordinates are shifted to the ring's first vertex before the shoelace sums
    so that large projected coordinates keep their precision.
    """
    first = ring[0]
    last = F.element_at(ring, -1)
    closed = F.when((first["x"] == last["x"]) & (first["y"] == last["y"]), ring).otherwise(
        F.concat(ring, F.array(first)))
    shifted = F.transform(closed, lambda v: F.struct((v["x"] - first["x"]).alias("x"),
                                                     (v["y"] - first["y"]).alias("y")))
    n = F.size(shifted)
    edges = F.zip_with(F.slice(shifted, 1, n - 1), F.slice(shifted, 2, n - 1), lambda a, b: F.struct(
        (a["x"] * b["y"] - b["x"] * a["y"]).alias("cross"), (a["x"] + b["x"]).alias("sx"),
        (a["y"] + b["y"]).alias("sy")))
    zero = F.lit(0.0)
    sums = F.aggregate(edges, F.struct(zero.alias("a2"), zero.alias("mx"), zero.alias("my")),
                       lambda acc, e: F.struct((acc["a2"] + e["cross"]).alias("a2"),
                                               (acc["mx"] + e["sx"] * e["cross"]).alias("mx"),
                                               (acc["my"] + e["sy"] * e["cross"]).alias("my")))
    return F.struct((index == 0).alias("exterior"), first["x"].alias("x0"), first["y"].alias("y0"),
                    sums.alias("s"))


def _ring_weights(r: Column) -> Column:
    """struct(w, wx, wy) of one ring: exterior rings count positive, holes negative."""
    a2 = r["s"]["a2"]
    zero = F.lit(0.0)
    w = F.when(r["exterior"], F.abs(a2)).otherwise(-F.abs(a2)) / 2
    cx = r["x0"] + r["s"]["mx"] / (a2 * 3)
    cy = r["y0"] + r["s"]["my"] / (a2 * 3)
    nonzero = a2 != 0
    return F.struct(F.when(nonzero, w).otherwise(zero).alias("w"),
                    F.when(nonzero, w * cx).otherwise(zero).alias("wx"),
                    F.when(nonzero, w * cy).otherwise(zero).alias("wy"))


def polygon_moments(geom: Column) -> Column:
    """struct(w, wx, wy): total area (holes subtract) and area-weighted coordinate sums.

    Computed in the plane of the stored coordinates.  Every stage is a separate
    ``transform``, so each ring is summed once.
    """
    sums = F.flatten(F.transform(geom["parts"], lambda p: F.transform(p, lambda r, i: _ring_sums(r, i))))
    weights = F.transform(sums, _ring_weights)
    zero = F.lit(0.0)
    return F.aggregate(weights, F.struct(zero.alias("w"), zero.alias("wx"), zero.alias("wy")),
                       lambda acc, m: F.struct((acc["w"] + m["w"]).alias("w"), (acc["wx"] + m["wx"]).alias("wx"),
                                               (acc["wy"] + m["wy"]).alias("wy")))


def with_centroid(df: DataFrame, geometry: str, out_x: str, out_y: str) -> DataFrame:
    """Add the area-weighted centroid of a Polygon or MultiPolygon column.

    Every polygon part counts by its area and holes subtract; NULL for a
    geometry of zero area.  The moments are materialised once per row before
    the two divisions read them.
    """
    tmp = "__centroid_moments"
    out = df.withColumn(tmp, polygon_moments(F.col(geometry)))
    m = F.col(tmp)
    ok = m["w"] != 0
    return out.withColumns({out_x: F.when(ok, m["wx"] / m["w"]), out_y: F.when(ok, m["wy"] / m["w"])}).drop(tmp)


def polygon_area(geom: Column) -> Column:
    """Planar area of a Polygon or MultiPolygon (holes subtract), in CRS units squared."""
    return polygon_moments(geom)["w"]


def with_crs(df: DataFrame, column: str, crs: str) -> DataFrame:
    """Tag a coordinate or geometry column with its coordinate system.

    The tag lives in column metadata, which Parquet keeps; aggregation drops
    it, so every operator that outputs geometry tags its result again.
    """
    meta = {crs_mod.CRS_METADATA_KEY: crs, "units": crs_mod.crs_units(crs)}
    return df.withMetadata(column, meta)


def crs_of(df: DataFrame, column: str) -> str | None:
    """Coordinate system tag of a column, if any."""
    return df.schema[column].metadata.get(crs_mod.CRS_METADATA_KEY)
