"""Dissolving tract polygons into county outlines, and layer extents.

Tracts tile their county and neighbours share vertices, so an edge inside the
county appears in exactly two tract rings (once in each direction) and an edge
on the outline appears once.  The edges are counted with an ordinary grouped
aggregate (partial counts are combined map-side); only outline edges reach the
per-county step that chains them into rings, which runs in pandas on the
executors.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import GEOMETRY, extent

# The per-county step runs in Python workers; shipping this module's code with
# the task means executors need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Coordinates are snapped to this many decimals before edges are compared.
SNAP_DECIMALS = 9


def county_of(geoid: Column) -> Column:
    """State-and-county code: the first five characters of a tract code."""
    return F.substring(geoid, 1, 5)


def tract_extent(tracts: DataFrame) -> DataFrame:
    """Bounding box of each county's tracts, in the stored coordinates."""
    per_row = tracts.select(county_of(F.col("geoid")).alias("county"), extent(F.col("geometry")).alias("_b"))
    return per_row.groupBy("county").agg(
        F.min("_b.xmin").alias("xmin"), F.min("_b.ymin").alias("ymin"),
        F.max("_b.xmax").alias("xmax"), F.max("_b.ymax").alias("ymax"))


def _oriented_rings(geom: Column) -> Column:
    """All rings of a polygon geometry, exteriors counter-clockwise and holes clockwise, snapped."""
    def orient(ring: Column, i: Column) -> Column:
        snapped = F.transform(ring, lambda v: F.struct(F.round(v["x"], SNAP_DECIMALS).alias("x"),
                                                       F.round(v["y"], SNAP_DECIMALS).alias("y")))
        n = F.size(snapped)
        x0, y0 = snapped[0]["x"], snapped[0]["y"]
        a2 = F.aggregate(F.zip_with(F.slice(snapped, 1, n - 1), F.slice(snapped, 2, n - 1), lambda a, b: (
            (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0))), F.lit(0.0), lambda acc, c: acc + c)
        want_ccw = i == 0
        return F.when((a2 > 0) == want_ccw, snapped).otherwise(F.reverse(snapped))
    return F.flatten(F.transform(geom["parts"], lambda p: F.transform(p, orient)))


def outline_edges(tracts: DataFrame) -> DataFrame:
    """Directed edges that lie on the outline of each county (appear in only one tract)."""
    rings = tracts.select(county_of(F.col("geoid")).alias("county"),
                          F.explode(_oriented_rings(F.col("geometry"))).alias("ring"))
    n = F.size(F.col("ring"))
    edges = rings.select("county", F.explode(F.zip_with(
        F.slice(F.col("ring"), 1, n - 1), F.slice(F.col("ring"), 2, n - 1),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("e"))
    edges = edges.filter((F.col("e.a.x") != F.col("e.b.x")) | (F.col("e.a.y") != F.col("e.b.y")))
    key = F.struct(F.least(F.col("e.a"), F.col("e.b")).alias("lo"), F.greatest(F.col("e.a"), F.col("e.b")).alias("hi"))
    counted = edges.groupBy("county", key.alias("k")).agg(F.count("*").alias("n"), F.min("e").alias("e"))
    return counted.filter(F.col("n") == 1).select(
        "county", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))


def _signed_area(ring: list[tuple[float, float]]) -> float:
    xs = np.array([p[0] for p in ring]) - ring[0][0]
    ys = np.array([p[1] for p in ring]) - ring[0][1]
    return float(np.sum(xs[:-1] * ys[1:] - xs[1:] * ys[:-1]) / 2)


def _inside(pt: tuple[float, float], ring: list[tuple[float, float]]) -> bool:
    xs = np.array([p[0] for p in ring])
    ys = np.array([p[1] for p in ring])
    x, y = pt
    x1, y1, x2, y2 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    crosses = (y1 > y) != (y2 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return bool(np.count_nonzero(crosses & (x < xint)) % 2)


def _leftmost(path: list[tuple[float, float]], ends: list[tuple[float, float]]) -> tuple[float, float]:
    """The end that turns furthest left, which stays with the piece on the left where pieces touch at a corner."""
    if len(ends) == 1 or len(path) < 2:
        return min(ends)
    (ax, ay), (bx, by) = path[-2:]
    heading = math.atan2(by - ay, bx - ax)

    def turn(end: tuple[float, float]) -> float:
        return (math.atan2(end[1] - by, end[0] - bx) - heading + math.pi) % (2 * math.pi)

    return max(sorted(ends), key=turn)


def chain_rings(edges: pd.DataFrame) -> pd.DataFrame:
    """Chain one county's outline edges into closed rings and assemble a (Multi)Polygon."""
    county = edges["county"].iloc[0]
    out_edges: dict[tuple[float, float], list[tuple[float, float]]] = {}
    for ax, ay, bx, by in zip(edges["ax"], edges["ay"], edges["bx"], edges["by"]):
        out_edges.setdefault((ax, ay), []).append((bx, by))
    rings = []
    for start in sorted(out_edges):
        while out_edges.get(start):
            path, places = [start], {start: 0}
            while out_edges.get(path[-1]):
                following = _leftmost(path, out_edges[path[-1]])
                out_edges[path[-1]].remove(following)
                at = places.get(following)
                if at is None:
                    places[following] = len(path)
                    path.append(following)
                else:
                    # The path meets itself: what lies between is a ring of its own.
                    rings.append([*path[at:], following])
                    for point in path[at + 1:]:
                        del places[point]
                    del path[at + 1:]
    rings = [ring for ring in rings if len(ring) >= 4]
    shells = [r for r in rings if _signed_area(r) > 0]
    holes = [r for r in rings if _signed_area(r) < 0]
    polygons = [[s] for s in sorted(shells, key=lambda r: -_signed_area(r))]
    for h in holes:
        owners = [p for p in polygons if _inside(h[0], p[0]) or _inside(h[1], p[0])]
        if owners:
            # The smallest enclosing shell owns the hole.
            min(owners, key=lambda p: _signed_area(p[0])).append(h)
    parts = [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in polygons]
    kind = "Polygon" if len(parts) == 1 else "MultiPolygon"
    return pd.DataFrame({"county": [county], "geometry": [{"kind": kind, "parts": parts}]})


def county_outline(tracts: DataFrame) -> DataFrame:
    """One outline geometry per county (Polygon, or MultiPolygon for detached pieces)."""
    schema = f"county string, geometry {GEOMETRY.simpleString()}"
    return outline_edges(tracts).groupBy("county").applyInPandas(chain_rings, schema)
