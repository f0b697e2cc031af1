"""Corridors: the routes, stops and lines that connect two chosen tracts.

The two named tracts form a table of at most two rows (tract ids are unique),
so it is broadcast; stops and lines are matched against it with the grid
distance joins and never leave their partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import crs as crs_mod
from ..functions.geometry import extent, reproject, with_centroid, with_crs
from ..functions.text import concat_strict, title_case
from ..operators.spatial_join import buffer_points, geodesic_within_join, line_point_within_join, planar_within_join
from .access import surface_distance

CORRIDOR_RADIUS_M = 700.0
LINE_CORRIDOR_RADIUS_M = 500.0


def named_tracts(tracts: DataFrame, tract_a: str, tract_b: str, label_a: str, label_b: str) -> DataFrame:
    """The two chosen tracts with their display names in ``name``; other tracts are left out."""
    name = F.when(F.col("geoid") == tract_a, F.lit(label_a)).when(F.col("geoid") == tract_b, F.lit(label_b))
    return tracts.filter(F.col("geoid").isin(tract_a, tract_b)).withColumn("name", name)


def corridor_matches(stop_routes_xy: DataFrame, named_centroids: DataFrame,
                     distance: float = CORRIDOR_RADIUS_M) -> DataFrame:
    """Stop-routes within ``distance`` of a named centroid, in one projected plane (inner join).

    ``stop_routes_xy`` carries ``x``/``y``; ``named_centroids`` carries
    ``geoid``, ``name``, ``cx``, ``cy`` and has at most two rows.
    """
    sr = stop_routes_xy.filter(F.col("route_id").isNotNull())
    cents = F.broadcast(named_centroids.select("geoid", "name", "cx", "cy"))
    return planar_within_join(sr, cents, ("x", "y"), ("cx", "cy"), distance, how="inner").drop("cx", "cy")


def corridor_routes(matches: DataFrame) -> DataFrame:
    """Routes whose matched stops reach at least two distinct tract names."""
    return (matches.groupBy("route_id").agg(F.count_distinct("name").alias("_names"))
            .filter(F.col("_names") >= 2).select("route_id"))


def corridor_stops(matches: DataFrame, routes: DataFrame, types: DataFrame) -> DataFrame:
    """Matches of corridor routes with a label ``<id> <route name> - <Stop Name>``."""
    kept = matches.join(routes, "route_id", "left_semi")
    t = types.select(F.col("route_id").alias("_rid"), F.col("service_type").alias("_st"),
                     F.col("full_route_name_id").alias("_full"))
    joined = kept.join(t, kept["route_id"].eqNullSafe(t["_rid"]) & kept["service_type"].eqNullSafe(t["_st"]), "left")
    label = concat_strict(F.col("_full"), " - ", title_case(F.col("stop_name")))
    return joined.select("stop_name", "route_id", "service_type", "name", label.alias("label"), "lon", "lat")


def corridor_stops_geodesic(stop_routes: DataFrame, named: DataFrame, distance_m: float = CORRIDOR_RADIUS_M) -> DataFrame:
    """Stop-routes within ``distance_m`` on the ellipsoid of a named centroid, for routes that reach both names.

    ``named`` has at most two rows with ``name``, ``centroid_lon`` and ``centroid_lat``.  A stop near both has two rows.
    """
    centres = F.broadcast(named.select("name", "centroid_lon", "centroid_lat"))
    near = geodesic_within_join(stop_routes.filter(F.col("route_id").isNotNull()), centres, ("lon", "lat"),
                                ("centroid_lon", "centroid_lat"), distance_m, how="inner", distance_col="chord")
    distance = surface_distance(F.col("chord"), "lon", "lat", "centroid_lon", "centroid_lat").alias("distance_m")
    return near.join(corridor_routes(near), "route_id", "left_semi").select(
        "name", "stop_name", "route_id", "service_type", "full_route_name_id", "lon", "lat", distance)


def box_of(geoms: DataFrame, geometry: str, pad: float = 0.0) -> DataFrame:
    """One-row bounding box of a geometry column, widened by ``pad`` on every side."""
    per_row = geoms.select(extent(F.col(geometry)).alias("_b"))
    return per_row.agg(
        (F.min("_b.xmin") - pad).alias("xmin"), (F.min("_b.ymin") - pad).alias("ymin"),
        (F.max("_b.xmax") + pad).alias("xmax"), (F.max("_b.ymax") + pad).alias("ymax"))


def _clip_segment(a: Column, b: Column, box: Column) -> Column:
    """Liang-Barsky clip of segment a-b to an axis-aligned box: struct(p, q) or NULL when outside."""
    dx = b["x"] - a["x"]
    dy = b["y"] - a["y"]
    zero, one = F.lit(0.0), F.lit(1.0)

    def bounds(p: Column, q: Column) -> tuple[Column, Column]:
        # Entering (p < 0) raises t0, leaving (p > 0) lowers t1; p == 0 needs q >= 0.
        r = q / p
        enter = F.when(p < 0, r).otherwise(F.lit(-math.inf))
        leave = F.when(p > 0, r).otherwise(F.lit(math.inf))
        ok = (p != 0) | (q >= 0)
        return F.when(ok, enter).otherwise(F.lit(math.inf)), leave

    edges = [(-dx, a["x"] - box["xmin"]), (dx, box["xmax"] - a["x"]),
             (-dy, a["y"] - box["ymin"]), (dy, box["ymax"] - a["y"])]
    enters, leaves = zip(*[bounds(p, q) for p, q in edges])
    t0 = F.greatest(zero, *enters)
    t1 = F.least(one, *leaves)
    p = F.struct((a["x"] + dx * t0).alias("x"), (a["y"] + dy * t0).alias("y"))
    q = F.struct((a["x"] + dx * t1).alias("x"), (a["y"] + dy * t1).alias("y"))
    # A segment that only touches the box leaves a piece of no length, which is none.
    return F.when(t0 < t1, F.struct(p.alias("p"), q.alias("q")))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value`` computed once: a one-element ``transform`` binds it to a lambda variable,
    so the body can read it many times without repeating its expression."""
    return F.transform(F.array(value), body)[0]


def crop_paths(geom: Column, box: Column) -> Column:
    """Clip every path of a line geometry to ``box``; runs of kept segments become paths.

    A path that leaves and re-enters the box splits into several paths.  The
    result is a MultiLineString with one path per part, NULL when nothing is
    inside the box.
    """
    paths = F.flatten(geom["parts"])

    def clip_path(path: Column) -> Column:
        n = F.size(path)
        segs = F.zip_with(F.slice(path, 1, n - 1), F.slice(path, 2, n - 1), lambda a, b: _clip_segment(a, b, box))
        empty = F.array().cast("array<array<struct<x:double,y:double>>>")

        def from_kept(kept: Column) -> Column:
            m = F.size(kept)

            def starts_run(i: Column) -> Column:
                # Segment i (from 1) starts a run unless it begins where segment i - 1 ended.
                prev_end = F.element_at(kept, i - 1)["q"]
                begin = F.element_at(kept, i)["p"]
                return F.when(i == 1, F.lit(True)).otherwise(
                    (prev_end["x"] != begin["x"]) | (prev_end["y"] != begin["y"]))

            positions = F.when(m > 0, F.sequence(F.lit(1), m)).otherwise(F.array().cast("array<int>"))

            def from_starts(starts: Column) -> Column:
                k = F.size(starts)

                def run(j: Column) -> Column:
                    first = F.element_at(starts, j)
                    last = F.when(j < k, F.element_at(starts, j + 1) - 1).otherwise(m)
                    return F.concat(F.array(F.element_at(kept, first)["p"]),
                                    F.transform(F.slice(kept, first, last - first + 1), lambda g: g["q"]))

                return F.when(k > 0, F.transform(F.sequence(F.lit(1), k), run)).otherwise(empty)

            return _bind(F.filter(positions, starts_run), from_starts)

        # Each run is one slice of the kept segments, so the work is linear in the path length.
        return _bind(F.filter(segs, lambda s: s.isNotNull()), from_kept)

    runs = F.flatten(F.transform(paths, clip_path))
    return F.when(F.size(runs) > 0, F.struct(F.lit("MultiLineString").alias("kind"),
                                             F.transform(runs, lambda r: F.array(r)).alias("parts")))


def box_values(box: DataFrame) -> tuple[float, float, float, float] | None:
    """The four numbers of a one-row box table (a scalar aggregate read back)."""
    row = box.first()
    if row is None or row["xmin"] is None:
        return None
    return row["xmin"], row["ymin"], row["xmax"], row["ymax"]


def corridor_lines(lines_projected: DataFrame, routes: DataFrame,
                   box: tuple[float, float, float, float] | None) -> DataFrame:
    """Corridor routes' lines cropped to ``box`` = (xmin, ymin, xmax, ymax); lines outside are dropped."""
    kept = lines_projected.join(routes, "route_id", "left_semi")
    if box is None:
        return kept.limit(0)
    lit_box = F.struct(*[F.lit(float(v)).alias(k) for k, v in zip(("xmin", "ymin", "xmax", "ymax"), box)])
    cropped = kept.withColumn("geometry", crop_paths(F.col("geometry"), lit_box))
    return cropped.filter(F.col("geometry").isNotNull())


def corridor_by_line(prepared_lines: DataFrame, named_lonlat: DataFrame,
                     distance_m: float = LINE_CORRIDOR_RADIUS_M) -> DataFrame:
    """Line rows within ``distance_m`` (geodesic) of a named centroid, for routes with two or more such pairs.

    ``named_lonlat`` carries ``geoid``, ``centroid_lon``, ``centroid_lat``.
    """
    pts = F.broadcast(named_lonlat.select("geoid", "centroid_lon", "centroid_lat"))
    # All columns take part, so that prepared rows that differ in any of them stay apart.
    pairs = line_point_within_join(prepared_lines, pts, "geometry", ("centroid_lon", "centroid_lat"), distance_m,
                                   geodesic=True)
    counted = pairs.withColumn("_n", F.count("*").over(Window.partitionBy("route_id")))
    return counted.filter(F.col("_n") >= 2).select("route_id", "service_type", "route_name", "geoid")


def albers_tracts(tracts: DataFrame) -> DataFrame:
    """Tract polygons reprojected from longitude/latitude to the California Albers plane."""
    out = tracts.withColumn("geometry", reproject(F.col("geometry"), crs_mod.LONLAT, crs_mod.CA_ALBERS.name))
    return with_crs(out, "geometry", crs_mod.CA_ALBERS.name)


def lonlat_centroids(tracts: DataFrame) -> DataFrame:
    """geoid and the centroid of every tract, computed in the plane of its degrees."""
    return with_centroid(tracts.select("geoid", "geometry"), "geometry", "centroid_lon", "centroid_lat").drop(
        "geometry")


def stop_catchments(stops_xy: DataFrame, radius: float = CORRIDOR_RADIUS_M,
                    segments_per_quadrant: int = 30) -> DataFrame:
    """A disc of ``radius`` round every distinct matched stop point (planar), with its routes."""
    per_stop = stops_xy.groupBy("stop_name", "x", "y").agg(
        F.array_sort(F.collect_set("route_id")).alias("route_ids"))
    disc = buffer_points(F.col("x"), F.col("y"), radius, segments_per_quadrant)
    return per_stop.select("stop_name", "route_ids", disc.alias("geometry"))


def _unit_hash(*cols: Column, seed: int) -> Column:
    """A number in [0, 1) from a 64-bit hash of the columns: repeatable, spread evenly."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def jitter_points(points: DataFrame, factor: float = 0.002, seed: int = 42) -> DataFrame:
    """Offset every point by up to ``factor`` times the layer's diagonal.

    The direction and length of a row's offset come from a hash of all its
    columns and its number among equal rows, so a run is repeatable and
    coincident rows separate.  The layer's box is a single scalar aggregate.
    """
    box = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if box is None or box[0] is None:
        return points.withColumns({"jx": F.col("x"), "jy": F.col("y")})
    amount = factor * math.hypot(box[2] - box[0], box[3] - box[1])
    equal = Window.partitionBy(*points.columns).orderBy(F.lit(0))
    key = [F.col(name) for name in points.columns] + [F.col("_copy")]
    # The root spreads the points evenly over the disc.
    length = F.sqrt(_unit_hash(*key, seed=seed)) * amount
    angle = _unit_hash(*key, seed=seed + 1) * 2 * math.pi
    return (points.withColumn("_copy", F.row_number().over(equal))
            .withColumns({"jx": F.col("x") + length * F.cos(angle), "jy": F.col("y") + length * F.sin(angle)})
            .drop("_copy"))


def label_anchor(lines: DataFrame, geometry: str = "geometry") -> DataFrame:
    """One vertex per line at which to place its label.

    The anchor is the vertex nearest to the mean of the line's vertices,
    preferring interior vertices of a path over its end points and the earlier
    vertex on a tie, so labels sit on the line rather than at a terminus.
    """
    g = F.col(geometry)
    verts = F.flatten(F.transform(F.flatten(g["parts"]), lambda path: F.transform(
        path, lambda v, i: F.struct(v["x"].alias("x"), v["y"].alias("y"),
                                    ((i == 0) | (i == F.size(path) - 1)).alias("end")))))
    staged = lines.withColumn("_v", verts)
    n = F.size(F.col("_v"))
    staged = staged.withColumns({
        "_mx": F.aggregate(F.col("_v"), F.lit(0.0), lambda acc, v: acc + v["x"]) / n,
        "_my": F.aggregate(F.col("_v"), F.lit(0.0), lambda acc, v: acc + v["y"]) / n})
    ranked = F.transform(F.col("_v"), lambda v, i: F.struct(
        v["end"].alias("end"),
        ((v["x"] - F.col("_mx")) ** 2 + (v["y"] - F.col("_my")) ** 2).alias("d2"),
        i.alias("pos"), v["x"].alias("x"), v["y"].alias("y")))
    best = F.array_min(ranked)
    out = staged.withColumn("_best", best)
    attrs = [c for c in lines.columns if c != geometry]
    return out.select(*attrs, F.col("_best.x").alias("x"), F.col("_best.y").alias("y"))
