"""Where blocks, routes and stops lie: blocks outside their tract, route miles by tract, and places of several stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.areas import cut_at_edges, with_areas
from ..operators.clusters import with_cluster
from ..operators.spatial_join import with_earth_xyz
from .flows import block_commuters
from .network import split_routes
from .service import named_routes

METRES_PER_MILE = 1609.344
PLACE_M = 50.0


def block_tract_mismatch(xwalk: DataFrame, tracts: DataFrame, flows: DataFrame) -> DataFrame:
    """Blocks whose point lies outside the tract that the crosswalk gives them, and the commuters that this misplaces.

    ``tract_at_point`` is the tract that holds the point, the first of several, or null.  A block of an unknown tract is
    listed only if some tract holds its point.
    """
    blocks = xwalk.select("tabblk2010", "trct", F.col("blklondd").alias("lon"), F.col("blklatdd").alias("lat"))
    held = with_areas(blocks, "lon", "lat", tracts, "geoid", "geometry", "held")
    known = tracts.select(F.col("geoid").alias("trct"), F.lit(True).alias("known")).distinct()
    astray = (held.filter(~F.coalesce(F.array_contains("held", F.col("trct")), F.lit(False))).join(known, "trct", "left")
              .filter(F.col("known") | (F.size("held") > 0)))
    return astray.join(block_commuters(flows).withColumnRenamed("block", "tabblk2010"), "tabblk2010", "left").select(
        "tabblk2010", "trct", F.get("held", F.lit(0)).alias("tract_at_point"),
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("home_commuters", "work_commuters")))


def route_miles_by_tract(lines: DataFrame, tracts: DataFrame) -> DataFrame:
    """Miles of each route's lines in each tract, on the ellipsoid; a null tract stands for what lies outside all.

    Lines and tracts are in longitude and latitude.  Lines are cut at the tracts' edges, and the middle of each piece tells
    its tract.  Every line of a route counts in full.
    """
    pieces = cut_at_edges(lines, "route_id", "geometry", tracts, "geometry")
    pieces = pieces.withColumns({"x": (F.col("ax") + F.col("bx")) / 2, "y": (F.col("ay") + F.col("by")) / 2})
    placed = with_areas(pieces, "x", "y", tracts, "geoid", "geometry", "held")
    ends = with_earth_xyz(with_earth_xyz(placed, "ax", "ay", "from_"), "bx", "by", "to_")
    # Pieces are at most about a kilometre long, where a straight line is a few micrometres shorter than the surface.
    length = F.sqrt(sum((F.col(f"from_{axis}") - F.col(f"to_{axis}")) ** 2 for axis in "xyz"))
    return (ends.select("route_id", (length * F.col("times") / METRES_PER_MILE).alias("miles"), F.explode_outer("held").alias("geoid"))
            .groupBy("route_id", "geoid").agg(F.sum("miles").alias("miles")).filter("miles > 0"))


def stops_with_place(stops: DataFrame, place_m: float = PLACE_M) -> DataFrame:
    """Each stop with ``place``, shared by stops that a chain of steps of at most ``place_m`` links.

    ``stops`` has planar ``x`` and ``y`` in metres.
    """
    return with_cluster(stops, "x", "y", place_m, "_cell").select(
        *stops.columns, F.concat_ws("_", F.col("_cell.i"), F.col("_cell.j")).alias("place"))


def stop_places(placed: DataFrame, max_routes: int) -> DataFrame:
    """Per place: its first stop name, number of stops, routes, and the mean of its distinct points."""
    points = placed.groupBy("place", "lon", "lat").agg(F.min("stop_name").alias("name"), F.count("*").alias("stops"))
    places = points.groupBy("place").agg(F.min("name").alias("place_name"), F.sum("stops").alias("stops"),
                                         F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))
    routes = (named_routes(split_routes(placed.select("place", "routes_served"), max_routes)).groupBy("place")
              .agg(F.array_sort(F.collect_set("route_id")).alias("routes")))
    listed = F.coalesce("routes", F.array().cast("array<string>"))
    return places.join(routes, "place", "left").select(
        "place", "place_name", "stops", F.array_join(listed, ", ").alias("routes_served"),
        F.size(listed).cast("bigint").alias("route_count"), "lon", "lat")
