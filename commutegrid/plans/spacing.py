"""Stop spacing along route shapes.

The stop layer lists the routes serving each stop but not the order of stops
along a route.  The order is derived by projecting every stop onto each shape
of the routes it serves: a stop's position is the distance along the shape to
the nearest location within the snap radius.  Sorting a shape's stops by
position gives consecutive gaps, whose median says whether a route has many
stops because it is long or because its stops are close together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.spatial_join import locate_points_on_lines

# A stop serves a shape of its route when it lies within this many metres of the line.
STOP_SNAP_RADIUS_M = 100.0

SHAPE_KEY = ["route_id", "service_type", "route_name", "shape_id"]
SPACING_COLUMNS = ["route_id", "service_type", "route_name", "shape_id", "shape_length_m", "stop_count",
                   "median_spacing_m", "mean_spacing_m", "max_spacing_m"]


def route_shapes(prepared_lines: DataFrame) -> DataFrame:
    """One row per distinct route shape, keyed by a digest of its geometry, with its planar length.

    ``prepared_lines`` must be in a projected system in metres.
    """
    paths = F.flatten(F.col("geometry")["parts"])
    lengths = F.transform(paths, lambda p: F.aggregate(
        F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
                   lambda a, b: F.sqrt((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2)),
        F.lit(0.0), lambda acc, d: acc + d))
    return (prepared_lines.filter(F.col("geometry").isNotNull())
            .select("route_id", "service_type", "route_name", "geometry")
            .dropDuplicates()
            .withColumn("shape_id", F.sha2(F.to_json(F.col("geometry")), 256))
            .withColumn("shape_length_m", F.aggregate(lengths, F.lit(0.0), lambda acc, d: acc + d)))


def stop_positions(shapes: DataFrame, stop_points: DataFrame, radius_m: float = STOP_SNAP_RADIUS_M) -> DataFrame:
    """Position along every shape of its route of each stop within ``radius_m`` of that shape.

    ``stop_points`` carries ``route_id``, ``stop_name``, ``x`` and ``y`` in the
    shapes' plane; repeated rows count once.
    """
    pts = stop_points.filter(F.col("route_id").isNotNull()).select("route_id", "stop_name", "x", "y").distinct()
    return locate_points_on_lines(shapes.select(*SHAPE_KEY, "geometry"), pts, "geometry", SHAPE_KEY, ("x", "y"),
                                  ["stop_name", "x", "y"], ["route_id"], radius_m)


def stop_spacing(shapes: DataFrame, positions: DataFrame) -> DataFrame:
    """Per shape: matched stops and the median, mean and largest gap between consecutive stops.

    Stops are ordered by position, then name and coordinates, so stops at one
    position give gaps of 0.  Shapes with fewer than two matched stops have NULL
    gaps; shapes with none have ``stop_count`` 0.  All steps after the
    positions are keyed by shape, so they share one shuffle; a shape's stops
    are bounded by its length, not by the size of the tables.
    """
    order = Window.partitionBy(*SHAPE_KEY).orderBy("measure", "stop_name", "x", "y")
    gaps = positions.withColumn("gap", F.col("measure") - F.lag("measure").over(order))
    per_shape = gaps.groupBy(*SHAPE_KEY).agg(
        F.count("*").cast("bigint").alias("stop_count"),
        F.median("gap").alias("median_spacing_m"),
        F.avg("gap").alias("mean_spacing_m"),
        F.max("gap").alias("max_spacing_m"))
    out = shapes.select(*SHAPE_KEY, "shape_length_m").join(per_shape, SHAPE_KEY, "left")
    return out.select(*SHAPE_KEY, "shape_length_m",
                      F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"),
                      *[F.col(c).cast("double").alias(c) for c in ("median_spacing_m", "mean_spacing_m",
                                                                    "max_spacing_m")])


# Consecutive stops closer than this along a shape form one stop location (e.g. both sides of a street).
STOP_MERGE_M = 30.0

LOCATION_SPACING_COLUMNS = ["route_id", "service_type", "route_name", "shape_id", "shape_length_m", "stop_count",
                            "location_count", "median_spacing_m", "mean_spacing_m", "max_spacing_m"]


def location_spacing(shapes: DataFrame, positions: DataFrame, merge_m: float = STOP_MERGE_M) -> DataFrame:
    """Per shape: gaps between consecutive stop locations rather than stops.

    Stops are ordered along the shape as in ``stop_spacing``; a stop at most
    ``merge_m`` past the previous one joins its location (so a chain of close
    stops is one location), and a location sits at the mean position of its
    stops.  Shapes with fewer than two locations have NULL gaps.  Every step is
    keyed by shape, so the windows and groupings share one shuffle.
    """
    order = Window.partitionBy(*SHAPE_KEY).orderBy("measure", "stop_name", "x", "y")
    gap = F.col("measure") - F.lag("measure").over(order)
    flagged = positions.withColumn("_new", F.when(gap.isNull() | (gap > merge_m), 1).otherwise(0))
    located = flagged.withColumn("_loc", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    locations = located.groupBy(*SHAPE_KEY, "_loc").agg(F.avg("measure").alias("measure"),
                                                         F.count("*").alias("_stops"))
    by_loc = Window.partitionBy(*SHAPE_KEY).orderBy("_loc")
    gaps = locations.withColumn("gap", F.col("measure") - F.lag("measure").over(by_loc))
    per_shape = gaps.groupBy(*SHAPE_KEY).agg(
        F.sum("_stops").cast("bigint").alias("stop_count"),
        F.count("*").cast("bigint").alias("location_count"),
        F.median("gap").alias("median_spacing_m"),
        F.avg("gap").alias("mean_spacing_m"),
        F.max("gap").alias("max_spacing_m"))
    out = shapes.select(*SHAPE_KEY, "shape_length_m").join(per_shape, SHAPE_KEY, "left")
    return out.select(*SHAPE_KEY, "shape_length_m",
                      F.coalesce("stop_count", F.lit(0)).cast("bigint").alias("stop_count"),
                      F.coalesce("location_count", F.lit(0)).cast("bigint").alias("location_count"),
                      *[F.col(c).cast("double").alias(c) for c in ("median_spacing_m", "mean_spacing_m",
                                                                    "max_spacing_m")])
