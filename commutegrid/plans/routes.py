"""Route efficiency: residents and jobs each route reaches, against its length and stops."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import sum_skip_nulls
from ..operators.spatial_join import geodesic_within_join

ROUTE_STATS_RADIUS_M = 200.0


def stop_tract_matches(stop_routes: DataFrame, centroids: DataFrame, distance_m: float = ROUTE_STATS_RADIUS_M,
                       require_service_type: bool = True) -> DataFrame:
    """Stop-routes paired with every tract centroid within ``distance_m`` on the ellipsoid.

    ``stop_routes`` carries ``lon``/``lat``; ``centroids`` carries ``geoid``,
    ``residents``, ``jobs``, ``centroid_lon``, ``centroid_lat``.  Rows whose
    route or service type is unknown are left out; a stop-route with no tract
    nearby keeps one row with NULL tract columns.  Lon/lat of the stop are kept.
    """
    sr = stop_routes.filter(F.col("route_id").isNotNull())
    if require_service_type:
        sr = sr.filter(F.col("service_type").isNotNull())
    cents = centroids.select("geoid", "residents", "jobs", "centroid_lon", "centroid_lat")
    joined = geodesic_within_join(sr, cents, ("lon", "lat"), ("centroid_lon", "centroid_lat"), distance_m, how="left")
    return joined.drop("centroid_lon", "centroid_lat")


STOP_TRACT_COLUMNS = ["stop_name", "route_number", "route_id", "service_type", "geoid", "residents", "jobs"]


def route_totals(matches: DataFrame) -> DataFrame:
    """Per (route, service type): jobs and residents over all match rows (NULLs skipped, 0 if none)
    and the number of match rows, so a tract counts once per nearby stop."""
    return matches.groupBy("route_id", "service_type").agg(
        sum_skip_nulls("jobs").cast("bigint").alias("jobs"),
        sum_skip_nulls("residents").cast("bigint").alias("residents"),
        F.count("*").cast("bigint").alias("stop_count"))


def stops_per_mile(stop_count: F.Column, miles: F.Column) -> F.Column:
    """Stops divided by miles: +Infinity for a zero length, NULL for an unknown one."""
    return (F.when(miles.isNull(), F.lit(None).cast("double"))
            .when(miles == 0, F.lit(float("inf")))
            .otherwise(stop_count / miles))


def route_stats(matches: DataFrame, prepared_lines: DataFrame) -> DataFrame:
    """Route totals left-joined to every line row of the route and service type."""
    totals = route_totals(matches)
    lines = prepared_lines.select("route_id", "service_type", "route_name", "route_length_miles")
    joined = totals.join(lines, ["route_id", "service_type"], "left")
    return joined.select("route_id", "service_type", "jobs", "residents", "stop_count", "route_name",
                         "route_length_miles",
                         stops_per_mile(F.col("stop_count"), F.col("route_length_miles")).alias("stops_per_mile"))


def route_coverage_once(matches: DataFrame) -> DataFrame:
    """Route totals counting each nearby tract and each stop once per route and service type.

    Both halves aggregate by the same key, so the final join reuses their
    hash partitioning instead of shuffling again.
    """
    key = ["route_id", "service_type"]
    tracts = (matches.filter(F.col("geoid").isNotNull())
              .groupBy(*key, "geoid").agg(F.max("jobs").alias("jobs"), F.max("residents").alias("residents"))
              .groupBy(*key).agg(F.sum("jobs").alias("jobs"), F.sum("residents").alias("residents")))
    stops = (matches.select(*key, "stop_name", "lon", "lat").distinct()
             .groupBy(*key).agg(F.count("*").alias("stop_count")))
    out = stops.join(tracts, key, "left")
    return out.select(*key,
                      F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
                      F.coalesce("residents", F.lit(0)).cast("bigint").alias("residents"),
                      F.col("stop_count").cast("bigint"))


def route_efficiency(stats: DataFrame) -> DataFrame:
    """Route stats in long form: one row for residents and one for jobs per route row."""
    ids = ["route_id", "service_type", "route_length_miles", "stop_count", "stops_per_mile"]
    return stats.unpivot(ids, ["residents", "jobs"], "variable", "value").select(
        *ids, "variable", F.col("value").cast("bigint"))


def route_reach(stats: DataFrame) -> DataFrame:
    """Residents plus jobs reached, against stops per mile."""
    return stats.select("route_id", "service_type", "route_name", "stops_per_mile",
                        (F.col("residents") + F.col("jobs")).cast("bigint").alias("residents_plus_jobs"))


def route_stop_points(matches: DataFrame) -> DataFrame:
    """Each route's distinct matched stop points as one multipoint, sorted by lon then lat."""
    pts = F.array_sort(F.collect_set(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"))))
    return matches.groupBy("route_id", "service_type").agg(pts.alias("points"))


def log_density(long_values: DataFrame, points: int = 512, single_value: bool = True) -> DataFrame:
    """Gaussian kernel density of log10 values per variable, on an even grid.

    Non-positive and NULL values are dropped and variables with fewer than two
    values skipped.  Bandwidth is ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` (sd
    when the IQR is 0); the grid runs from ``min - 3 bw`` to ``max + 3 bw``.
    A variable whose values are all equal has a bandwidth from their size, or no rows without ``single_value``.
    Each value contributes to every grid point through a generated row and the
    sums are combined map-side, so the work is spread over the values.
    """
    vals = (long_values.filter(F.col("value").isNotNull() & (F.col("value") > 0))
            .select("variable", F.log10(F.col("value").cast("double")).alias("v")))
    stats = vals.groupBy("variable").agg(
        F.count("*").alias("n"), F.stddev_samp("v").alias("sd"),
        F.percentile("v", F.lit(0.25)).alias("q1"), F.percentile("v", F.lit(0.75)).alias("q3"),
        F.min("v").alias("vmin"), F.max("v").alias("vmax")).filter(F.col("n") >= 2)
    if not single_value:
        stats = stats.filter(F.col("vmin") < F.col("vmax"))
    iqr = F.col("q3") - F.col("q1")
    lo = F.when(iqr > 0, F.least(F.col("sd"), iqr / 1.34)).otherwise(F.col("sd"))
    lo = F.when(lo > 0, lo).otherwise(F.when(F.abs(F.col("vmin")) > 0, F.abs(F.col("vmin"))).otherwise(F.lit(1.0)))
    bw = 0.9 * lo * F.pow(F.col("n").cast("double"), -0.2)
    stats = stats.select("variable", "n", bw.alias("bw"), "vmin", "vmax")
    stats = stats.select("variable", "n", "bw", (F.col("vmin") - 3 * F.col("bw")).alias("x0"),
                         ((F.col("vmax") - F.col("vmin") + 6 * F.col("bw")) / (points - 1)).alias("step"))
    # One row per measured variable: the per-variable table is bounded by the
    # number of measures, so it is broadcast.
    grid = vals.join(F.broadcast(stats), "variable").withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("x0") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("bw")
    kernel = F.exp(-0.5 * z * z) / (F.col("bw") * math.sqrt(2 * math.pi))
    dens = grid.groupBy("variable", "point").agg(F.avg(kernel).alias("density"),
                                                 F.first(x).alias("log10_value"))
    return dens.select("variable", F.col("point").cast("int"), "log10_value", "density")
