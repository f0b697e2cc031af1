"""How far residents and jobs are from the nearest stop, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.crs import WGS84
from ..operators.nearest import nearest_join
from ..operators.spatial_join import with_earth_xyz

NEAR_M = 700.0
# Blocks in one cell of this width share the search for their nearest stops.
CELL_M = 200.0


def surface_distance(chord: Column, lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """The distance along the ellipsoid for a straight-line distance between two points.

    The arc has the ellipsoid's radius of curvature at the middle latitude in the direction of the other point.
    """
    middle = F.radians((F.col(lat) + F.col(other_lat)) / 2)
    flat = 1 - WGS84.e2 * F.sin(middle) ** 2
    across = WGS84.a / F.sqrt(flat)
    along = across * (1 - WGS84.e2) / flat
    turn = F.radians(F.pmod(F.col(lon) - F.col(other_lon) + 180, F.lit(360.0)) - 180)
    north, east = (along * F.radians(F.col(lat) - F.col(other_lat))) ** 2, (across * F.cos(middle) * turn) ** 2
    radius = F.when(north + east > 0, (north + east) / (north / along + east / across)).otherwise(across)
    return 2 * radius * F.asin(F.least(F.lit(1.0), chord / (2 * radius)))


def nearest_stops(points: DataFrame, stops: DataFrame, key: str) -> DataFrame:
    """Per point: ``distance`` in metres to the nearest stop, however far; no rows without stops.

    Points and stops have ``lon`` and ``lat``.  The straight line through the Earth finds the nearest stop.
    """
    stops = stops.select(F.col("lon").alias("stop_lon"), F.col("lat").alias("stop_lat")).distinct()
    # The search reads the stops several times, once for each size of cell.
    placed = with_earth_xyz(stops, "stop_lon", "stop_lat", "stop_").checkpoint()
    found = nearest_join(with_earth_xyz(points.select(key, "lon", "lat"), "lon", "lat", "point_"), placed,
                         ["point_x", "point_y", "point_z"], ["stop_x", "stop_y", "stop_z"], key, CELL_M)
    return found.select(key, surface_distance(F.col("distance"), "lon", "lat", "stop_lon", "stop_lat").alias("distance"))


def block_totals(block_flows: DataFrame) -> DataFrame:
    """Per block: the readable commuters who live there (``residents``) and who work there (``jobs``).

    Both ends of a flow are summed before they are shuffled, so a busy work block is as cheap as any other.
    """
    none = F.lit(0).cast("bigint")
    ends = F.array(F.struct(F.col("h_geocode").alias("block"), F.col("commuters").alias("residents"), none.alias("jobs")),
                   F.struct(F.col("w_geocode").alias("block"), none.alias("residents"), F.col("commuters").alias("jobs")))
    return (block_flows.filter(F.col("commuters").isNotNull()).select(F.inline(ends))
            .groupBy("block").agg(F.sum("residents").alias("residents"), F.sum("jobs").alias("jobs")))


def tract_stop_access(tracts: DataFrame, xwalk: DataFrame, block_flows: DataFrame, stops: DataFrame) -> DataFrame:
    """Per tract: residents and jobs, those at most 700 m from a stop, and their mean distance to the nearest stop.

    Stops that name no route don't count.
    """
    places = xwalk.select(F.col("tabblk2010").alias("block"), F.col("trct").alias("geoid"),
                          F.col("blklondd").alias("lon"), F.col("blklatdd").alias("lat"))
    blocks = (places.join(tracts.select("geoid").distinct(), "geoid", "left_semi")
              .join(block_totals(block_flows), "block").checkpoint())
    blocks = blocks.join(nearest_stops(blocks, stops.filter(F.trim("routes_served") != ""), "block"), "block", "left")
    sums = []
    for name in ("residents", "jobs"):
        weight = F.col(name)
        mean = F.sum(weight * F.col("distance")) / F.nullif(F.sum(weight), F.lit(0))
        sums += [F.sum(name).alias(name), F.sum(F.when(F.col("distance") <= NEAR_M, weight)).alias(f"{name}_near"),
                 mean.alias(f"{name}_mean_m")]
    totals = blocks.groupBy("geoid").agg(*sums)
    return tracts.select("geoid").join(totals, "geoid", "left").select("geoid", *(
        F.col(name) if name.endswith("_m") else F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        for name in ("residents", "residents_near", "residents_mean_m", "jobs", "jobs_near", "jobs_mean_m")))
