"""The transit network: route shapes, stops and the stop-to-route table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import crs as crs_mod
from ..functions.geometry import point_x, point_y, reproject, with_crs
from ..functions.parsing import parse_decimal, strip_space
from ..functions.text import concat_strict

# Coordinate system of the raw stop and route layers.
NETWORK_CRS = crs_mod.STATE_PLANE_FT.name


def prepare_lines(lines: DataFrame, source_crs: str = NETWORK_CRS, target_crs: str = crs_mod.LONLAT) -> DataFrame:
    """Clean, rename, deduplicate, label and reproject route shapes.

    Rows equal in every output column appear once; different shapes of one
    route stay separate.  Deduplication runs on the raw geometry, before the
    (one-to-one) reprojection, so repeats are not projected twice.
    """
    cleaned = lines.select(
        F.col("route").alias("route_id"),
        "route_name",
        F.col("type_serv").alias("service_type"),
        "mode",
        parse_decimal(F.col("rt_len_mil")).alias("route_length_miles"),
        concat_strict(F.col("route"), " ", F.col("route_name")).alias("full_route_name_id"),
        "geometry",
    ).dropDuplicates()
    out = cleaned.withColumn("geometry", reproject(F.col("geometry"), source_crs, target_crs))
    return with_crs(out, "geometry", target_crs)


def service_types(lines: DataFrame) -> DataFrame:
    """Lookup of (route_id, service_type, full_route_name_id), one row per distinct triple."""
    return lines.select(
        F.col("route").alias("route_id"),
        F.col("type_serv").alias("service_type"),
        concat_strict(F.col("route"), " ", F.col("route_name")).alias("full_route_name_id"),
    ).distinct()


def prepare_stops(stops: DataFrame, source_crs: str = NETWORK_CRS, target_crs: str = crs_mod.LONLAT,
                  coord_names: tuple[str, str] = ("lon", "lat")) -> DataFrame:
    """Clean, reproject and deduplicate stops: one row per distinct (name, routes, count, point)."""
    raw = stops.select(
        "stop_name",
        F.col("routes_ser").alias("routes_served"),
        "routes_cou",
        point_x(F.col("geometry")).alias("_x"),
        point_y(F.col("geometry")).alias("_y"),
    ).dropDuplicates()
    out = crs_mod.convert_columns(raw, "_x", "_y", source_crs, target_crs, *coord_names).select(
        "stop_name", "routes_served", "routes_cou", *coord_names)
    out = with_crs(out, coord_names[0], target_crs)
    return with_crs(out, coord_names[1], target_crs)


def max_routes_count(stops: DataFrame) -> int:
    """The greatest recorded routes count of the stop table (one scalar aggregate)."""
    value = stops.agg(F.max("routes_cou")).first()[0]
    return int(value) if value is not None else 0


def split_routes(stops: DataFrame, max_routes: int) -> DataFrame:
    """One row per stop and listed route piece.

    ``routes_served`` is split on the exact separator ``", "`` into at most
    ``max_routes`` pieces (the last keeps any remainder); ``route_number`` is
    ``route_<position from 1>``.  Stops without a route list give no rows.
    """
    limit = max(int(max_routes), 1)
    pieces = F.split(F.col("routes_served"), ", ", limit)
    kept = [c for c in stops.columns if c != "routes_served"]
    return (stops.filter(F.col("routes_served").isNotNull())
            .select(*kept, F.posexplode(pieces).alias("_pos", "route_id"))
            .withColumn("route_number", F.concat(F.lit("route_"), (F.col("_pos") + 1).cast("string")))
            .drop("_pos"))


def stop_routes(stops: DataFrame, types: DataFrame, max_routes: int | None = None) -> DataFrame:
    """Stop-route rows left-joined to the service-type lookup on the exact route id.

    ``stops`` is a prepared stop table; every extra coordinate column is carried.
    """
    n = max_routes_count(stops) if max_routes is None else max_routes
    pieces = split_routes(stops, n)
    joined = pieces.join(types, "route_id", "left")
    coords = [c for c in stops.columns if c not in ("stop_name", "routes_served", "routes_cou")]
    return joined.select("stop_name", "routes_cou", "route_number", "route_id", "service_type",
                         "full_route_name_id", *coords)


def busiest_stops(stops: DataFrame) -> DataFrame:
    """Every stop whose routes count equals the table's greatest (ties kept)."""
    top = stops.agg(F.max("routes_cou").alias("_max"))
    return stops.join(F.broadcast(top), stops["routes_cou"] == top["_max"], "inner").drop("_max")


def stop_routes_wide(stops: DataFrame, max_routes: int | None = None) -> DataFrame:
    """Each stop's route list split into columns ``route_1 .. route_N`` (N = greatest count).

    The N-th column keeps any remainder; short lists are padded with NULL.
    """
    n = max(max_routes_count(stops) if max_routes is None else max_routes, 1)
    arr = F.split(F.col("routes_served"), ", ", n)
    kept = [c for c in stops.columns if c != "routes_served"]
    return stops.select(*kept, *[F.get(arr, i).alias(f"route_{i + 1}") for i in range(n)])


def stop_route_count_mismatch(stops: DataFrame) -> DataFrame:
    """Stops whose recorded routes count differs from the number of routes they list.

    ``listed`` counts the pieces of a ``,`` split after trimming white space,
    ignoring empty pieces.
    """
    pieces = F.transform(F.split(F.col("routes_served"), ","), lambda p: strip_space(p))
    listed = F.size(F.filter(pieces, lambda p: p != F.lit("")))
    return (stops.filter(F.col("routes_served").isNotNull())
            .select("stop_name", "routes_served", "routes_cou", listed.cast("int").alias("listed"))
            .filter(F.col("listed") != F.col("routes_cou")))


def routes_without_lines(stops: DataFrame, types: DataFrame, max_routes: int | None = None) -> DataFrame:
    """Route ids named at stops that have no route shape, with how many stop-route rows name them."""
    n = max_routes_count(stops) if max_routes is None else max_routes
    pieces = split_routes(stops, n).filter(F.col("route_id") != "")
    counted = pieces.groupBy("route_id").agg(F.count("*").cast("bigint").alias("stop_rows"))
    return counted.join(types.select("route_id").distinct(), "route_id", "left_anti")


def service_type_legend(lines: DataFrame) -> DataFrame:
    """A stable legend slot per service type: its position in binary text order.

    The distinct set is computed first (partial aggregation), so the global
    ranking sees one row per service type.
    """
    kinds = lines.select(F.col("type_serv").alias("service_type")).distinct()
    return kinds.withColumn("slot", F.row_number().over(Window.orderBy("service_type")).cast("int"))


def route_pattern_lines(prepared_lines: DataFrame, pattern: str = "^6|71") -> DataFrame:
    """Distinct (route_id, route_name, service_type) whose route id matches an unanchored regex."""
    return (prepared_lines.filter(F.col("route_id").rlike(pattern))
            .select("route_id", "route_name", "service_type").distinct())
