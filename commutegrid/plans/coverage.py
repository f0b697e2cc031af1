"""Commute coverage: which routes stop near both ends of a commuter flow.

A route connects two tracts when it has a stop within the radius of each
tract's centroid.  The per-pair question is answered for a whole table of pairs
at once: each pair looks up the routes of its two tracts and keeps those that
both have.  Work grows with the requested pairs; no table of all tract pairs is
ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.spatial_join import planar_within_join

COVERAGE_RADIUS_M = 700.0


def stop_tracts_planar(stop_routes: DataFrame, centroids: DataFrame, distance: float = COVERAGE_RADIUS_M) -> DataFrame:
    """Stop-routes with a known route id matched to every tract centroid within ``distance``.

    Both sides are in one projected plane: stop-routes carry ``x``/``y`` and
    centroids ``geoid``/``cx``/``cy``.  Unmatched stop-routes keep one row with a
    NULL geoid.
    """
    sr = stop_routes.filter(F.col("route_id").isNotNull())
    cents = centroids.select("geoid", "cx", "cy")
    return planar_within_join(sr, cents, ("x", "y"), ("cx", "cy"), distance, how="left").drop("cx", "cy")


def route_tract_incidence(matches: DataFrame) -> DataFrame:
    """Distinct (route_id, geoid) pairs: the routes that stop near each tract."""
    return matches.filter(F.col("geoid").isNotNull()).select("route_id", "geoid").distinct()


def with_shared_routes(pairs: DataFrame, incidence: DataFrame, from_col: str = "h_tract",
                       to_col: str = "w_tract") -> DataFrame:
    """Add ``routes``, the distinct routes that stop near both tracts, to every row of ``pairs``.

    A tract paired with itself, or an unknown tract, has none.  Each tract has one array of its routes, so a pair stays
    one row: two lookups and the routes that both arrays hold.
    """
    routes = incidence.groupBy("geoid").agg(F.collect_set("route_id").alias("_routes"))
    at_from = routes.select(F.col("geoid").alias("_from"), F.col("_routes").alias("_from_routes"))
    at_to = routes.select(F.col("geoid").alias("_to"), F.col("_routes").alias("_to_routes"))
    apart = pairs[from_col] != pairs[to_col]
    none = F.array().cast(routes.schema["_routes"].dataType)
    shared = F.coalesce(F.array_intersect("_from_routes", "_to_routes"), none)
    return (pairs.join(at_from, (pairs[from_col] == at_from["_from"]) & apart, "left")
            .join(at_to, F.col(to_col) == at_to["_to"], "left").select(*pairs.columns, shared.alias("routes")))


def pair_connections(pairs: DataFrame, incidence: DataFrame, from_col: str, to_col: str,
                     with_routes: bool = True) -> DataFrame:
    """Add ``transit_connections`` (and ``routes_served_by``, in binary text order) to every row of ``pairs``."""
    found = [F.size("routes").cast("bigint").alias("transit_connections")]
    if with_routes:
        found.append(F.array_join(F.array_sort("routes"), ", ").alias("routes_served_by"))
    return with_shared_routes(pairs, incidence, from_col, to_col).select(*pairs.columns, *found)


def pair_table(spark: SparkSession, from_tract: str, to_tract: str) -> DataFrame:
    """A one-row table holding the requested tract pair."""
    return spark.createDataFrame([(from_tract, to_tract)], "from_tract string, to_tract string")


def flow_coverage(flows: DataFrame, incidence: DataFrame, with_routes: bool = True) -> DataFrame:
    """Each flow with its number (and list) of direct routes; unserved flows keep 0 and ''."""
    cols = ["h_tract", "w_tract", "commuters", "transit_connections"] + (["routes_served_by"] if with_routes else [])
    return pair_connections(flows, incidence, "h_tract", "w_tract", with_routes).select(*cols)


def coverage_share_by_home_tract(coverage: DataFrame) -> DataFrame:
    """Share of each home tract's commuters whose work tract has a direct route."""
    known = coverage.filter(F.col("commuters").isNotNull())
    agg = known.groupBy("h_tract").agg(
        F.sum("commuters").cast("bigint").alias("commuters"),
        F.sum(F.when(F.col("transit_connections") > 0, F.col("commuters")).otherwise(F.lit(0)))
        .cast("bigint").alias("covered_commuters"))
    share = F.when(F.col("commuters") != 0, F.col("covered_commuters") / F.col("commuters"))
    return agg.select("h_tract", "commuters", "covered_commuters", share.cast("double").alias("covered_share"))


def tract_transit_service(tracts: DataFrame, matches: DataFrame) -> DataFrame:
    """Routes and stops serving each tract within the radius; 0 for unserved tracts."""
    served = (matches.filter(F.col("geoid").isNotNull()).groupBy("geoid")
              .agg(F.count_distinct("route_id").alias("_routes"), F.count_distinct("stop_name").alias("_stops")))
    return (tracts.select("geoid").join(served, "geoid", "left")
            .select("geoid", F.coalesce("_routes", F.lit(0)).cast("bigint").alias("route_count"),
                    F.coalesce("_stops", F.lit(0)).cast("bigint").alias("stop_count")))


def coverage_gap(coverage: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per home tract and distance band: commuters, those without a direct route, and the tract's rank in the band.

    The rank counts the tracts of the band with more unserved commuters, so ties share it.  Tracts are counted per
    distinct number first; the running counts then cover one row for each number.
    """
    banded = _with_distance_band(coverage.filter(F.col("commuters").isNotNull()), centroids, list(DISTANCE_BANDS_KM))
    gaps = banded.groupBy("h_tract", "_band").agg(
        F.sum("commuters").cast("bigint").alias("commuters"),
        F.sum(F.when(F.col("transit_connections") == 0, F.col("commuters")).otherwise(0)).cast("bigint")
        .alias("unserved_commuters"))
    above = Window.partitionBy("_band").orderBy(F.desc("unserved_commuters")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (gaps.groupBy("_band", "unserved_commuters").agg(F.count("*").alias("_tracts"))
             .withColumn("gap_rank", F.coalesce(F.sum("_tracts").over(above), F.lit(0)) + 1)
             .select(F.col("_band").alias("_of"), F.col("unserved_commuters").alias("_unserved"), "gap_rank"))
    ranked = gaps.join(ranks, F.col("_band").eqNullSafe(F.col("_of")) & (F.col("unserved_commuters") == F.col("_unserved")))
    edges = [f"{edge:g}" for edge in DISTANCE_BANDS_KM]
    names = [f"{low}-{high}" for low, high in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
    band = F.get(F.array(*map(F.lit, names)), F.col("_band")).alias("distance_band")
    return ranked.select("h_tract", band, "commuters", "unserved_commuters",
                         F.col("gap_rank").cast("bigint"))


# Lower edges of the home-to-work distance bands, in kilometres; the last band has no upper edge.
DISTANCE_BANDS_KM = (0.0, 2.0, 5.0, 10.0, 20.0)


def _with_distance_band(flows: DataFrame, centroids: DataFrame, edges: list[float]) -> DataFrame:
    """Add ``_band``, the index of the home-to-work distance band of each flow.

    ``centroids`` holds ``geoid``, ``cx``, ``cy`` in one projected plane in
    metres; the distance is that between the two tracts' centroids.  A flow
    whose tract has no centroid gets a NULL band.  The centroid table has one
    row per tract, so both lookups stay small whatever the number of flows.
    """
    if not edges or edges[0] != 0.0:
        raise ValueError("distance bands must start at 0")
    h = centroids.select(F.col("geoid").alias("h_tract"), F.col("cx").alias("_hx"), F.col("cy").alias("_hy"))
    w = centroids.select(F.col("geoid").alias("w_tract"), F.col("cx").alias("_wx"), F.col("cy").alias("_wy"))
    located = flows.join(h, "h_tract", "left").join(w, "w_tract", "left")
    km = F.sqrt((F.col("_hx") - F.col("_wx")) ** 2 + (F.col("_hy") - F.col("_wy")) ** 2) / 1000.0
    band = sum((km >= e).cast("int") for e in edges[1:]) if len(edges) > 1 else F.when(km.isNotNull(), F.lit(0))
    return located.withColumn("_band", band).drop("_hx", "_hy", "_wx", "_wy")


def _band_bounds(edges: list[float]) -> list:
    """``band_from_km`` and ``band_to_km`` of the band in ``_band`` (NULL upper edge for the last band)."""
    # get() is NULL for a NULL index; element_at() on a literal array is not.
    lower = F.get(F.array(*[F.lit(e) for e in edges]), F.col("_band"))
    upper = F.get(F.array(*[F.lit(e) for e in edges[1:]], F.lit(None).cast("double")), F.col("_band"))
    return [lower.cast("double").alias("band_from_km"), upper.cast("double").alias("band_to_km")]


def coverage_by_distance(coverage: DataFrame, centroids: DataFrame,
                         bands_km: tuple[float, ...] = DISTANCE_BANDS_KM) -> DataFrame:
    """Share of commuters with a direct route, by straight-line home-to-work distance band.

    ``coverage`` holds flows with ``h_tract``, ``w_tract``, ``commuters`` and
    ``transit_connections``; ``centroids`` holds ``geoid``, ``cx``, ``cy`` in
    one projected plane in metres.  A flow whose tract has no centroid falls in
    a band with NULL bounds.  Flows with an unknown count are left out.  Each
    band reports its flows, commuters, the commuters of flows with at least one
    direct route and their share (NULL when the band has no commuters).

    The banded sums are combined map-side, so a band holding most flows is no
    hot spot.
    """
    edges = sorted(float(b) for b in bands_km)
    known = coverage.filter(F.col("commuters").isNotNull())
    covered = F.when(F.col("transit_connections") > 0, F.col("commuters")).otherwise(F.lit(0))
    agg = _with_distance_band(known, centroids, edges).groupBy("_band").agg(
        F.count("*").cast("bigint").alias("flows"),
        F.sum("commuters").cast("bigint").alias("commuters"),
        F.sum(covered).cast("bigint").alias("covered_commuters"))
    share = F.when(F.col("commuters") != 0, F.col("covered_commuters") / F.col("commuters"))
    return agg.select(*_band_bounds(edges), "flows", "commuters", "covered_commuters",
                      share.cast("double").alias("covered_share"))


def distance_profile_by_home_tract(flows: DataFrame, centroids: DataFrame,
                                   bands_km: tuple[float, ...] = DISTANCE_BANDS_KM) -> DataFrame:
    """Commuters of each home tract by straight-line home-to-work distance band.

    ``flows`` holds ``h_tract``, ``w_tract`` and ``commuters``; flows within
    one tract have distance 0.  Flows with an unknown count are left out.  Each
    (home tract, band) row reports its flows, commuters and their share of the
    home tract's commuters (NULL when the tract has none); only bands that hold
    a flow appear.  It shows which neighbourhoods commute far, where a direct
    route is least likely.

    The (tract, band) sums are combined map-side before the shuffle, so a tract
    holding a third of all flows sends one partial row per task; the share is a
    window over the aggregated rows (at most one per band per tract).
    """
    edges = sorted(float(b) for b in bands_km)
    known = flows.filter(F.col("commuters").isNotNull()).select("h_tract", "w_tract", "commuters")
    agg = _with_distance_band(known, centroids, edges).groupBy("h_tract", "_band").agg(
        F.count("*").cast("bigint").alias("flows"),
        F.sum("commuters").cast("bigint").alias("commuters"))
    total = F.sum("commuters").over(Window.partitionBy("h_tract"))
    share = F.when(total != 0, F.col("commuters") / total)
    return agg.select("h_tract", *_band_bounds(edges), "flows", "commuters",
                      share.cast("double").alias("tract_share"))


def coverage_by_service_type(flows: DataFrame, matches: DataFrame) -> DataFrame:
    """Commuters of flows served by a direct route of each service type.

    ``flows`` holds ``h_tract``, ``w_tract`` and ``commuters``; ``matches`` the
    stop-route to tract matches with ``route_id``, ``service_type`` and
    ``geoid``.  Flows within one tract and flows with an unknown count are left
    out.  A flow counts once for every service type among its direct routes
    (so types overlap); ``all_commuters`` is the total over all such flows and
    ``covered_share`` the type's part of it.  A route with no known type
    reports under a NULL service type.

    A flow stays one narrow row: each tract has one array of its routes with their types, and the flow keeps the types
    of those that both arrays hold.  One row per (flow, type) plus one total row per flow feed a map-side combined sum,
    and the total reaches the per-type rows through a window over the few result rows.
    """
    known = matches.filter(F.col("geoid").isNotNull() & F.col("route_id").isNotNull())
    typed = known.select("geoid", F.struct("route_id", "service_type").alias("route_id"))
    served = with_shared_routes(flows.filter((F.col("h_tract") != F.col("w_tract")) & F.col("commuters").isNotNull()), typed)

    def row(everything: bool, service_type: Column) -> Column:
        return F.struct(F.lit(everything).alias("all"), service_type.alias("t"))

    types = F.array_distinct(F.transform("routes", lambda route: row(False, route["service_type"])))
    total_row = F.array(row(True, F.lit(None).cast("string")))
    rows = served.select("commuters", F.explode(F.concat(total_row, types)).alias("_r"))
    sums = rows.groupBy(F.col("_r.all").alias("_all"), F.col("_r.t").alias("service_type")).agg(
        F.count("*").cast("bigint").alias("flows"), F.sum("commuters").cast("bigint").alias("covered_commuters"))
    # The grouped table has one row per service type plus the total row.
    everything = Window.partitionBy()
    total = F.max(F.when(F.col("_all"), F.col("covered_commuters"))).over(everything)
    out = sums.withColumn("all_commuters", total).filter(~F.col("_all"))
    share = F.when(F.col("all_commuters") != 0, F.col("covered_commuters") / F.col("all_commuters"))
    return out.select("service_type", "flows", "covered_commuters", F.col("all_commuters").cast("bigint"),
                      share.cast("double").alias("covered_share"))
