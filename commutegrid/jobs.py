"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as Parquet (``lodes_od``, ``block_xwalk``,
``tract_shapes``, ``census_values``, ``route_lines``, ``transit_stops``).  Jobs
compose the DataFrame plans of ``commutegrid.plans`` with the analysis
defaults: 200 m for route statistics (on the ellipsoid), 700 m for commute
coverage and corridors (in the California Albers plane, EPSG:3488), 500 m for
line corridors, and the 100 largest flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import crs as crs_mod
from .functions.geometry import reproject, with_centroid, with_crs
from .plans import access as acc
from .plans import corridor as cor
from .plans import coverage as cov
from .plans import flows as fl
from .plans import layers as lay
from .plans import network as net
from .plans import outline as out_mod
from .plans import ranking as rnk
from .plans import repair as rep
from .plans import upsert as ups
from .session import more_partitions, new_output_dir, shared_dir
from .streaming import work_totals as wt
from .plans import routes as rt
from .plans import service as srv
from .plans import spacing as spc
from .plans import territory as ter
from .plans import transfers as trf
from .sources import shapefile as shp
from .sources.tables import LODES_OD_COLUMNS, Tables, read_published, read_published_counts

DEFAULT_COUNTY = "93001"
DEFAULT_TOP_N = 100
# Default corridor: two tracts of the default county and their display names.
DEFAULT_TRACT_A = "93001000100"
DEFAULT_TRACT_B = "93001000300"
DEFAULT_LABEL_A = "Origin"
DEFAULT_LABEL_B = "Destination"


# ---------------------------------------------------------------- shared building blocks

def _block_flows(t: Tables) -> DataFrame:
    return fl.block_flows(t.lodes_od)


def _flows_by_home(t: Tables) -> DataFrame:
    """Block flows placed by home block, where their home tract is looked up next."""
    return fl.block_flows(t.lodes_od, ("h_geocode",))


def _area_flows(t: Tables) -> DataFrame:
    return fl.area_tract_flows(fl.current_commuters(t.lodes_od), t.block_xwalk, t.tract_shapes)


def _tract_centroids(t: Tables) -> DataFrame:
    return fl.tract_centroids(t.tract_shapes, t.census_values, _area_flows(t))


def _stops_lonlat_albers(t: Tables) -> DataFrame:
    """Prepared stops with lon/lat and their California Albers x/y."""
    stops = net.prepare_stops(t.transit_stops)
    return crs_mod.convert_columns(stops, "lon", "lat", crs_mod.LONLAT, crs_mod.CA_ALBERS.name, "x", "y")


def _stop_routes(t: Tables, stops: DataFrame | None = None) -> DataFrame:
    stops = net.prepare_stops(t.transit_stops) if stops is None else stops
    # Preparing stops removes repeated rows only, so the raw table has the same
    # greatest routes count and is read without the repeat-removal shuffle.
    return net.stop_routes(stops, net.service_types(t.route_lines), net.max_routes_count(t.transit_stops))


def _tract_centroids_albers(t: Tables, only: tuple[str, ...] = ()) -> DataFrame:
    shapes = t.tract_shapes.filter(F.col("geoid").isin(*only)) if only else t.tract_shapes
    shapes = shapes.select(
        "geoid", "name", reproject(F.col("geometry"), crs_mod.LONLAT, crs_mod.CA_ALBERS.name).alias("geometry"))
    return with_centroid(shapes, "geometry", "cx", "cy").drop("geometry")


def _stop_tracts_200m_full(t: Tables) -> DataFrame:
    return rt.stop_tract_matches(_stop_routes(t), _tract_centroids(t), rt.ROUTE_STATS_RADIUS_M)


def _stop_tracts_700m_full(t: Tables, only: tuple[str, ...] = ()) -> DataFrame:
    sr = _stop_routes(t, _stops_lonlat_albers(t))
    return cov.stop_tracts_planar(sr, _tract_centroids_albers(t, only), cov.COVERAGE_RADIUS_M)


def _incidence(t: Tables, only: tuple[str, ...] = ()) -> DataFrame:
    """Routes near each tract; ``only`` names the tracts asked for, all if empty."""
    return cov.route_tract_incidence(_stop_tracts_700m_full(t, only))


def _route_stats(t: Tables) -> DataFrame:
    return rt.route_stats(_stop_tracts_200m_full(t), net.prepare_lines(t.route_lines))


def _stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the shared one and return the table read back."""
    path = new_output_dir(spark, name)
    table.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- commuter flows

def block_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current commuter count per (home block, work block)."""
    return _stored(spark, _block_flows(Tables(spark, data_dir)), "block_flows")


def od_count_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct commuting rows whose total count cannot be read, for repair."""
    return _stored(spark, fl.od_count_quarantine(Tables(spark, data_dir).lodes_od), "od_count_quarantine")


def od_count_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commuting rows with an unreadable or wrong total, and the total that their counts by group agree on.

    Block flows over the repaired totals, and the rows left without a repair, are stored as tables of their own.
    """
    folder = new_output_dir(spark, "od_count_repair")
    checked = rep.checked_counts(Tables(spark, data_dir).lodes_od).checkpoint()
    fl.block_flows(rep.repaired_rows(checked).select(*LODES_OD_COLUMNS)).write.parquet(f"{folder}/block_flows")
    columns = ["h_geocode", "w_geocode", "createdate", "s000", *rep.SPLITS, "repaired"]
    wrong = checked.filter("wrong").select(*columns)
    wrong.filter("repaired IS NULL").drop("repaired").write.parquet(f"{folder}/unrepaired")
    return wrong


def tract_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-tract by work-tract commuter flows (unknown blocks give NULL tracts)."""
    t = Tables(spark, data_dir)
    return fl.tract_flows(fl.current_commuters(t.lodes_od), t.block_xwalk)


def area_tract_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract flows with both ends in the study area."""
    return _area_flows(Tables(spark, data_dir))


def tract_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area commuters by home tract."""
    return fl.tract_residents(_area_flows(Tables(spark, data_dir)))


def tract_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area commuters by work tract."""
    return fl.tract_jobs(_area_flows(Tables(spark, data_dir)))


def census_tracts_wide(spark: SparkSession, data_dir: str, county: str = DEFAULT_COUNTY) -> DataFrame:
    """One county's tracts with census variables as columns."""
    t = Tables(spark, data_dir)
    return fl.census_tracts_wide(t.census_values, t.tract_shapes, county)


def tract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area tract with population, resident commuters and jobs."""
    t = Tables(spark, data_dir)
    return _stored(spark, fl.tract_profile(t.tract_shapes, t.census_values, _area_flows(t)), "tract_profile")


def tract_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract profile with each tract's area-weighted centroid in degrees."""
    return _tract_centroids(Tables(spark, data_dir))


def top_flows(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest flows between different area tracts, ties included."""
    return fl.top_flows(_area_flows(Tables(spark, data_dir)), n)


def block_flows_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """All block flows from largest to smallest, with position and running total; tract flows are stored likewise."""
    t, folder = Tables(spark, data_dir), new_output_dir(spark, "flows_by_size")
    # Home tracts are looked up while the flows lie by home block; the saved flows would have to be shuffled for it.
    flows = fl.with_home_tract(_flows_by_home(t), t.block_xwalk).checkpoint()
    fl.stored_by_size(fl.tract_flows(flows, t.block_xwalk), f"{folder}/tract_flows")
    fl.stored_by_size(flows.drop("h_tract"), f"{folder}/block_flows", more_partitions(flows))
    return spark.read.parquet(f"{folder}/block_flows")


def unmapped_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commuting blocks missing from the crosswalk and the commuters they carry."""
    t = Tables(spark, data_dir)
    return fl.unmapped_blocks(_block_flows(t), t.block_xwalk)


def block_tract_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks that lie outside the tract they are assigned to, with the commuters that this misplaces."""
    t = Tables(spark, data_dir)
    return ter.block_tract_mismatch(t.block_xwalk, t.tract_shapes, _flows_by_home(t))


def flow_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of block-flow sizes per work tract."""
    t = Tables(spark, data_dir)
    return fl.flow_size_quantiles_approx(_block_flows(t), t.block_xwalk)


def home_blocks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct home blocks per work tract."""
    t = Tables(spark, data_dir)
    return fl.home_blocks_approx(t.lodes_od, t.block_xwalk)


# ---------------------------------------------------------------- network

def prepare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route shapes cleaned, labelled and reprojected to longitude/latitude."""
    return _stored(spark, net.prepare_lines(Tables(spark, data_dir).route_lines), "prepared_lines")


def service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route to service type and display label."""
    return net.service_types(Tables(spark, data_dir).route_lines)


def prepare_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops cleaned, reprojected to longitude/latitude and deduplicated."""
    return _stored(spark, net.prepare_stops(Tables(spark, data_dir).transit_stops), "prepared_stops")


def stop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stop and listed route, with the route's service type."""
    return _stop_routes(Tables(spark, data_dir))


def busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops that serve the most routes."""
    return net.busiest_stops(net.prepare_stops(Tables(spark, data_dir).transit_stops))


def stop_routes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop's routes split into columns route_1 .. route_N."""
    return net.stop_routes_wide(net.prepare_stops(Tables(spark, data_dir).transit_stops))


def stop_route_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops whose recorded route count differs from their listed routes."""
    return net.stop_route_count_mismatch(net.prepare_stops(Tables(spark, data_dir).transit_stops))


def routes_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route ids named at stops that have no route shape."""
    t = Tables(spark, data_dir)
    return net.routes_without_lines(net.prepare_stops(t.transit_stops), net.service_types(t.route_lines))


def service_type_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable legend slot per service type."""
    return net.service_type_legend(Tables(spark, data_dir).route_lines)


def route_pattern_lines(spark: SparkSession, data_dir: str, pattern: str = "^6|71") -> DataFrame:
    """Routes whose id matches a pattern."""
    return net.route_pattern_lines(net.prepare_lines(Tables(spark, data_dir).route_lines), pattern)


def route_miles_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles of each route in each tract; a null tract stands for what lies outside all."""
    t = Tables(spark, data_dir)
    return ter.route_miles_by_tract(net.prepare_lines(t.route_lines), t.tract_shapes)


def stop_places(spark: SparkSession, data_dir: str, place_m: float = ter.PLACE_M) -> DataFrame:
    """Stops merged into places; ``stops`` and ``places`` are stored, and ``place`` leads from one to the other."""
    t, folder = Tables(spark, data_dir), new_output_dir(spark, "stop_places")
    stops = _stops_lonlat_albers(t).checkpoint()
    ter.stops_with_place(stops, place_m).drop("x", "y").write.parquet(f"{folder}/stops")
    placed = spark.read.parquet(f"{folder}/stops")
    ter.stop_places(placed, net.max_routes_count(t.transit_stops)).write.parquet(f"{folder}/places")
    return spark.read.parquet(f"{folder}/places").drop("place")


def stops_to_albers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops reprojected from state-plane feet to California Albers metres."""
    stops = net.prepare_stops(Tables(spark, data_dir).transit_stops, target_crs=crs_mod.CA_ALBERS.name,
                              coord_names=("x", "y"))
    return stops.select("stop_name", "routes_served", "routes_cou", "x", "y")


def tract_centroids_albers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract centroids computed in the California Albers plane."""
    out = _tract_centroids_albers(Tables(spark, data_dir)).select(
        "geoid", "name", F.col("cx").alias("x"), F.col("cy").alias("y"))
    return with_crs(with_crs(out, "x", crs_mod.CA_ALBERS.name), "y", crs_mod.CA_ALBERS.name)


# ---------------------------------------------------------------- route efficiency

def stop_tracts_200m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served stop-routes matched to tract centroids within 200 m, unmatched kept."""
    return _stop_tracts_200m_full(Tables(spark, data_dir)).select(*rt.STOP_TRACT_COLUMNS)


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents and jobs reached, stop count, length and stops per mile per route."""
    return _stored(spark, _route_stats(Tables(spark, data_dir)), "route_stats")


def route_coverage_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals counting each tract and stop once per route."""
    return rt.route_coverage_once(_stop_tracts_200m_full(Tables(spark, data_dir)))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route stats in long form (residents and jobs)."""
    return rt.route_efficiency(_route_stats(Tables(spark, data_dir)))


def route_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents plus jobs reached against stops per mile."""
    return rt.route_reach(_route_stats(Tables(spark, data_dir)))


def route_stop_spacing(spark: SparkSession, data_dir: str, radius_m: float = spc.STOP_SNAP_RADIUS_M) -> DataFrame:
    """Median, mean and largest gap between consecutive stops along each route shape (Albers metres)."""
    t = Tables(spark, data_dir)
    shapes = spc.route_shapes(net.prepare_lines(t.route_lines, target_crs=crs_mod.CA_ALBERS.name))
    stops = _stop_routes(t, _stops_lonlat_albers(t))
    return spc.stop_spacing(shapes, spc.stop_positions(shapes, stops, radius_m))


def stop_location_spacing(spark: SparkSession, data_dir: str, radius_m: float = spc.STOP_SNAP_RADIUS_M,
                          merge_m: float = spc.STOP_MERGE_M) -> DataFrame:
    """Gaps between consecutive stop locations along each route shape, stops within ``merge_m`` merged."""
    t = Tables(spark, data_dir)
    shapes = spc.route_shapes(net.prepare_lines(t.route_lines, target_crs=crs_mod.CA_ALBERS.name))
    stops = _stop_routes(t, _stops_lonlat_albers(t))
    return spc.location_spacing(shapes, spc.stop_positions(shapes, stops, radius_m), merge_m)


def route_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's matched stop points as one multipoint."""
    return rt.route_stop_points(_stop_tracts_200m_full(Tables(spark, data_dir)))


def route_log_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of log10 residents and jobs reached across routes.

    The density reads the route table twice (bandwidth, then kernel sums).  The
    table has one row per route but a long lineage (the whole commuting
    roll-up), so it is checkpointed to the shared folder and both passes read
    the saved rows.
    """
    shared_dir(spark)
    stats = _route_stats(Tables(spark, data_dir)).checkpoint()
    return rt.log_density(rt.route_efficiency(stats))


def tract_log_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of log10 residents and jobs across tracts; unreadable counts are left out."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    known = _flows_by_home(t).filter(F.col("commuters").isNotNull())
    totals = fl.tract_totals(fl.area_tract_flows(known, t.block_xwalk, t.tract_shapes))
    # Both passes of the density read the saved totals, one row for each tract.
    values = totals.unpivot("tract", ["residents", "jobs"], "variable", "value").checkpoint()
    density = rt.log_density(values, single_value=False)
    return density.select(F.col("variable").alias("measure"), (F.col("point") + 1).alias("point"), "log10_value", "density")


# ---------------------------------------------------------------- commute coverage

def stop_tracts_700m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-routes matched to all tract centroids within 700 m in the Albers plane."""
    return _stop_tracts_700m_full(Tables(spark, data_dir)).select("stop_name", "route_id", "geoid")


def pair_connection_count(spark: SparkSession, data_dir: str, from_tract: str = DEFAULT_TRACT_A,
                          to_tract: str = DEFAULT_TRACT_B) -> DataFrame:
    """Number of routes stopping near both tracts."""
    pairs = cov.pair_table(spark, from_tract, to_tract)
    out = cov.pair_connections(pairs, _incidence(Tables(spark, data_dir), (from_tract, to_tract)), "from_tract", "to_tract", False)
    return out.select("from_tract", "to_tract", "transit_connections")


def pair_connection_routes(spark: SparkSession, data_dir: str, from_tract: str = DEFAULT_TRACT_A,
                           to_tract: str = DEFAULT_TRACT_B) -> DataFrame:
    """The routes stopping near both tracts, in one string."""
    pairs = cov.pair_table(spark, from_tract, to_tract)
    out = cov.pair_connections(pairs, _incidence(Tables(spark, data_dir), (from_tract, to_tract)), "from_tract", "to_tract", True)
    return out.select("from_tract", "to_tract", "routes_served_by")


def commute_coverage(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The largest flows with their number and list of direct routes."""
    t = Tables(spark, data_dir)
    return cov.flow_coverage(fl.top_flows(_area_flows(t), n), _incidence(t))


def all_flow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area flow between different tracts with its direct routes."""
    t = Tables(spark, data_dir)
    flows = _area_flows(t).filter(F.col("h_tract") != F.col("w_tract"))
    return cov.flow_coverage(flows, _incidence(t))


def coverage_share_by_home_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each home tract's commuters with a direct route to work."""
    t = Tables(spark, data_dir)
    flows = _area_flows(t).filter(F.col("h_tract") != F.col("w_tract"))
    return cov.coverage_share_by_home_tract(cov.flow_coverage(flows, _incidence(t), with_routes=False))


def flow_coverage_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of area commuters with a direct route, by home-to-work distance band (Albers plane)."""
    t = Tables(spark, data_dir)
    flows = _area_flows(t).filter(F.col("h_tract") != F.col("w_tract"))
    coverage = cov.flow_coverage(flows, _incidence(t), with_routes=False)
    return cov.coverage_by_distance(coverage, _tract_centroids_albers(t))


def tract_distance_coverage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commuters without a direct route per home tract and distance band, ranked within each band."""
    t = Tables(spark, data_dir)
    flows = _area_flows(t).filter(F.col("h_tract") != F.col("w_tract"))
    coverage = cov.flow_coverage(flows, _incidence(t), with_routes=False)
    return cov.coverage_gap(coverage, _tract_centroids_albers(t))


def tract_flow_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commuters of each home tract by home-to-work distance band (Albers plane), with their share of the tract."""
    t = Tables(spark, data_dir)
    return cov.distance_profile_by_home_tract(_area_flows(t), _tract_centroids_albers(t))


def flow_coverage_by_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area commuters whose flow has a direct route of each service type, and their share of all."""
    t = Tables(spark, data_dir)
    return cov.coverage_by_service_type(_area_flows(t), _stop_tracts_700m_full(t))


def unserved_top_flows(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The largest flows that no single route serves."""
    t = Tables(spark, data_dir)
    cov_df = cov.flow_coverage(fl.top_flows(_area_flows(t), n), _incidence(t), with_routes=False)
    return cov_df.filter(F.col("transit_connections") == 0).select("h_tract", "w_tract", "commuters")


def tract_transit_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes and stops serving each tract within 700 m."""
    t = Tables(spark, data_dir)
    return cov.tract_transit_service(t.tract_shapes, _stop_tracts_700m_full(t))


def _flows_between_tracts(t: Tables) -> DataFrame:
    return _area_flows(t).filter(F.col("h_tract") != F.col("w_tract"))


def key_network_lines(spark: SparkSession, data_dir: str, service_types: tuple[str, ...] = ("Key Corridor",),
                      modes: tuple[str, ...] = ("Light Rail",)) -> DataFrame:
    """Lines of the main network: chosen service types or modes."""
    return srv.key_network_lines(net.prepare_lines(Tables(spark, data_dir).route_lines), service_types, modes)


def route_cut_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commuters that each route carries directly, and those who would lose their only direct route with it."""
    t = Tables(spark, data_dir)
    return srv.route_cut_impact(_flows_between_tracts(t), _incidence(t), _stop_routes(t))


def core_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes in the order in which each adds the most directly carried commuters to those before it."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    flows = _flows_between_tracts(t).filter(F.col("commuters") > 0)
    return rnk.core_route_ranking(cov.with_shared_routes(flows, srv.named_routes(_incidence(t))))


def tract_job_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracts and jobs within reach of each tract by one route."""
    t = Tables(spark, data_dir)
    known = _flows_by_home(t).filter(F.col("commuters").isNotNull())
    jobs = fl.tract_jobs(fl.area_tract_flows(known, t.block_xwalk, t.tract_shapes))
    return srv.tract_job_access(t.tract_shapes, jobs, _incidence(t))


def coverage_by_worker_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of commuters with a direct route by age, earnings and industry group."""
    t = Tables(spark, data_dir)
    return srv.coverage_by_worker_group(t.lodes_od, t.block_xwalk, t.tract_shapes, _incidence(t))


def top_flow_walks(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Walks to the nearest stop of each direct route at both ends of the largest flows."""
    t = Tables(spark, data_dir)
    centroids = cor.lonlat_centroids(t.tract_shapes)
    return srv.top_flow_walks(fl.top_flows(_area_flows(t), n), _stop_routes(t), centroids)


def _routes_and_meetings(t: Tables, transfer_m: float) -> tuple[DataFrame, DataFrame]:
    """The routes near each tract, and the routes that each route meets."""
    stop_routes = _stop_routes(t, _stops_lonlat_albers(t)).checkpoint()
    incidence = cov.route_tract_incidence(cov.stop_tracts_planar(stop_routes, _tract_centroids_albers(t)))
    return incidence, trf.route_meetings(stop_routes, transfer_m).checkpoint()


def flow_transfers(spark: SparkSession, data_dir: str, transfer_m: float = trf.TRANSFER_M) -> DataFrame:
    """The fewest changes of route that each flow between different tracts needs."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    return trf.flow_transfers(_flows_between_tracts(t), trf.routes_by_changes(*_routes_and_meetings(t, transfer_m)))


def through_route_gains(spark: SparkSession, data_dir: str, transfer_m: float = trf.TRANSFER_M) -> DataFrame:
    """Commuters without a direct route who would get one if two routes that meet ran through as one line."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    incidence, meetings = _routes_and_meetings(t, transfer_m)
    return trf.through_route_gains(_flows_between_tracts(t), trf.route_sets(incidence).checkpoint(), meetings)


def tract_stop_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each tract's residents and jobs from the nearest stop, measured from their blocks."""
    t = Tables(spark, data_dir)
    shared_dir(spark)
    return acc.tract_stop_access(t.tract_shapes, t.block_xwalk, _block_flows(t), net.prepare_stops(t.transit_stops))


# ---------------------------------------------------------------- corridors and map layers

def _named_albers(t: Tables, tract_a: str, tract_b: str, label_a: str, label_b: str) -> DataFrame:
    """The two chosen tracts (filtered first) with names and Albers-plane centroids."""
    named = cor.named_tracts(t.tract_shapes.select("geoid", "geometry"), tract_a, tract_b, label_a, label_b)
    shapes = cor.albers_tracts(named)
    return with_centroid(shapes, "geometry", "cx", "cy").drop("geometry")


def _corridor_matches(t: Tables, tract_a: str, tract_b: str, label_a: str, label_b: str) -> DataFrame:
    sr = _stop_routes(t, _stops_lonlat_albers(t))
    return cor.corridor_matches(sr, _named_albers(t, tract_a, tract_b, label_a, label_b), cor.CORRIDOR_RADIUS_M)


def _corridor_stop_points(t: Tables, tract_a: str, tract_b: str, label_a: str, label_b: str) -> DataFrame:
    """Matched stops of corridor routes with Albers x/y."""
    matches = _corridor_matches(t, tract_a, tract_b, label_a, label_b)
    return matches.join(cor.corridor_routes(matches), "route_id", "left_semi")


def _corridor_box(t: Tables, tract_a: str, tract_b: str, pad: float = cor.CORRIDOR_RADIUS_M) -> DataFrame:
    named = t.tract_shapes.filter(F.col("geoid").isin(tract_a, tract_b)).select("geometry")
    return cor.box_of(cor.albers_tracts(named), "geometry", pad)


def _corridor_lines(t: Tables, tract_a: str, tract_b: str, label_a: str, label_b: str) -> DataFrame:
    lines = net.prepare_lines(t.route_lines, target_crs=crs_mod.CA_ALBERS.name)
    routes = cor.corridor_routes(_corridor_matches(t, tract_a, tract_b, label_a, label_b))
    out = cor.corridor_lines(lines, routes, cor.box_values(_corridor_box(t, tract_a, tract_b)))
    return with_crs(out, "geometry", crs_mod.CA_ALBERS.name)


def corridor_routes(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                    tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                    label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """Routes with stops within 700 m of both chosen tracts."""
    return cor.corridor_routes(_corridor_matches(Tables(spark, data_dir), tract_a, tract_b, label_a, label_b))


def corridor_stops(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                   tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                   label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """Matched stops of the corridor routes with readable labels."""
    t = Tables(spark, data_dir)
    matches = _corridor_matches(t, tract_a, tract_b, label_a, label_b)
    return cor.corridor_stops(matches, cor.corridor_routes(matches), net.service_types(t.route_lines))


def corridor_stops_geodesic(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                            tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                            label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """Stops of the routes that link two chosen tracts, with their distance on the ellipsoid: right in any region."""
    t = Tables(spark, data_dir)
    named = cor.named_tracts(t.tract_shapes.select("geoid", "geometry"), tract_a, tract_b, label_a, label_b)
    return cor.corridor_stops_geodesic(_stop_routes(t), with_centroid(named, "geometry", "centroid_lon", "centroid_lat"))


def corridor_extent(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                    tract_b: str = DEFAULT_TRACT_B) -> DataFrame:
    """Box round the two chosen tracts in the Albers plane, widened by 700 m."""
    return _corridor_box(Tables(spark, data_dir), tract_a, tract_b)


def corridor_lines(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                   tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                   label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """Corridor routes' lines in the Albers plane, cropped to the widened box of the two tracts."""
    return _corridor_lines(Tables(spark, data_dir), tract_a, tract_b, label_a, label_b)


def corridor_by_line(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                     tract_b: str = DEFAULT_TRACT_B) -> DataFrame:
    """Routes whose line passes within 500 m (geodesic) of the chosen tracts' centroids."""
    t = Tables(spark, data_dir)
    named = t.tract_shapes.filter(F.col("geoid").isin(tract_a, tract_b))
    return cor.corridor_by_line(net.prepare_lines(t.route_lines), cor.lonlat_centroids(named),
                                cor.LINE_CORRIDOR_RADIUS_M)


def stop_catchments(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                    tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                    label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """A 700 m disc (Albers plane) round every matched corridor stop."""
    pts = _corridor_stop_points(Tables(spark, data_dir), tract_a, tract_b, label_a, label_b)
    return with_crs(cor.stop_catchments(pts), "geometry", crs_mod.CA_ALBERS.name)


def stop_jitter(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """Matched corridor stops offset by up to 0.002 of the layer's diagonal (Albers plane)."""
    pts = _corridor_stop_points(Tables(spark, data_dir), tract_a, tract_b, label_a, label_b)
    return cor.jitter_points(pts.select("stop_name", "route_id", "name", "x", "y"))


def route_label_anchor(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                       tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                       label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """One label point per cropped corridor line (Albers plane)."""
    lines = _corridor_lines(Tables(spark, data_dir), tract_a, tract_b, label_a, label_b)
    return cor.label_anchor(lines.select("route_id", "route_name", "service_type", "geometry"))


def county_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's tracts dissolved into one outline (degrees)."""
    out = out_mod.county_outline(Tables(spark, data_dir).tract_shapes)
    return with_crs(out, "geometry", crs_mod.LONLAT)


def tract_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of each county's tracts (degrees)."""
    return out_mod.tract_extent(Tables(spark, data_dir).tract_shapes)


# ---------------------------------------------------------------- deliveries and streams

def od_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current block-pair table after merging the commuting file delivery by delivery.

    Each file date is one delivery, merged in date order; the first delivery
    is then merged a second time, which leaves the table unchanged.  Every
    merge writes the buckets that it changes below the shared folder, so the
    plan stays short.  A large file gets more buckets, so that a task sorts one
    in memory.
    """
    od = Tables(spark, data_dir).lodes_od
    dates = [r[0] for r in od.select("createdate").distinct().orderBy("createdate").collect()]
    run_dir = new_output_dir(spark, "od_current_upsert")
    state, buckets = None, more_partitions(od) or int(spark.conf.get("spark.sql.shuffle.partitions"))
    for i, date in enumerate(dates + dates[:1]):
        state = ups.merge_delivery(spark, state, od.filter(F.col("createdate") == date), f"{run_dir}/state_{i}", buckets)
    if state is None:
        return ups.current_table(spark.createDataFrame([], od.schema))
    ups.stored_table(spark, state).write.parquet(f"{run_dir}/current")
    return spark.read.parquet(f"{run_dir}/current")


def od_stream_work_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per work block from the commuting table read as a stream, run, stopped and restarted."""
    out_dir = new_output_dir(spark, "od_stream_work_totals")
    # A stream takes no path of a single file, but a pattern that matches a file or a folder alike.
    source = f"{data_dir.rstrip('/')}/lodes_od.parque[t]"
    wt.run_work_totals_stream(spark, source, out_dir)
    return wt.run_work_totals_stream(spark, source, out_dir)


def load_published_files(spark: SparkSession, od_files: str, crosswalk_files: str) -> DataFrame:
    """Load published commuting and crosswalk files into tables and return the commuting table.

    Both paths name comma-separated files, gzipped or not.  Codes and counts stay text; the crosswalk's coordinates
    become numbers.
    """
    crosswalk = read_published(spark, crosswalk_files)
    places = {name: F.col(name).cast("double") for name in ("blklatdd", "blklondd")}
    _stored(spark, crosswalk.withColumns(places), "block_xwalk")
    return _stored(spark, read_published(spark, od_files), "lodes_od")


def load_typed_commuting(spark: SparkSession, od_files: str) -> DataFrame:
    """Load the published commuting files with whole-number counts; lines that don't fit are stored apart for repair.

    Both kinds of lines are written in one pass.  The lines for repair keep their text and file name.
    """
    folder = new_output_dir(spark, "typed_commuting")
    rows = read_published_counts(spark, od_files, ("h_geocode", "w_geocode", "createdate"))
    good = [name for name in rows.columns if not name.startswith("_")]
    lines = {name: F.when(F.col("_bad"), F.col(f"_{name}")).alias(name) for name in ("record", "file")}
    rows = rows.select(*good, *lines.values(), F.when(F.col("_bad"), "for_repair").otherwise("loaded").alias("lines"))
    # With a file open for each kind, a task needn't hold and sort its lines by kind.
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4")
    try:
        rows.write.partitionBy("lines").parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(folder).filter(F.col("lines") == "loaded").select(*LODES_OD_COLUMNS)


# ---------------------------------------------------------------- layer export

def export_map_layers(spark: SparkSession, data_dir: str, tract_a: str = DEFAULT_TRACT_A,
                      tract_b: str = DEFAULT_TRACT_B, label_a: str = DEFAULT_LABEL_A,
                      label_b: str = DEFAULT_LABEL_B) -> DataFrame:
    """County outline, chosen tracts, corridor lines and matched stops as GeoJSON layers.

    All layers are in longitude/latitude and labelled.  Lines are exported
    whole (a web map crops them itself).  The layers are written below the
    shared folder, one folder per layer, and read back as (layer, feature).
    """
    t = Tables(spark, data_dir)
    counties = [tract_a[:5], tract_b[:5]]
    county_tracts = t.tract_shapes.filter(F.substring("geoid", 1, 5).isin(*counties))
    outline = out_mod.county_outline(county_tracts)
    named = cor.named_tracts(t.tract_shapes.select("geoid", "geometry"), tract_a, tract_b, label_a, label_b)
    matches = _corridor_matches(t, tract_a, tract_b, label_a, label_b)
    routes = cor.corridor_routes(matches)
    lines = (net.prepare_lines(t.route_lines).join(routes, "route_id", "left_semi")
             .select("route_id", "service_type", F.col("full_route_name_id").alias("label"), "geometry"))
    stops = cor.corridor_stops(matches, routes, net.service_types(t.route_lines))
    stop_points = lay.points_layer(stops.select("route_id", "service_type", "name", "label", "lon", "lat"),
                                   "lon", "lat", crs_mod.LONLAT)
    features = (lay.geojson_features(outline, "county_outline")
                .unionByName(lay.geojson_features(named.select(F.col("name").alias("label"), "geoid", "geometry"),
                                                  "chosen_tracts"))
                .unionByName(lay.geojson_features(lines, "corridor_lines"))
                .unionByName(lay.geojson_features(stop_points, "corridor_stops")))
    path = new_output_dir(spark, "map_layers")
    lay.write_geojson_layers(features, path)
    return lay.read_geojson_layers(spark, path)


def write_feature_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save tract summary, centroids, stop-tract matches and route statistics as feature tables.

    Each table keeps its geometry (tract polygons, centroid points, stop points,
    each route's matched stops as a multipoint) with the coordinate system in
    the column metadata.  Returns (layer, path, rows) read back from the files.
    """
    t, base = Tables(spark, data_dir), new_output_dir(spark, "feature_layers")
    profile = fl.tract_profile(t.tract_shapes, t.census_values, _area_flows(t), keep_geometry=True)
    # The other layers start from the saved summary, so the commuting file is read once.
    paths = lay.write_feature_tables({"tract_summary": with_crs(profile, "geometry", crs_mod.LONLAT)}, base)
    located = fl.profile_centroids(spark.read.parquet(paths["tract_summary"]))
    centroids = lay.points_layer(located, "centroid_lon", "centroid_lat", crs_mod.LONLAT)
    matches_full = rt.stop_tract_matches(_stop_routes(t), located)
    matches = lay.points_layer(matches_full.select(*rt.STOP_TRACT_COLUMNS, "lon", "lat"), "lon", "lat",
                               crs_mod.LONLAT)
    stats = rt.route_stats(matches_full, net.prepare_lines(t.route_lines))
    stop_points = rt.route_stop_points(matches_full).select(
        "route_id", "service_type", F.struct(F.lit("MultiPoint").alias("kind"),
                                             F.transform("points", lambda p: F.array(F.array(p))).alias("parts"))
        .alias("geometry"))
    stats_layer = with_crs(stats.join(stop_points, ["route_id", "service_type"], "left"), "geometry",
                           crs_mod.LONLAT)
    paths |= lay.write_feature_tables({"tract_centroids": centroids, "stop_tract_matches": matches,
                                       "route_stats": stats_layer}, base)
    counts = [spark.read.parquet(p).groupBy().count().select(F.lit(name).alias("layer"), F.lit(p).alias("path"),
                                                               F.col("count").alias("rows"))
              for name, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- shapefile ingest

SHAPEFILE_LAYERS = ("transit_stops", "route_lines", "tract_shapes")


def ingest_shapefile_layers(spark: SparkSession, shapefile_dir: str) -> DataFrame:
    """Load the stop, route line and tract boundary shapefile layers into one feature table.

    ``shapefile_dir`` holds one folder of shapefile parts per layer.  Each row
    is a feature: its layer, the layer's coordinate system (from ``.prj``),
    its attributes as JSON text and its geometry.
    """
    out = None
    for layer in SHAPEFILE_LAYERS:
        table = shp.read_shapefile(spark, f"{shapefile_dir.rstrip('/')}/{layer}")
        crs_name = table.schema["geometry"].metadata.get(crs_mod.CRS_METADATA_KEY)
        attrs = [c for c in table.columns if c != "geometry"]
        rows = table.select(F.lit(layer).alias("layer"), F.lit(crs_name).alias("crs"),
                            F.to_json(F.struct(*attrs)).alias("attributes"), "geometry")
        out = rows if out is None else out.unionByName(rows)
    return out
