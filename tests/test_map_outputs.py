"""Corridors, stop lists and saved layers, on small cases worked out by hand or against the jobs that they save."""

from __future__ import annotations

import json

import numpy as np
import pyarrow.parquet as pq

from commutegrid import jobs
from commutegrid.functions import crs
from commutegrid.plans import corridor, layers, network, routes

STOP_ROUTES = "stop_name string, route_id string, service_type string, lon double, lat double, x double, y double"


def matches(spark):
    stops = [("elm st (far side)", "1", "Local", 1.0, 2.0, 0.0, 700.0), ("OAK", "1", "Local", 1.0, 3.0, 5000.0, 0.0),
             ("elm st (far side)", "2", None, 1.0, 2.0, 0.0, 700.0), ("past", "2", None, 1.0, 3.0, 5000.0, 700.1),
             ("OAK", "3", "Express", 1.0, 3.0, 5000.0, 0.0), ("bay", "3", "Express", 1.0, 4.0, 5000.0, 1.0),
             ("elm st (far side)", None, None, 1.0, 2.0, 0.0, 0.0), ("OAK", None, None, 1.0, 3.0, 5000.0, 0.0)]
    ends = [("a", "Home", 0.0, 0.0), ("b", "Work", 5000.0, 0.0)]
    return corridor.corridor_matches(spark.createDataFrame(stops, STOP_ROUTES),
                                     spark.createDataFrame(ends, "geoid string, name string, cx double, cy double"))


def test_corridor_routes_stop_near_both_tracts(spark):
    assert [r.route_id for r in corridor.corridor_routes(matches(spark)).collect()] == ["1"]


def test_corridor_stops_have_labels(spark):
    found = matches(spark)
    types = spark.createDataFrame([("1", "Local", "1 MAIN")], "route_id string, service_type string, full_route_name_id string")
    rows = corridor.corridor_stops(found, corridor.corridor_routes(found), types).collect()
    assert sorted(map(tuple, rows)) == [("OAK", "1", "Local", "Work", "1 MAIN - Oak", 1.0, 3.0),
                                        ("elm st (far side)", "1", "Local", "Home", "1 MAIN - Elm St (Far Side)", 1.0, 2.0)]


def test_routes_in_columns(spark):
    stops = spark.createDataFrame([("x", "1, 2, 3", 2), ("y", "4", 1), ("z", None, 0)], "stop_name string, routes_served string, routes_cou int")
    found = network.stop_routes_wide(stops)
    assert found.columns == ["stop_name", "routes_cou", "route_1", "route_2"]
    assert sorted(map(tuple, found.collect())) == [("x", 2, "1", "2, 3"), ("y", 1, "4", None), ("z", 0, None, None)]


def test_points_of_a_route_are_distinct_and_sorted(spark):
    rows = [("1", None, 2.0, 1.0), ("1", None, 1.0, 5.0), ("1", None, 2.0, 1.0), ("1", "Local", 3.0, 3.0), ("1", None, 1.0, 4.0)]
    found = routes.route_stop_points(spark.createDataFrame(rows, "route_id string, service_type string, lon double, lat double"))
    assert {r.service_type: [tuple(p) for p in r.points] for r in found.collect()} == {
        None: [(1.0, 4.0), (1.0, 5.0), (2.0, 1.0)], "Local": [(3.0, 3.0)]}


def test_saved_tables_hold_what_the_jobs_return(spark, data_root):
    folder = str(data_root / "sf0.001")
    saved = {r.layer: spark.read.parquet(r.path) for r in jobs.write_feature_layers(spark, folder).collect()}
    for name, job in {"tract_summary": jobs.tract_profile, "route_stats": jobs.route_stats}.items():
        expected = job(spark, folder)
        found = saved[name].select(*expected.columns)
        assert expected.count() == found.count() and expected.exceptAll(found).isEmpty(), name
    assert saved["tract_centroids"].count() == saved["tract_summary"].count()
    assert saved["stop_tract_matches"].count() == jobs.stop_tracts_200m(spark, folder).count()
    assert saved["route_stats"].where("geometry.kind <> 'MultiPoint'").isEmpty()


def test_map_layers_are_complete_features(spark, data_root):
    folder = str(data_root / "sf0.001")
    layers: dict[str, list] = {}
    for row in jobs.export_map_layers(spark, folder).collect():
        layers.setdefault(row.layer, []).append(json.loads(row.feature))
    assert len(layers["chosen_tracts"]) == 2 and len(layers["county_outline"]) == 1
    labels = sorted((r.label or "", r.lon, r.lat) for r in jobs.corridor_stops(spark, folder).collect())
    assert sorted((f["properties"].get("label") or "", *f["geometry"]["coordinates"]) for f in layers.get("corridor_stops", [])) == labels
    assert all(f["type"] == "Feature" and f["geometry"]["coordinates"] for found in layers.values() for f in found)


def test_a_map_window_reads_few_files(spark, tmp_path):
    """By the boxes that each file's footer gives, a small window can skip most files."""
    places = np.random.default_rng(2).uniform((-81, 40), (-79, 41), (3000, 2))
    stops = spark.createDataFrame([(at, float(x), float(y)) for at, (x, y) in enumerate(places)] + [(-1, None, None)], "id long, lon double, lat double")
    path, window = tmp_path / "stops", (-80.1, 40.4, -80.0, 40.45)
    layers.write_feature_table(layers.points_layer(stops, "lon", "lat", crs.LONLAT), str(path), files=40)
    found = {r.id for r in layers.read_window(spark, str(path), *window).collect()}
    assert found == {at for at, (x, y) in enumerate(places) if window[0] <= x <= window[2] and window[1] <= y <= window[3]}

    def meets(file):
        footer = pq.read_metadata(file)
        groups = [footer.row_group(at) for at in range(footer.num_row_groups)]
        ranges = [{c.path_in_schema: c.statistics for c in map(group.column, range(group.num_columns))} for group in groups]
        return any(r["bbox.xmin"].min <= window[2] and r["bbox.xmax"].max >= window[0] and r["bbox.ymin"].min <= window[3]
                   and r["bbox.ymax"].max >= window[1] for r in ranges if r["bbox.xmin"].has_min_max)

    files = sorted(path.glob("*.parquet"))
    assert len(files) >= 35 and 1 <= sum(map(meets, files)) <= 6
