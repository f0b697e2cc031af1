"""Small cases worked out by hand for flows, corridors, outlines and published files."""

from __future__ import annotations

import gzip
import itertools
import math

import pandas as pd
import pytest

from commutegrid import jobs
from commutegrid.functions.text import clean_names
from commutegrid.plans import corridor, coverage, flows, outline
from commutegrid.sources.tables import read_published
from commutegrid.streaming.work_totals import run_work_totals_stream

FLOW = "h_tract string, w_tract string, commuters bigint"
XWALK = "tabblk2010 string, trct string"


@pytest.mark.parametrize("n, kept", [(1, {9}), (2, {9, 7}), (3, {9, 7}), (5000, {9, 7, 1}), (0, set())])
def test_top_flows_keep_ties(spark, n, kept):
    rows = [("a", "b", 9), ("b", "a", 7), ("a", "c", 7), ("c", "a", 7), ("b", "c", 1), ("a", "a", 50), ("c", "b", None)]
    found = flows.top_flows(spark.createDataFrame(rows, FLOW), n).collect()
    assert {r.commuters for r in found} == kept
    assert len(found) == sum(r[2] in kept for r in rows)


def test_quartiles_and_home_blocks_of_one_hot_block(spark):
    """One work block has most rows; its tract also has a second block."""
    sizes = [1] * 50 + [2] * 25 + [5] * 24 + [100]
    rows = [(f"h{i}", "w1" if i % 10 else "w2", size) for i, size in enumerate(sizes)] + [("h1", "lost", 3), ("h9", "w1", None)]
    pairs = spark.createDataFrame(rows, "h_geocode string, w_geocode string, commuters bigint")
    xwalk = spark.createDataFrame([("w1", "t"), ("w2", "t")], XWALK)
    assert [tuple(r) for r in flows.flow_size_quantiles_approx(pairs, xwalk).collect()] == [("t", 100, 1, 1, 2)]
    for homes in (1, 99, 300):
        od = spark.createDataFrame([(f"h{i % homes}", f"w{1 + i % 2}") for i in range(900)], "h_geocode string, w_geocode string")
        assert flows.home_blocks_approx(od, xwalk).collect()[0].home_blocks == homes


def test_prepared_lines_that_differ_in_mode_both_count(spark):
    path = {"kind": "LineString", "parts": [[[{"x": -80.0, "y": 40.0}, {"x": -80.0, "y": 40.01}]]]}
    far = {"kind": "LineString", "parts": [[[{"x": -80.2, "y": 40.0}, {"x": -80.2, "y": 40.01}]]]}
    rows = [("1", "Local", "A", "Bus", path), ("1", "Local", "A", "Rail", path), ("2", "Local", "B", "Bus", path), ("3", "Local", "C", "Bus", far)]
    shape = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
    lines = spark.createDataFrame(rows, f"route_id string, service_type string, route_name string, mode string, geometry {shape}")
    # 0.004 degrees of longitude are about 341 m here, 0.006 about 512 m.
    near, beyond = (spark.createDataFrame([("t", -80.0 + x, 40.005)], "geoid string, centroid_lon double, centroid_lat double") for x in (0.004, 0.006))
    assert [(r.route_id, r.geoid) for r in corridor.corridor_by_line(lines, near).collect()] == [("1", "t")] * 2
    assert corridor.corridor_by_line(lines, beyond).collect() == []


def test_jittered_points_are_apart_and_near(spark):
    rows = [("s", "1", "a", 0.0, 0.0)] * 5 + [("s", "1", "b", 0.0, 0.0), ("t", "2", "a", 300.0, 400.0)]
    found = corridor.jitter_points(spark.createDataFrame(rows, "stop_name string, route_id string, name string, x double, y double")).collect()
    assert len({(r.jx, r.jy) for r in found}) == len(rows)
    assert all(math.hypot(r.jx - r.x, r.jy - r.y) <= 0.002 * 500 for r in found)


def test_squares_that_touch_at_a_corner_are_two_polygons():
    def edges(x, y):
        ring = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
        return [(*a, *b) for a, b in zip(ring, ring[1:])]

    for order in itertools.islice(itertools.permutations(edges(0, 0) + edges(1, 1)), 0, 40320, 331):
        frame = pd.DataFrame(order, columns=["ax", "ay", "bx", "by"]).astype(float).assign(county="c")
        geometry = outline.chain_rings(frame).geometry[0]
        assert geometry["kind"] == "MultiPolygon" and [len(part[0]) for part in geometry["parts"]] == [5, 5]


def test_coverage_gap(spark):
    covered = spark.createDataFrame([("a", "b", 10, 0), ("a", "b", 5, 2), ("b", "a", 10, 0), ("c", "a", 3, 1), ("c", "b", None, 0)],
                                    FLOW + ", transit_connections bigint")
    centres = spark.createDataFrame([("a", 0.0, 0.0), ("b", 2000.0, 0.0), ("c", 0.0, 25000.0)], "geoid string, cx double, cy double")
    found = sorted(map(tuple, coverage.coverage_gap(covered, centres).collect()))
    assert found == [("a", "2-5", 15, 10, 1), ("b", "2-5", 10, 10, 1), ("c", "20+", 3, 0, 1)]


def test_shared_routes_of_pairs(spark):
    near = spark.createDataFrame([("2", "a"), ("10", "a"), ("1", "a"), ("10", "b"), ("2", "b"), ("2", "b")], "route_id string, geoid string")
    pairs = spark.createDataFrame([("a", "b", 1), ("a", "a", 2), ("a", "x", 3)], FLOW)
    found = {r.commuters: (r.transit_connections, r.routes_served_by) for r in coverage.flow_coverage(pairs, near).collect()}
    assert found == {1: (2, "10, 2"), 2: (0, ""), 3: (0, "")}


def test_column_names():
    assert clean_names(["S000", "Route Name", "route-name", "a  (b)", "route_name_2"]) == ["s000", "route_name", "route_name_2", "a_b_", "route_name_2_2"]


def test_published_files_keep_their_text(spark, tmp_path):
    """Made-up rows with every kind of quoting, in two files."""
    for name, body in (("a", '0012, 3,"x, ""y""\nz"\n'), ("b", '0012,NA,\n"",na,NA\n')):
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt", newline="") as file:
            file.write("W Code,S000,s000\n" + body)
    rows = read_published(spark, str(tmp_path))
    assert rows.columns == ["w_code", "s000", "s000_2"]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([("0012", " 3", 'x, "y"\nz'), ("0012", None, None), (None, "na", None)], key=str)


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, data_root, tmp_path):
    table = spark.read.parquet(str(data_root / "sf0.001" / "lodes_od.parquet"))
    table.repartition(5).write.parquet(str(tmp_path / "lodes_od.parquet"))
    found = jobs.od_stream_work_totals(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, jobs.od_stream_work_totals(spark, str(data_root / "sf0.001")).collect()))
    assert found.count() > 0
    (tmp_path / "empty").mkdir()
    assert run_work_totals_stream(spark, str(tmp_path / "empty"), str(tmp_path / "out")).collect() == []
