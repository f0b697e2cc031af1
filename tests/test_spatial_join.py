"""Grid distance joins equal brute force, keep unmatched rows, and plan without pair comparisons."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from commutegrid.functions import crs
from commutegrid.operators.spatial_join import (geodesic_within_join, line_point_within_join,
                                                planar_within_join)

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def _points(n, seed, span=3000.0):
    rnd = random.Random(seed)
    pts = [(f"p{i}", rnd.uniform(0, span), rnd.uniform(0, span)) for i in range(n)]
    # Exact boundary cases: a point at exactly 700 from the first centroid, and a repeated point.
    pts.append(("edge", 1000.0 + 700.0, 1000.0))
    pts.append(("p0", pts[0][1], pts[0][2]))
    return pts


def test_planar_left_join_equals_brute_force(spark):
    left = _points(300, 1)
    right = [(f"c{i}", x, y) for i, (_, x, y) in enumerate(_points(40, 2)[:40])] + [("c_edge", 1000.0, 1000.0)]
    ldf = spark.createDataFrame(left, "lid string, x double, y double")
    rdf = spark.createDataFrame(right, "rid string, cx double, cy double")
    got = planar_within_join(ldf, rdf, ("x", "y"), ("cx", "cy"), 700.0, how="left").select("lid", "x", "y", "rid")
    expected = []
    for lid, x, y in left:
        hits = [rid for rid, cx, cy in right if (x - cx) ** 2 + (y - cy) ** 2 <= 700.0 ** 2]
        expected += [(lid, x, y, r) for r in hits] or [(lid, x, y, None)]
    key = lambda r: (r[0], r[1], r[2], r[3] or "")
    assert sorted(map(tuple, got.collect()), key=key) == sorted(expected, key=key)


def test_geodesic_join_matches_ellipsoid_chord(spark):
    rnd = random.Random(3)
    left = [(f"s{i}", -80 + rnd.uniform(-0.02, 0.02), 40.44 + rnd.uniform(-0.02, 0.02)) for i in range(200)]
    right = [(f"t{i}", -80 + rnd.uniform(-0.02, 0.02), 40.44 + rnd.uniform(-0.02, 0.02)) for i in range(30)]
    ldf = spark.createDataFrame(left, "sid string, lon double, lat double")
    rdf = spark.createDataFrame(right, "tid string, tlon double, tlat double")
    got = geodesic_within_join(ldf, rdf, ("lon", "lat"), ("tlon", "tlat"), 200.0, how="inner")
    got_pairs = {(r.sid, r.tid) for r in got.collect()}

    def xyz(lon, lat):
        a, e2 = crs.WGS84.a, crs.WGS84.e2
        p, l = math.radians(lat), math.radians(lon)
        nu = a / math.sqrt(1 - e2 * math.sin(p) ** 2)
        return np.array([nu * math.cos(p) * math.cos(l), nu * math.cos(p) * math.sin(l), nu * (1 - e2) * math.sin(p)])

    expected = {(s, t) for s, lo, la in left for t, tlo, tla in right
                if np.linalg.norm(xyz(lo, la) - xyz(tlo, tla)) <= 200.0}
    assert got_pairs == expected and expected


def _segment_distance(p, a, b):
    ab, ap = b - a, p - a
    t = 0.0 if ab @ ab == 0 else min(1.0, max(0.0, (ap @ ab) / (ab @ ab)))
    return float(np.linalg.norm(p - (a + t * ab)))


def test_line_join_equals_brute_force(spark):
    rnd = random.Random(4)
    lines = []
    for i in range(12):
        path = [{"x": rnd.uniform(0, 5000), "y": rnd.uniform(0, 5000)} for _ in range(rnd.randint(2, 6))]
        lines.append((f"L{i}", {"kind": "LineString", "parts": [[path]]}))
    pts = [(f"q{i}", rnd.uniform(0, 5000), rnd.uniform(0, 5000)) for i in range(150)]
    ldf = spark.createDataFrame(lines, f"line string, geometry {GEOM}")
    pdf = spark.createDataFrame(pts, "pid string, px double, py double")
    got = line_point_within_join(ldf, pdf, "geometry", ("px", "py"), 500.0, geodesic=False)
    got_pairs = {(r.line, r.pid) for r in got.collect()}
    expected = set()
    for name, g in lines:
        path = [np.array([v["x"], v["y"]]) for v in g["parts"][0][0]]
        for pid, x, y in pts:
            p = np.array([x, y])
            if min(_segment_distance(p, a, b) for a, b in zip(path, path[1:])) <= 500.0:
                expected.add((name, pid))
    assert got_pairs == expected and expected
    assert got.count() == len(got_pairs)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_distance_join_plan_has_no_pair_comparison(spark, how):
    ldf = spark.range(1000).selectExpr("id AS lid", "rand(1) * 1e4 AS x", "rand(2) * 1e4 AS y")
    rdf = spark.range(1000).selectExpr("id AS rid", "rand(3) * 1e4 AS cx", "rand(4) * 1e4 AS cy")
    joined = planar_within_join(ldf, rdf, ("x", "y"), ("cx", "cy"), 100.0, how=how)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython"):
        assert bad not in plan
