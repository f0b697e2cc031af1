"""Stop positions along route shapes and the gaps between them equal a brute-force computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from commutegrid.plans import spacing

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
RADIUS = 100.0


def _geom(kind, *paths):
    return {"kind": kind, "parts": [[[{"x": float(x), "y": float(y)} for x, y in p] for p in paths]]}


# Made-up planar shapes (metres): a long bent line, a line in two separate paths, a narrow loop whose
# legs are equally near some stops, a line with a zero-length segment, and a route without stops.
SHAPES = [
    ("A", "Local", "A main", _geom("LineString", [(0, 0), (1000, 0), (1000, 500)])),
    ("A", "Local", "A split", _geom("MultiLineString", [(0, 100), (300, 100)], [(500, 100), (900, 100)])),
    ("B", "Express", "B loop", _geom("LineString", [(0, 0), (0, 400), (50, 400), (50, 0)])),
    ("D", "Local", "D stutter", _geom("LineString", [(0, 0), (0, 0), (200, 0)])),
    ("C", "Local", "C empty", _geom("LineString", [(0, 0), (10, 0)])),
]

STOPS = [
    ("A", "a1", 10.0, 5.0), ("A", "a1", 10.0, 5.0),            # a repeated row
    ("A", "a2", 500.0, -20.0), ("A", "a3", 990.0, 30.0),
    ("A", "a4", 1000.0, 250.0), ("A", "far", 1200.0, 0.0),     # beyond the snap radius of the main line
    ("A", "a5", 400.0, 100.0),                                 # in the gap between two paths
    ("A", "twin", 500.0, -20.0),                               # same place, other name
    ("B", "b1", 25.0, 200.0), ("B", "b2", 10.0, 390.0), ("B", "b3", 45.0, 10.0),
    ("D", "d1", 100.0, 10.0), ("D", "d0", 0.0, 0.0),
    (None, "orphan", 5.0, 5.0),                                # a stop-route with an unknown route
    ("E", "e1", 5.0, 5.0),                                     # a route with no shape
]


def _segments(geom):
    out, m = [], 0.0
    for part in geom["parts"]:
        for path in part:
            for a, b in zip(path, path[1:]):
                length = math.hypot(b["x"] - a["x"], b["y"] - a["y"])
                out.append((a["x"], a["y"], b["x"], b["y"], length, m))
                m += length
    return out, m


def _nearest(segs, px, py):
    best = None
    for ax, ay, bx, by, length, m0 in segs:
        ab2 = (bx - ax) ** 2 + (by - ay) ** 2
        t = 0.0 if ab2 == 0 else min(1.0, max(0.0, ((bx - ax) * (px - ax) + (by - ay) * (py - ay)) / ab2))
        d2 = (px - ax - (bx - ax) * t) ** 2 + (py - ay - (by - ay) * t) ** 2
        cand = (d2, m0 + length * t)
        if best is None or cand < best:
            best = cand
    return best


def _brute_force(shapes, stops, radius):
    distinct = sorted({s for s in stops if s[0] is not None})
    positions, spacing_rows = {}, {}
    for route, stype, name, geom in shapes:
        segs, total = _segments(geom)
        located = []
        for sroute, sname, x, y in distinct:
            if sroute != route:
                continue
            d2, m = _nearest(segs, x, y)
            if d2 <= radius * radius:
                located.append((m, sname, x, y, math.sqrt(d2)))
        located.sort()
        positions[name] = [(s, x, y, m, off) for m, s, x, y, off in located]
        gaps = [b[0] - a[0] for a, b in zip(located, located[1:])]
        spacing_rows[name] = (route, stype, name, total, len(located),
                              float(np.median(gaps)) if gaps else None,
                              float(np.mean(gaps)) if gaps else None, max(gaps) if gaps else None)
    return positions, spacing_rows


@pytest.fixture(scope="module")
def frames(spark):
    lines = spark.createDataFrame(SHAPES, f"route_id string, service_type string, route_name string, geometry {GEOM}")
    stops = spark.createDataFrame(STOPS, "route_id string, stop_name string, x double, y double")
    return spacing.route_shapes(lines), stops


def test_positions_equal_brute_force(frames):
    shapes, stops = frames
    got = spacing.stop_positions(shapes, stops, RADIUS).select("route_name", "stop_name", "x", "y", "measure",
                                                               "offset").collect()
    expected, _ = _brute_force(SHAPES, STOPS, RADIUS)
    got_by_shape = {}
    for r in got:
        got_by_shape.setdefault(r["route_name"], []).append((r["stop_name"], r["x"], r["y"], r["measure"], r["offset"]))
    for name, rows in expected.items():
        have = sorted(got_by_shape.get(name, []), key=lambda r: (r[3], r[0]))
        assert len(have) == len(rows), name
        for h, e in zip(have, sorted(rows, key=lambda r: (r[3], r[0]))):
            assert h[:3] == e[:3]
            assert h[3] == pytest.approx(e[3], abs=1e-6)
            assert h[4] == pytest.approx(e[4], abs=1e-6)


def test_equidistant_stop_takes_the_earlier_position(frames):
    shapes, stops = frames
    row = (spacing.stop_positions(shapes, stops, RADIUS)
           .filter("stop_name = 'b1'").select("measure").collect())
    assert len(row) == 1 and row[0]["measure"] == pytest.approx(200.0)


def test_spacing_equals_brute_force(frames):
    shapes, stops = frames
    got = spacing.stop_spacing(shapes, spacing.stop_positions(shapes, stops, RADIUS)).collect()
    _, expected = _brute_force(SHAPES, STOPS, RADIUS)
    assert len(got) == len(expected)
    for r in got:
        e = expected[r["route_name"]]
        assert (r["route_id"], r["service_type"], r["route_name"]) == e[:3]
        assert r["shape_length_m"] == pytest.approx(e[3])
        assert r["stop_count"] == e[4]
        for col, want in zip(("median_spacing_m", "mean_spacing_m", "max_spacing_m"), e[5:]):
            if want is None:
                assert r[col] is None, (r["route_name"], col)
            else:
                assert r[col] == pytest.approx(want, abs=1e-6), (r["route_name"], col)


def test_random_stops_equal_brute_force(spark):
    rnd = random.Random(7)
    path = [(0.0, 0.0)]
    for _ in range(40):
        x, y = path[-1]
        path.append((x + rnd.uniform(-50, 400), y + rnd.uniform(-300, 300)))
    shapes_rows = [("R", "Local", "R wiggle", _geom("LineString", path))]
    stop_rows = [("R", f"s{i}", rnd.uniform(-200, 9000), rnd.uniform(-3000, 3000)) for i in range(400)]
    lines = spark.createDataFrame(shapes_rows, f"route_id string, service_type string, route_name string, "
                                               f"geometry {GEOM}")
    stops = spark.createDataFrame(stop_rows, "route_id string, stop_name string, x double, y double")
    shapes = spacing.route_shapes(lines)
    got = spacing.stop_spacing(shapes, spacing.stop_positions(shapes, stops, 150.0)).collect()
    _, expected = _brute_force(shapes_rows, stop_rows, 150.0)
    e = expected["R wiggle"]
    assert got[0]["stop_count"] == e[4] and e[4] > 5
    assert got[0]["median_spacing_m"] == pytest.approx(e[5], abs=1e-6)
    assert got[0]["max_spacing_m"] == pytest.approx(e[7], abs=1e-6)


def _locations_brute_force(shapes, stops, radius, merge):
    positions, _ = _brute_force(shapes, stops, radius)
    out = {}
    for route, stype, name, geom in shapes:
        located = sorted(positions[name], key=lambda r: (r[3], r[0], r[1], r[2]))
        groups = []
        for i, row in enumerate(located):
            if i == 0 or row[3] - located[i - 1][3] > merge:
                groups.append([])
            groups[-1].append(row[3])
        centres = [sum(g) / len(g) for g in groups]
        gaps = [b - a for a, b in zip(centres, centres[1:])]
        out[name] = (len(located), len(groups), float(np.median(gaps)) if gaps else None,
                     float(np.mean(gaps)) if gaps else None, max(gaps) if gaps else None)
    return out


@pytest.mark.parametrize("merge", [0.0, 30.0, 250.0])
def test_location_spacing_equals_brute_force(frames, merge):
    shapes, stops = frames
    got = spacing.location_spacing(shapes, spacing.stop_positions(shapes, stops, RADIUS), merge).collect()
    expected = _locations_brute_force(SHAPES, STOPS, RADIUS, merge)
    assert len(got) == len(expected)
    for r in got:
        e = expected[r["route_name"]]
        assert (r["stop_count"], r["location_count"]) == e[:2], r["route_name"]
        for col, want in zip(("median_spacing_m", "mean_spacing_m", "max_spacing_m"), e[2:]):
            if want is None:
                assert r[col] is None, (r["route_name"], col)
            else:
                assert r[col] == pytest.approx(want, abs=1e-6), (r["route_name"], col)
