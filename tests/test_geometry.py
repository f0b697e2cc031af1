"""Known answers for centroids, extents, cropping, discs, dissolving and label anchors."""

from __future__ import annotations

import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from commutegrid.functions.geometry import extent, polygon_area, with_centroid
from commutegrid.operators.spatial_join import buffer_points
from commutegrid.plans.corridor import crop_paths, label_anchor
from commutegrid.plans.outline import chain_rings, county_outline

GEOM = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"


def ring(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def square(x0, y0, size, clockwise=False):
    pts = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return ring(*(reversed(pts) if clockwise else pts))


def test_centroid_with_hole_and_second_part(spark):
    # A 10x10 square with a 2x2 hole at (1,1)-(3,3), plus a detached 2x2 square at (20,0).
    shape = {"kind": "MultiPolygon", "parts": [[square(0, 0, 10), square(1, 1, 2, clockwise=True)],
                                                [square(20, 0, 2, clockwise=True)]]}
    df = spark.createDataFrame([("t", shape)], f"id string, geometry {GEOM}")
    row = with_centroid(df, "geometry", "cx", "cy").withColumn("area", polygon_area(F.col("geometry"))).first()
    area = 100 - 4 + 4
    assert row.area == pytest.approx(area)
    assert row.cx == pytest.approx((100 * 5 - 4 * 2 + 4 * 21) / area)
    assert row.cy == pytest.approx((100 * 5 - 4 * 2 + 4 * 1) / area)


def test_extent(spark):
    shape = {"kind": "LineString", "parts": [[ring((3, -1), (7, 4), (-2, 2))]]}
    df = spark.createDataFrame([(shape,)], f"geometry {GEOM}")
    b = df.select(extent(F.col("geometry")).alias("b")).first().b
    assert (b.xmin, b.ymin, b.xmax, b.ymax) == (-2, -1, 7, 4)


def test_crop_splits_a_line_that_leaves_and_reenters(spark):
    # The path runs through the box, out above it and back in.
    path = ring((-5, 5), (5, 5), (5, 15), (8, 15), (8, 5), (15, 5))
    df = spark.createDataFrame([({"kind": "LineString", "parts": [[path]]},)], f"geometry {GEOM}")
    box = F.struct(F.lit(0.0).alias("xmin"), F.lit(0.0).alias("ymin"), F.lit(10.0).alias("xmax"),
                   F.lit(10.0).alias("ymax"))
    out = df.select(crop_paths(F.col("geometry"), box).alias("g")).first().g
    runs = [[(p.x, p.y) for p in part[0]] for part in out.parts]
    assert out.kind == "MultiLineString"
    assert runs == [[(0.0, 5.0), (5.0, 5.0), (5.0, 10.0)], [(8.0, 10.0), (8.0, 5.0), (10.0, 5.0)]]


def test_crop_drops_lines_outside(spark):
    df = spark.createDataFrame([({"kind": "LineString", "parts": [[ring((20, 20), (30, 30))]]},)],
                               f"geometry {GEOM}")
    box = F.struct(F.lit(0.0).alias("xmin"), F.lit(0.0).alias("ymin"), F.lit(10.0).alias("xmax"),
                   F.lit(10.0).alias("ymax"))
    assert df.select(crop_paths(F.col("geometry"), box).alias("g")).first().g is None


def test_disc_has_radius_and_area(spark):
    df = spark.createDataFrame([(100.0, 200.0)], "x double, y double")
    g = df.select(buffer_points(F.col("x"), F.col("y"), 700.0).alias("g"))
    row = g.select("g", polygon_area(F.col("g")).alias("area")).first()
    pts = row.g.parts[0][0]
    assert len(pts) == 121 and (pts[0].x, pts[0].y) == (pts[-1].x, pts[-1].y)
    assert all(abs(((p.x - 100) ** 2 + (p.y - 200) ** 2) ** 0.5 - 700) < 1e-6 for p in pts)
    assert row.area == pytest.approx(3.14159265 * 700 ** 2, rel=1e-3)


def test_dissolve_grid_of_tracts(spark):
    # Four unit squares in a 2x2 block, one stored clockwise, and a detached square: one county.
    rows = [("93001000001", {"kind": "Polygon", "parts": [[square(0, 0, 1)]]}),
            ("93001000002", {"kind": "Polygon", "parts": [[square(1, 0, 1, clockwise=True)]]}),
            ("93001000003", {"kind": "Polygon", "parts": [[square(0, 1, 1)]]}),
            ("93001000004", {"kind": "Polygon", "parts": [[square(1, 1, 1)]]}),
            ("93001000005", {"kind": "Polygon", "parts": [[square(5, 5, 1)]]}),
            ("93003000001", {"kind": "Polygon", "parts": [[square(0, 0, 3)]]})]
    df = spark.createDataFrame(rows, f"geoid string, geometry {GEOM}")
    out = county_outline(df).withColumn("area", polygon_area(F.col("geometry")))
    by_county = {r.county: r for r in out.collect()}
    assert by_county["93001"].area == pytest.approx(5.0)
    assert by_county["93001"].geometry.kind == "MultiPolygon"
    assert len(by_county["93001"].geometry.parts) == 2
    outer = by_county["93001"].geometry.parts[0][0]
    assert {(p.x, p.y) for p in outer} == {(0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (1, 2), (0, 2), (0, 1)}
    assert by_county["93003"].geometry.kind == "Polygon"


def test_dissolve_keeps_a_hole(spark):
    # Eight unit squares round an empty centre leave a hole of area 1.
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    rows = [(f"9300100000{i}", {"kind": "Polygon", "parts": [[square(x, y, 1)]]}) for i, (x, y) in enumerate(cells)]
    df = spark.createDataFrame(rows, f"geoid string, geometry {GEOM}")
    out = county_outline(df).withColumn("area", polygon_area(F.col("geometry"))).first()
    assert out.geometry.kind == "Polygon" and len(out.geometry.parts[0]) == 2
    assert out.area == pytest.approx(8.0)


def test_label_anchor_prefers_interior_vertex(spark):
    line = {"kind": "LineString", "parts": [[ring((0, 0), (4, 0), (10, 0))]]}
    df = spark.createDataFrame([("r", line)], f"route_id string, geometry {GEOM}")
    row = label_anchor(df).first()
    assert (row.x, row.y) == (4.0, 0.0)


def _clip_reference(path, box):
    """Plain-Python Liang-Barsky clip of a path, with kept segments joined into runs where they touch."""
    xmin, ymin, xmax, ymax = box
    runs = []
    for (ax, ay), (bx, by) in zip(path, path[1:]):
        dx, dy = bx - ax, by - ay
        t0, t1, inside = 0.0, 1.0, True
        for pp, qq in ((-dx, ax - xmin), (dx, xmax - ax), (-dy, ay - ymin), (dy, ymax - ay)):
            if pp == 0:
                inside = inside and qq >= 0
            elif pp < 0:
                t0 = max(t0, qq / pp)
            else:
                t1 = min(t1, qq / pp)
        if not inside or t0 > t1:
            continue
        p, q = (ax + dx * t0, ay + dy * t0), (ax + dx * t1, ay + dy * t1)
        if runs and runs[-1][-1] == p:
            runs[-1].append(q)
        else:
            runs.append([p, q])
    return runs


def test_crop_matches_a_direct_clip_on_a_long_wiggly_path(spark):
    import random
    rnd = random.Random(3)
    path = [(rnd.uniform(-20, 30), rnd.uniform(-20, 30)) for _ in range(400)]
    # Repeated vertices and a stretch along the box edge.
    path[50:50] = [path[49], path[49], (0.0, 5.0), (0.0, 9.0)]
    df = spark.createDataFrame([({"kind": "LineString", "parts": [[ring(*path)]]},)], f"geometry {GEOM}")
    box = F.struct(F.lit(0.0).alias("xmin"), F.lit(0.0).alias("ymin"), F.lit(10.0).alias("xmax"),
                   F.lit(10.0).alias("ymax"))
    out = df.select(crop_paths(F.col("geometry"), box).alias("g")).first().g
    got = [[(p.x, p.y) for p in part[0]] for part in out.parts]
    expected = _clip_reference(path, (0.0, 0.0, 10.0, 10.0))
    assert len(got) == len(expected) > 10
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        assert all(abs(a[0] - b[0]) < 1e-9 and abs(a[1] - b[1]) < 1e-9 for a, b in zip(g, e))


def test_outline_time_grows_with_its_points():
    """A comb of 100,000 teeth, whose outline is one ring of 300,000 points or so."""
    n = 100_000
    ring = [(float(x), 0.0) for x in range(n + 1)] + [(x + dx, y) for x in range(n - 1, -1, -1) for dx, y in ((1.0, 1.0), (0.5, 0.5))] + [(0.0, 1.0)]
    edges = pd.DataFrame([(*a, *b) for a, b in zip(ring, [*ring[1:], ring[0]], strict=True)], columns=["ax", "ay", "bx", "by"]).assign(county="c")
    began = time.process_time()
    (outline,) = chain_rings(edges.sample(frac=1, random_state=1))["geometry"]
    assert len(outline["parts"]) == 1 and len(outline["parts"][0][0]) == len(ring) + 1
    assert time.process_time() - began < 30


def test_lines_that_only_touch_the_box_are_left_out(spark):
    lines = [("corner", [ring((-1, 1), (1, -1))]), ("along", [ring((0, 0), (2, 0))]), ("end", [ring((-1, 1), (0, 1))]), ("in", [ring((-1, 1), (0, 1), (1, 1))])]
    df = spark.createDataFrame([(name, {"kind": "LineString", "parts": [paths]}) for name, paths in lines], f"id string, geometry {GEOM}")
    box = F.struct(*(F.lit(float(v)).alias(k) for k, v in {"xmin": 0, "ymin": 0, "xmax": 2, "ymax": 2}.items()))
    found = df.select("id", crop_paths(F.col("geometry"), box).alias("g")).filter("g IS NOT NULL").collect()
    assert {r.id: [[(v.x, v.y) for v in part[0]] for part in r.g.parts] for r in found} == {"along": [[(0, 0), (2, 0)]], "in": [[(0, 1), (1, 1)]]}
