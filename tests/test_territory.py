"""Blocks outside their tract, route miles by tract, places of several stops, and the ranking of a core network."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from commutegrid import jobs
from commutegrid.functions.geometry import GEOMETRY
from commutegrid.operators.areas import with_areas
from commutegrid.plans import ranking, territory


def ring(*corners):
    return [{"x": float(x), "y": float(y)} for x, y in (*corners, corners[0])]


def square(x, y, side):
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))


# Two neighbours, the second with a hole and a far part; a large triangle beside them; one that overlaps the first.
TRACTS = [("a", "Polygon", [[square(0, 0, 1)]]), ("b", "MultiPolygon", [[square(1, 0, 1), square(1.25, 0.25, 0.5)], [square(9, 9, 0.1)]]),
          ("c", "Polygon", [[ring((0, 1), (8, 1), (0, 7))]]), ("overlap", "Polygon", [[square(0.5, 0.5, 0.25)]])]


def tracts(spark, rows=TRACTS):
    return spark.createDataFrame([(key, {"kind": kind, "parts": parts}) for key, kind, parts in rows],
                                 "geoid string, geometry " + GEOMETRY.simpleString())


def holders(x, y):
    """The tracts of a point, by their inequalities."""
    inside = lambda left, low, side: left < x < left + side and low < y < low + side
    return [key for key, held in (
        ("a", inside(0, 0, 1)), ("b", inside(1, 0, 1) and not inside(1.25, 0.25, 0.5) or inside(9, 9, 0.1)),
        ("c", x > 0 and y > 1 and 3 * x + 4 * y < 28), ("overlap", inside(0.5, 0.5, 0.25))) if held]


def test_areas_of_points(spark):
    draw = random.Random(5)
    points = [(draw.uniform(-1, 10), draw.uniform(-1, 10)) for _ in range(300)] + [(draw.uniform(0, 2), draw.uniform(0, 2)) for _ in range(300)]
    points += [(9.05, 9.05), (None, 1.0)]
    table = spark.createDataFrame(points, "x double, y double")
    found = {(r.x, r.y): r.held for r in with_areas(table, "x", "y", tracts(spark), "geoid", "geometry", "held").collect()}
    assert found == {(x, y): holders(x, y) if x is not None else [] for x, y in points}
    assert all(r.held == [] for r in with_areas(table, "x", "y", tracts(spark).limit(0), "geoid", "geometry", "held").collect())


def test_a_point_on_a_shared_edge_has_one_area(spark):
    corners = [(0.1, 0.1), (0.7, 0.3), (0.4, 0.9), (1.3, 0.8)]
    sides = [("left", "Polygon", [[ring(*corners[:3])]]), ("right", "Polygon", [[ring(corners[3], corners[2], corners[1])]])]
    on_edge = [(0.7 - 0.3 * i / 50, 0.3 + 0.6 * i / 50) for i in range(1, 50)]
    found = with_areas(spark.createDataFrame(on_edge, "x double, y double"), "x", "y", tracts(spark, sides), "geoid", "geometry", "held")
    assert {len(r.held) for r in found.collect()} == {1}


def test_blocks_outside_their_tract(spark):
    blocks = [("1", "a", 0.2, 0.2), ("2", "b", 0.6, 0.6), ("3", "b", 1.5, 0.5), ("4", "z", 1.1, 0.1), ("5", "z", 20.0, 0.0), ("6", "overlap", 0.6, 0.6)]
    xwalk = spark.createDataFrame(blocks, "tabblk2010 string, trct string, blklondd double, blklatdd double")
    flows = spark.createDataFrame([("2", "2", 3), ("2", "1", 4), ("3", "2", None), ("9", "4", 5), ("1", "4", 6)],
                                  "h_geocode string, w_geocode string, commuters bigint")
    found = {tuple(r) for r in territory.block_tract_mismatch(xwalk, tracts(spark), flows).collect()}
    assert found == {("2", "b", "a", 7, 3), ("3", "b", None, 0, 0), ("4", "z", "b", 0, 11)}


def test_route_miles(spark):
    """Lines along the equator and a meridian, whose lengths on the ellipsoid are known."""
    degree = 6378137 * math.pi / 180 / 1609.344
    lines = [("along", [[[(0.5, 0), (2.5, 0)]]]), ("through", [[[(-0.5, 0.4), (2.5, 0.4)]], [[(9.05, 9.05), (9.05, 9.06)]]]),
             ("twice", [[[(0.1, 0.2), (0.2, 0.2), (0.1, 0.2)]]]), ("twice", [[[(0.1, 0.2), (0.2, 0.2)]]]), ("none", [])]
    lines = [(key, {"kind": "MultiLineString", "parts": [[[{"x": float(x), "y": float(y)} for x, y in path] for path in part] for part in parts]})
             for key, parts in lines] + [("unknown", None)]
    table = spark.createDataFrame(lines, "route_id string, geometry " + GEOMETRY.simpleString())
    found = {(r.route_id, r.geoid): r.miles for r in territory.route_miles_by_tract(table, tracts(spark)).collect() if r.miles > 0.001}
    close = lambda miles: pytest.approx(miles, rel=1e-4)
    assert found.pop(("through", "b")) == close(0.5 * degree + 0.687)
    assert found == {("along", "a"): close(0.5 * degree), ("along", "b"): close(degree), ("along", None): close(0.5 * degree),
                     ("through", "a"): close(degree), ("through", None): close(1.5 * degree), ("twice", "a"): close(0.3 * degree)}


def earth_point(vertex):
    """Earth-centred metres of a point on the WGS84 ellipsoid."""
    lon, lat, flat = math.radians(vertex.x), math.radians(vertex.y), 1 / 298.257223563
    e2 = flat * (2 - flat)
    n = 6378137 / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    return n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon), n * (1 - e2) * math.sin(lat)


def test_miles_add_up_to_the_lines(spark, data_root):
    """Tracts of the test tables don't overlap, so a route's miles add up to the length of its lines."""
    folder, expected, found = str(data_root / "sf0.001"), Counter(), Counter()
    for row in jobs.prepare_lines(spark, folder).collect():
        for path in (path for part in row.geometry.parts for path in part):
            expected[row.route_id] += sum(math.dist(*map(earth_point, step)) for step in pairwise(path)) / 1609.344
    for row in jobs.route_miles_by_tract(spark, folder).collect():
        found[row.route_id] += row.miles
    assert found == {route: pytest.approx(miles, rel=1e-6) for route, miles in expected.items()}


@pytest.mark.parametrize("place_m", [20.0, 50.0, 90.0])
def test_places_equal_a_plain_version(spark, place_m):
    """Made-up stops, some at one point, and a chain of stops that is far longer than a step."""
    draw = random.Random(7)
    points = [(draw.uniform(0, 900), draw.uniform(-450, 450)) for _ in range(150)] + [(2000.0 + 20 * i, 0.0) for i in range(40)]
    points += points[:20]
    routes = [draw.choice(["1, 2", "2", None, "3, ", " "]) for _ in points]
    rows = [(f"s{i % 50}", served, i, x / 1000, y / 1000, x, y) for i, ((x, y), served) in enumerate(zip(points, routes))]
    stops = spark.createDataFrame(rows, "stop_name string, routes_served string, routes_cou int, lon double, lat double, x double, y double")
    found = {tuple(r)[1:5] + (round(r.lon, 9), round(r.lat, 9)) for r in territory.stop_places(territory.stops_with_place(stops, place_m), 2).collect()}

    left, expected = set(range(len(points))), set()
    while left:
        group, reached = set(), {left.pop()}
        while reached:
            group |= reached
            reached = {j for j in left for i in reached if (points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2 <= place_m ** 2}
            left -= reached
        served = sorted({route for i in group for route in (routes[i] or "").split(", ") if route.strip()})
        distinct = {points[i] for i in group}
        expected.add((min(rows[i][0] for i in group), len(group), ", ".join(served), len(served),
                      *(round(sum(p[axis] for p in distinct) / len(distinct) / 1000, 9) for axis in (0, 1))))
    assert found == expected


def test_core_network_equals_picking_one_route_at_a_time(spark):
    draw = random.Random(11)
    flows = [(draw.sample([str(r) for r in range(25)], draw.choice([0, 1, 1, 2, 3, 5])), draw.choice([1, 2, 2, 10, 40])) for _ in range(200)]
    table = spark.createDataFrame(flows, "routes array<string>, commuters bigint")
    found = [tuple(r) for r in ranking.core_route_ranking(table).orderBy("position").collect()]

    left, expected, carried = flows, [], 0
    while any(routes for routes, _ in left):
        gains = {}
        for routes, commuters in left:
            for route in routes:
                gains[route] = gains.get(route, 0) + commuters
        best = min(gains, key=lambda route: (-gains[route], route))
        carried += gains[best]
        expected.append((len(expected) + 1, best, gains[best], pytest.approx(carried / sum(c for _, c in flows))))
        left = [flow for flow in left if best not in flow[0]]
    assert found == expected
    nobody = spark.createDataFrame([([], 3)], "routes array<string>, commuters bigint")
    assert ranking.core_route_ranking(nobody).collect() == ranking.core_route_ranking(nobody.limit(0)).collect() == []
