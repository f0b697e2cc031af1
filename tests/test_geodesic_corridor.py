"""Corridor stops by distance on the ellipsoid."""

from __future__ import annotations

import pytest

from commutegrid.plans.corridor import corridor_stops_geodesic

STOPS = "stop_name string, route_id string, service_type string, full_route_name_id string, lon double, lat double"


def test_routes_near_both_tracts(spark):
    """A degree along the equator is 111,319.491 m; the tracts lie on both sides of the date line."""
    metre = 1 / 111_319.4908
    named = spark.createDataFrame([("A", 179.99, 0.0), ("B", -179.99, 0.0)], "name string, centroid_lon double, centroid_lat double")
    places = [("a1", "1", 179.99 + 699.9 * metre), ("b1", "1", -179.99), ("a2", "2", 179.99 - 100 * metre), ("b2", "2", -179.99 + 700.1 * metre),
              ("a3", None, 179.99), ("b3", None, -179.99), ("a1", "1", 179.99 + 699.9 * metre)]
    stops = spark.createDataFrame([(name, route, None, None, lon, 0.0) for name, route, lon in places], STOPS)
    found = corridor_stops_geodesic(stops, named)
    assert sorted((r.name, r.stop_name, round(r.distance_m, 3)) for r in found.collect()) == [("A", "a1", 699.9), ("A", "a1", 699.9), ("B", "b1", 0.0)]
    one = named.replace("B", "A", subset=["name"])
    assert corridor_stops_geodesic(stops, one).collect() == []
    assert found.first().distance_m == pytest.approx(699.9, abs=1e-3) or found.first().distance_m == 0
