"""Changes of route between tracts, and distances to the nearest stop."""

from __future__ import annotations

import random

import pytest

from commutegrid import jobs
from commutegrid.plans import access

# Routes 1 and 2 share a place, 2 and 3 stop 200 m apart, 3 and 4 a little more; the blank route is none.
STOPS = [("1", 0.0, 0.0), ("2", 0.0, 0.0), ("2", 5000.0, 0.0), ("3", 5200.0, 0.0), ("3", 9000.0, 0.0), ("4", 9000.0, 200.1),
         (" ", 9000.0, 100.0), (None, 9000.0, 100.0)]
NEAR = [("1", "a"), ("2", "b"), ("3", "c"), ("3", "b"), ("4", "d"), (" ", "a"), (" ", "d")]


def test_no_changes_where_a_direct_route_runs(spark, data_root):
    folder = str(data_root / "sf0.001")
    covered = {(r.h_tract, r.w_tract): r.transit_connections > 0 for r in jobs.all_flow_coverage(spark, folder).collect()}
    found = {(r.h_tract, r.w_tract): r.transfers for r in jobs.flow_transfers(spark, folder).collect()}
    assert found.keys() == covered.keys()
    assert all((found[pair] == 0) == direct for pair, direct in covered.items())
    assert all(found[pair] == found[pair[::-1]] for pair in found if pair[::-1] in found)


def test_nearest_stop_however_far(spark):
    # The two ends of a published test line of 54,972.271 m; the other points lie on a stop and across the date line.
    point = (-(37 + 57 / 60 + 3.7203 / 3600), 144 + 25 / 60 + 29.5244 / 3600)
    stop = (-(37 + 39 / 60 + 10.1561 / 3600), 143 + 55 / 60 + 35.3839 / 3600)
    points = spark.createDataFrame([("far", *point), ("on", *stop), ("east", 0.0, -179.999)], "id string, lat double, lon double")
    stops = spark.createDataFrame([stop, (0.0, 179.999), (0.0, 179.0), stop], "lat double, lon double")
    found = dict(map(tuple, access.nearest_stops(points, stops, "id").collect()))
    assert abs(found["far"] - 54972.271) < 0.002 and found["on"] == 0 and abs(found["east"] - 222.639) < 0.001


def test_stop_access(spark):
    tracts = spark.createDataFrame([("a",), ("b",), ("c",)], "geoid string")
    places = spark.createDataFrame([("1", "a", 0.0, 0.0), ("2", "a", 0.0, 0.01), ("3", "b", 0.0, 0.0), ("4", "z", 0.0, 0.0)],
                                   "tabblk2010 string, trct string, blklatdd double, blklondd double")
    flows = spark.createDataFrame([("1", "2", 3), ("2", "1", 1), ("3", "9", None), ("9", "2", 5), ("4", "1", 2)],
                                  "h_geocode string, w_geocode string, commuters bigint")
    stops = [("61", 0.0, 0.0), (None, 0.0, 0.01), (" ", 0.0, 0.01)]
    stops = spark.createDataFrame(stops, "routes_served string, lat double, lon double")
    step = 1113.1949
    found = {r.geoid: tuple(r)[1:] for r in access.tract_stop_access(tracts, places, flows, stops).collect()}
    assert found["a"] == (4, 3, pytest.approx(step / 4), 11, 3, pytest.approx(step * 8 / 11))
    assert found["b"] == found["c"] == (0, 0, None, 0, 0, None)
    without = {r.geoid: tuple(r)[1:] for r in access.tract_stop_access(tracts, places, flows, stops.limit(0)).collect()}
    assert without["a"] == (4, 0, None, 11, 0, None)
