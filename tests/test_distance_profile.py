"""Commuters per home tract by distance band equal a direct computation, odd rows included."""

from __future__ import annotations

import math
import random

import pytest

from commutegrid.plans import coverage

# Made-up tract centroids in a plane (metres); tract "Z" has no centroid.
CENTROIDS = [("A", 0.0, 0.0), ("B", 1500.0, 0.0), ("C", 0.0, 4999.0), ("D", 12000.0, 5000.0),
             ("E", 30000.0, 0.0), ("F", 2000.0, 0.0)]

# Made-up flows: a same-tract flow, a flow at exactly 2 km, repeated pairs, an unknown count,
# a flow to a tract without a centroid, and a home tract whose only known flow has zero commuters.
FLOWS = [("A", "A", 10), ("A", "B", 5), ("A", "F", 7), ("A", "C", 3), ("A", "D", 1), ("A", "E", 2),
         ("A", "B", 5), ("A", "Z", 4), ("A", "E", None),
         ("B", "E", 8), ("B", "A", 2),
         ("Z", "A", 6),
         ("C", "A", 0), ("C", "B", None)]


def _band(km):
    if km is None:
        return None
    return sum(km >= e for e in coverage.DISTANCE_BANDS_KM[1:])


def _expected(flows, centroids):
    pos = {g: (x, y) for g, x, y in centroids}
    groups, totals = {}, {}
    for h, w, n in flows:
        if n is None:
            continue
        km = math.dist(pos[h], pos[w]) / 1000.0 if h in pos and w in pos else None
        g = groups.setdefault((h, _band(km)), [0, 0])
        g[0] += 1
        g[1] += n
        totals[h] = totals.get(h, 0) + n
    edges = list(coverage.DISTANCE_BANDS_KM)
    out = set()
    for (h, b), (nflows, n) in groups.items():
        lo = None if b is None else edges[b]
        hi = None if b is None or b + 1 >= len(edges) else edges[b + 1]
        share = None if totals[h] == 0 else round(n / totals[h], 12)
        out.add((h, lo, hi, nflows, n, share))
    return out


def _run(spark, flows, centroids):
    f = spark.createDataFrame(flows, "h_tract string, w_tract string, commuters bigint")
    c = spark.createDataFrame(centroids, "geoid string, cx double, cy double")
    rows = coverage.distance_profile_by_home_tract(f, c).collect()
    return {(r.h_tract, r.band_from_km, r.band_to_km, r.flows, r.commuters,
             None if r.tract_share is None else round(r.tract_share, 12)) for r in rows}


def test_odd_rows(spark):
    got = _run(spark, FLOWS, CENTROIDS)
    assert got == _expected(FLOWS, CENTROIDS)
    assert ("A", 2.0, 5.0, 2, 10, round(10 / 37, 12)) in got
    assert ("C", 2.0, 5.0, 1, 0, None) in got
    assert ("Z", None, None, 1, 6, 1.0) in got


def test_random_flows(spark):
    rng = random.Random(7)
    tracts = [f"T{i}" for i in range(25)]
    centroids = [(t, rng.uniform(0, 40000), rng.uniform(0, 40000)) for t in tracts[:-2]]
    flows = [(rng.choice(tracts), rng.choice(tracts), rng.choice([None, 0, 1, 3, 50, 400]))
             for _ in range(600)]
    assert _run(spark, flows, centroids) == _expected(flows, centroids)


def test_bands_must_start_at_zero(spark):
    f = spark.createDataFrame([("A", "B", 1)], "h_tract string, w_tract string, commuters bigint")
    c = spark.createDataFrame(CENTROIDS, "geoid string, cx double, cy double")
    with pytest.raises(ValueError):
        coverage.distance_profile_by_home_tract(f, c, bands_km=(1.0, 5.0))


def test_coverage_band_of_tract_without_centroid(spark):
    # Made-up flows: one to a tract without a centroid, one within 2 km.
    f = spark.createDataFrame([("A", "Z", 4, 1), ("A", "B", 5, 0)],
                              "h_tract string, w_tract string, commuters bigint, transit_connections bigint")
    c = spark.createDataFrame(CENTROIDS, "geoid string, cx double, cy double")
    got = {tuple(r) for r in coverage.coverage_by_distance(f, c).collect()}
    assert got == {(None, None, 1, 4, 4, 1.0), (0.0, 2.0, 1, 5, 0, 0.0)}
