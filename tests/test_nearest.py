"""The nearest match against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest

from commutegrid.operators.nearest import nearest_join


@pytest.mark.parametrize(("smallest", "dims"), [(500.0, 2), (3.0, 2), (40.0, 3)])
def test_nearest_of_all(spark, smallest, dims):
    """Points in and far outside two dense towns, some on the same spot as a stop."""
    random = np.random.default_rng(int(smallest))
    towns = np.concatenate([random.normal(centre, 200, (150, dims)) for centre in (0, 9000)])
    points = np.concatenate([random.uniform(-30_000, 30_000, (60, dims)), towns[:20], random.normal(0, 300, (60, dims))])
    own, theirs = [f"p{at}" for at in range(dims)], [f"s{at}" for at in range(dims)]
    left = spark.createDataFrame([(at, *map(float, row)) for at, row in enumerate(points)] + [(-1, *[None] * dims)],
                                 "id long, " + ", ".join(f"{name} double" for name in own))
    right = spark.createDataFrame([(str(at), *map(float, row)) for at, row in enumerate(towns)],
                                  "name string, " + ", ".join(f"{name} double" for name in theirs))
    found = nearest_join(left, right, own, theirs, "id", smallest)
    assert found.columns == ["id", *own, "name", *theirs, "distance"]
    found = {r.id: (int(r.name), r.distance) for r in found.collect()}
    apart = np.linalg.norm(points[:, None] - towns, axis=2)
    assert found.keys() == set(range(len(points)))
    for at, (name, distance) in found.items():
        assert name == apart[at].argmin() and distance == pytest.approx(apart[at].min(), abs=1e-9)


def test_no_others_and_one_spot(spark):
    points = spark.createDataFrame([(1, 0.0, 3.0)], "id long, x double, y double")
    stops = spark.createDataFrame([(0.0, 7.0)] * 3, "sx double, sy double")
    assert nearest_join(points, stops.limit(0), ["x", "y"], ["sx", "sy"], "id").collect() == []
    assert [r.distance for r in nearest_join(points, stops, ["x", "y"], ["sx", "sy"], "id").collect()] == [4.0]
