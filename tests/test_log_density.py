"""Kernel density of log10 values equals a direct numpy computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from commutegrid.plans.routes import log_density


def _expected(values, points=512):
    v = np.log10(np.array([x for x in values if x is not None and x > 0], dtype=float))
    n = len(v)
    sd = v.std(ddof=1)
    iqr = np.percentile(v, 75) - np.percentile(v, 25)
    lo = min(sd, iqr / 1.34) if iqr > 0 else sd
    bw = 0.9 * lo * n ** -0.2
    grid = np.linspace(v.min() - 3 * bw, v.max() + 3 * bw, points)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / bw) ** 2).mean(axis=1) / (bw * math.sqrt(2 * math.pi))
    return grid, dens


def test_density_matches_numpy(spark):
    residents = [120, 4500, 80, 15000, 600, 600, 2300, None, 0, -5, 950]
    jobs = [10, 100000, 3, 47, 880, 12000, 5, 5, 77, None, 1]
    rows = [("residents", r) for r in residents] + [("jobs", j) for j in jobs] + [("lonely", 40), ("lonely", None)]
    df = spark.createDataFrame(rows, "variable string, value bigint")
    got = log_density(df).collect()
    assert {r["variable"] for r in got} == {"residents", "jobs"}
    for name, values in (("residents", residents), ("jobs", jobs)):
        grid, dens = _expected(values)
        mine = sorted((r["point"], r["log10_value"], r["density"]) for r in got if r["variable"] == name)
        assert [p for p, _, _ in mine] == list(range(512))
        assert np.allclose([x for _, x, _ in mine], grid, rtol=0, atol=1e-9)
        assert np.allclose([d for _, _, d in mine], dens, rtol=1e-9, atol=1e-12)
