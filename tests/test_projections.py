"""Projection formulas against published worked examples, and round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commutegrid.functions import crs
from commutegrid.functions.geometry import reproject

# Clarke 1866, the ellipsoid of the worked examples in Snyder (1987): a and b in metres.
CLARKE_1866 = crs.Ellipsoid(6378206.4, (6378206.4 - 6356583.8) / 6378206.4)


def _convert(spark, stages, x, y):
    df = spark.createDataFrame([(float(x), float(y))], "x double, y double")
    return crs.apply_stages(df, stages, {"x": "x", "y": "y"}, {"x": "ox", "y": "oy"}).select("ox", "oy").first()


def test_lambert_worked_example(spark):
    # Snyder, p. 296: parallels 33 and 45, origin 23 N 96 W; 35 N 75 W -> x 1,894,410.9 m, y 1,564,649.5 m.
    proj = crs.LambertConformal("example", 33, 45, 23, -96, 0.0, 0.0, 1.0, CLARKE_1866)
    row = _convert(spark, [lambda g: {"lon": g("x"), "lat": g("y")}] + proj.forward_stages(), -75, 35)
    assert row.ox == pytest.approx(1894410.9, abs=0.1)
    assert row.oy == pytest.approx(1564649.5, abs=0.1)


def test_albers_worked_example(spark):
    # Snyder, p. 292: parallels 29.5 and 45.5, origin 23 N 96 W; 35 N 75 W -> x 1,885,472.7 m, y 1,535,925.0 m.
    proj = crs.AlbersEqualArea("example", 29.5, 45.5, 23, -96, 0.0, 0.0, 1.0, CLARKE_1866)
    row = _convert(spark, [lambda g: {"lon": g("x"), "lat": g("y")}] + proj.forward_stages(), -75, 35)
    assert row.ox == pytest.approx(1885472.7, abs=0.1)
    assert row.oy == pytest.approx(1535925.0, abs=0.1)


@pytest.mark.parametrize("name", [crs.STATE_PLANE_FT.name, crs.CA_ALBERS.name])
def test_round_trip(spark, name):
    points = [(-80.0, 40.44), (-79.5, 40.9), (-83.85, 36.64), (-120.0, 34.0)]
    df = spark.createDataFrame(points, "lon double, lat double")
    there = crs.convert_columns(df, "lon", "lat", crs.LONLAT, name, "px", "py")
    back = crs.convert_columns(there, "px", "py", name, crs.LONLAT, "lon2", "lat2")
    for r in back.collect():
        assert r.lon2 == pytest.approx(r.lon, abs=1e-9)
        assert r.lat2 == pytest.approx(r.lat, abs=1e-9)


def test_state_plane_origin(spark):
    # The projection origin maps to the false easting and zero northing, in US survey feet.
    df = spark.createDataFrame([(-77.75, 39 + 20 / 60)], "lon double, lat double")
    r = crs.convert_columns(df, "lon", "lat", crs.LONLAT, crs.STATE_PLANE_FT.name, "x", "y").first()
    assert r.x == pytest.approx(600000.0 / crs.US_SURVEY_FOOT, abs=1e-6)
    assert r.y == pytest.approx(0.0, abs=1e-6)


def test_geometry_reprojection_keeps_shape(spark):
    geom = {"kind": "LineString", "parts": [[[{"x": -80.0, "y": 40.4}, {"x": -79.9, "y": 40.5}]]]}
    df = spark.createDataFrame([(geom,)], "g struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>")
    there = df.select(reproject(F.col("g"), crs.LONLAT, crs.CA_ALBERS.name).alias("g"))
    back = there.select(reproject(F.col("g"), crs.CA_ALBERS.name, crs.LONLAT).alias("g")).first().g
    assert back.kind == "LineString"
    pts = back.parts[0][0]
    assert [(round(p.x, 9), round(p.y, 9)) for p in pts] == [(-80.0, 40.4), (-79.9, 40.5)]


def test_unknown_system_is_rejected():
    with pytest.raises(ValueError):
        crs.conversion_stages(crs.LONLAT, "EPSG:9999")
