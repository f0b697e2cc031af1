"""Coordinate reference systems as built-in Spark expressions.

Projections follow the ellipsoidal formulas of Snyder, *Map Projections: A
Working Manual* (USGS Professional Paper 1395, 1987): Lambert conformal conic
(2 standard parallels) and Albers equal-area conic.  Inverses use the series for
latitude (Snyder eq. 3-5 and 3-18), so no iteration enters the expression tree.
NAD83 and WGS84 are treated as one datum (about 1-2 m apart).

Each conversion is a list of stages of built-in expressions.  The stages run
either as successive projections over flat columns (``convert_columns``) or as
successive ``transform`` calls over an array of vertices (``map_points``), so
no formula is copied into the expression tree more than once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid (the datum of every projected system used here).
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
# WGS84 ellipsoid (distances between longitude/latitude points).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# One US survey foot in metres.
US_SURVEY_FOOT = 1200.0 / 3937.0

CRS_METADATA_KEY = "crs"


@dataclass(frozen=True)
class Ellipsoid:
    a: float
    f: float

    @property
    def e2(self) -> float:
        return 2 * self.f - self.f * self.f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)


GRS80 = Ellipsoid(GRS80_A, GRS80_F)
WGS84 = Ellipsoid(WGS84_A, WGS84_F)


def _m(ell: Ellipsoid, phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - ell.e2 * math.sin(phi) ** 2)


def _t(ell: Ellipsoid, phi: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - ell.e * s) / (1 + ell.e * s)) ** (ell.e / 2)


def _q(ell: Ellipsoid, phi: float) -> float:
    s = math.sin(phi)
    e = ell.e
    return (1 - ell.e2) * (s / (1 - ell.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))


Getter = Callable[[str], Column]
# One step of a coordinate conversion: reads earlier values by name and returns
# new named values.  Splitting a formula into stages keeps each intermediate
# value a reference instead of a copied sub-expression, so expression trees
# stay linear in the number of steps.
Stage = Callable[[Getter], dict]


@dataclass(frozen=True)
class LambertConformal:
    """Lambert conformal conic with two standard parallels (degrees in, units out)."""

    name: str
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float = 1.0
    ellipsoid: Ellipsoid = GRS80

    @property
    def constants(self):
        ell = self.ellipsoid
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        n = (math.log(_m(ell, p1)) - math.log(_m(ell, p2))) / (math.log(_t(ell, p1)) - math.log(_t(ell, p2)))
        big_f = _m(ell, p1) / (n * _t(ell, p1) ** n)
        rho0 = ell.a * big_f * _t(ell, p0) ** n
        return n, big_f, rho0

    def forward_stages(self) -> list[Stage]:
        """Stages from ``lon``, ``lat`` (degrees) to ``x``, ``y`` (projected units)."""
        ell = self.ellipsoid
        n, big_f, rho0 = self.constants
        e = ell.e
        fe, fn, unit = self.false_easting_m, self.false_northing_m + rho0, self.unit_m
        lon0 = math.radians(self.lon0)
        return [
            lambda g: {"phi": F.radians(g("lat")), "s": F.sin(F.radians(g("lat"))),
                       "theta": (F.radians(g("lon")) - lon0) * n},
            lambda g: {"rho": F.lit(ell.a * big_f) * F.pow(
                F.tan(F.lit(math.pi / 4) - g("phi") / 2) / F.pow((1 - e * g("s")) / (1 + e * g("s")), e / 2), n),
                "theta": g("theta")},
            lambda g: {"x": (F.lit(fe) + g("rho") * F.sin(g("theta"))) / unit,
                       "y": (F.lit(fn) - g("rho") * F.cos(g("theta"))) / unit},
        ]

    def inverse_stages(self) -> list[Stage]:
        """Stages from ``x``, ``y`` (projected units) to ``lon``, ``lat`` (degrees)."""
        ell = self.ellipsoid
        n, big_f, rho0 = self.constants
        sign = 1.0 if n > 0 else -1.0
        fe, fn, unit = self.false_easting_m, self.false_northing_m, self.unit_m
        lon0 = math.radians(self.lon0)
        return [
            lambda g: {"dx": (g("x") * unit - fe) * sign, "dy": (F.lit(rho0) - (g("y") * unit - fn)) * sign},
            lambda g: {"chi": F.lit(math.pi / 2) - 2 * F.atan(F.pow(
                F.sqrt(g("dx") * g("dx") + g("dy") * g("dy")) / (ell.a * big_f), 1.0 / n)),
                "lon": F.degrees(F.atan2(g("dx"), g("dy")) / n + lon0)},
            lambda g: {"lon": g("lon"), "lat": F.degrees(_conformal_to_geodetic(g("chi"), ell))},
        ]


@dataclass(frozen=True)
class AlbersEqualArea:
    """Albers equal-area conic with two standard parallels."""

    name: str
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float = 1.0
    ellipsoid: Ellipsoid = GRS80

    @property
    def constants(self):
        ell = self.ellipsoid
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = _m(ell, p1), _m(ell, p2)
        n = (m1 * m1 - m2 * m2) / (_q(ell, p2) - _q(ell, p1))
        c = m1 * m1 + n * _q(ell, p1)
        rho0 = ell.a * math.sqrt(c - n * _q(ell, p0)) / n
        return n, c, rho0

    def forward_stages(self) -> list[Stage]:
        ell = self.ellipsoid
        n, c, rho0 = self.constants
        e, e2 = ell.e, ell.e2
        fe, fn, unit = self.false_easting_m, self.false_northing_m + rho0, self.unit_m
        lon0 = math.radians(self.lon0)
        return [
            lambda g: {"s": F.sin(F.radians(g("lat"))), "theta": (F.radians(g("lon")) - lon0) * n},
            lambda g: {"rho": F.sqrt(F.lit(c) - n * (1 - e2) * (
                g("s") / (1 - e2 * g("s") * g("s")) - (1 / (2 * e)) * F.log((1 - e * g("s")) / (1 + e * g("s")))))
                * (ell.a / n), "theta": g("theta")},
            lambda g: {"x": (F.lit(fe) + g("rho") * F.sin(g("theta"))) / unit,
                       "y": (F.lit(fn) - g("rho") * F.cos(g("theta"))) / unit},
        ]

    def inverse_stages(self) -> list[Stage]:
        ell = self.ellipsoid
        n, c, rho0 = self.constants
        e2 = ell.e2
        e4, e6 = e2 * e2, e2 * e2 * e2
        q_pole = _q(ell, math.pi / 2)
        fe, fn, unit = self.false_easting_m, self.false_northing_m, self.unit_m
        lon0 = math.radians(self.lon0)
        return [
            lambda g: {"dx": g("x") * unit - fe, "dy": F.lit(rho0) - (g("y") * unit - fn)},
            lambda g: {"beta": F.asin((F.lit(c) - (g("dx") * g("dx") + g("dy") * g("dy")) * (n / ell.a) ** 2)
                                      / n / q_pole),
                       "lon": F.degrees(F.atan2(g("dx"), g("dy")) / n + lon0)},
            lambda g: {"lon": g("lon"), "beta": g("beta"), "phi": (
                g("beta") + (e2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * g("beta"))
                + (23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * g("beta"))
                + (761 * e6 / 45360) * F.sin(6 * g("beta")))},
            # One Newton step of Snyder eq. 3-16 removes the series' truncation error.
            lambda g: {"lon": g("lon"), "phi": g("phi"), "q": F.sin(g("beta")) * q_pole,
                       "s": F.sin(g("phi")), "c": F.cos(g("phi"))},
            lambda g: {"lon": g("lon"), "lat": F.degrees(g("phi") + (1 - e2 * g("s") * g("s")) ** 2 / (2 * g("c")) * (
                g("q") / (1 - e2) - g("s") / (1 - e2 * g("s") * g("s"))
                + (1 / (2 * ell.e)) * F.log((1 - ell.e * g("s")) / (1 + ell.e * g("s")))))},
        ]


def _conformal_to_geodetic(chi: Column, ell: Ellipsoid) -> Column:
    """Geodetic latitude (radians) from conformal latitude by the series of Snyder eq. 3-5."""
    e2 = ell.e2
    e4, e6, e8 = e2 ** 2, e2 ** 3, e2 ** 4
    return (chi + (e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360) * F.sin(2 * chi)
            + (7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520) * F.sin(4 * chi)
            + (7 * e6 / 120 + 81 * e8 / 1120) * F.sin(6 * chi)
            + (4279 * e8 / 161280) * F.sin(8 * chi))


# State plane of the transit layers: Lambert conformal conic on GRS80, standard
# parallels 39°56' and 40°58', origin 39°20' N 77°45' W, false easting 600,000 m,
# coordinates in US survey feet.
STATE_PLANE_FT = LambertConformal(
    name="state_plane_ft", lat1=39 + 56 / 60, lat2=40 + 58 / 60, lat0=39 + 20 / 60, lon0=-77.75,
    false_easting_m=600000.0, false_northing_m=0.0, unit_m=US_SURVEY_FOOT)

# EPSG:3488, California Albers on GRS80: parallels 34° and 40.5°, origin 0° N 120° W,
# false northing -4,000,000 m, metres.
CA_ALBERS = AlbersEqualArea(
    name="EPSG:3488", lat1=34.0, lat2=40.5, lat0=0.0, lon0=-120.0,
    false_easting_m=0.0, false_northing_m=-4000000.0)

LONLAT = "EPSG:4326"

PROJECTIONS = {STATE_PLANE_FT.name: STATE_PLANE_FT, CA_ALBERS.name: CA_ALBERS}


def conversion_stages(source: str, target: str) -> list[Stage]:
    """Stages turning ``x``, ``y`` in ``source`` into ``x``, ``y`` in ``target``."""
    if source == target:
        return []
    for name in (source, target):
        if name != LONLAT and name not in PROJECTIONS:
            raise ValueError(f"unknown coordinate system {name!r}")
    stages: list[Stage] = []
    if source == LONLAT:
        stages.append(lambda g: {"lon": g("x"), "lat": g("y")})
    else:
        stages.extend(PROJECTIONS[source].inverse_stages())
    if target == LONLAT:
        stages.append(lambda g: {"x": g("lon"), "y": g("lat")})
    else:
        stages.extend(PROJECTIONS[target].forward_stages())
    return stages


def ecef_stages(ell: Ellipsoid = WGS84) -> list[Stage]:
    """Stages from ``x`` = longitude, ``y`` = latitude to Earth-centred ``ex``, ``ey``, ``ez`` (metres).

    The straight-line (chord) distance between two surface points is never
    longer than their geodesic and falls short of it by about d^3 / (24 R^2),
    i.e. below a micrometre at 500 m, so a chord test is an exact geodesic test
    at these radii.
    """
    return [
        lambda g: {"sphi": F.sin(F.radians(g("y"))), "cphi": F.cos(F.radians(g("y"))), "lam": F.radians(g("x"))},
        lambda g: {"nu": ell.a / F.sqrt(1 - ell.e2 * g("sphi") * g("sphi")), "sphi": g("sphi"), "cphi": g("cphi"),
                   "lam": g("lam")},
        lambda g: {"ex": g("nu") * g("cphi") * F.cos(g("lam")), "ey": g("nu") * g("cphi") * F.sin(g("lam")),
                   "ez": g("nu") * (1 - ell.e2) * g("sphi")},
    ]


_TMP = "__crs_"


def apply_stages(df: DataFrame, stages: list[Stage], inputs: dict[str, str], outputs: dict[str, str]) -> DataFrame:
    """Run conversion stages over flat columns of a DataFrame.

    ``inputs`` maps stage variable names to existing columns and ``outputs``
    maps the final stage's variables to the columns to write.  Each stage is
    one projection, so every intermediate value is computed once per row and
    stays inside whole-stage code generation.
    """
    current = {k: F.col(v) for k, v in inputs.items()}
    made: set[str] = set()
    for stage in stages:
        values = stage(lambda name, cur=current: cur[name])
        cols = {f"{_TMP}{k}": v for k, v in values.items()}
        df = df.withColumns(cols)
        made.update(cols)
        current = {k: F.col(f"{_TMP}{k}") for k in values}
    df = df.withColumns({out: current[var] for var, out in outputs.items()})
    return df.drop(*[c for c in made if c not in outputs.values()])


def convert_columns(df: DataFrame, x: str, y: str, source: str, target: str,
                    out_x: str | None = None, out_y: str | None = None) -> DataFrame:
    """Convert coordinate columns between systems, writing ``out_x``/``out_y`` (default: in place)."""
    out_x, out_y = out_x or x, out_y or y
    stages = conversion_stages(source, target)
    if not stages:
        return df.withColumns({out_x: F.col(x), out_y: F.col(y)})
    return apply_stages(df, stages, {"x": x, "y": y}, {"x": out_x, "y": out_y})


def with_earth_xyz_columns(df: DataFrame, lon: str, lat: str, names: tuple[str, str, str]) -> DataFrame:
    """Add Earth-centred coordinates (metres) of longitude/latitude columns."""
    return apply_stages(df, ecef_stages(), {"x": lon, "y": lat}, dict(zip(("ex", "ey", "ez"), names)))


def map_points(points: Column, stages: list[Stage], fields: tuple[str, ...] = ("x", "y")) -> Column:
    """Run conversion stages over every element of an ``array<struct<x, y>>``.

    Each stage is one ``transform`` over the array, so intermediate values are
    struct fields read by reference in the next stage.  The result is an array
    of structs with the final stage's ``fields``.
    """
    def make_step(stage: Stage) -> Callable[[Column], Column]:
        def step(s: Column) -> Column:
            values = stage(lambda name: s[name])
            return F.struct(*[v.alias(k) for k, v in values.items()])
        return step

    arr = points
    for stage in stages:
        arr = F.transform(arr, make_step(stage))
    return F.transform(arr, lambda s: F.struct(*[s[f].alias(f) for f in fields]))


def crs_units(crs: str) -> str:
    """Unit name of a coordinate system, as stored with a layer."""
    if crs == LONLAT:
        return "degree"
    proj = PROJECTIONS[crs]
    return "us-ft" if abs(proj.unit_m - US_SURVEY_FOOT) < 1e-12 else "m"
