"""Reference SQL for the queries whose result plain SQL can state exactly.

Each constant computes, over the input tables registered as views under their
own names, what the query of the same name returns.  The SQL targets an
embedded single-process engine (DuckDB) and serves as a brute-force check of
the DataFrame plans: distance joins there compare every pair, and
reprojections are written out as the same closed formulas.
"""

from __future__ import annotations

import math

from ..functions import crs as crs_mod

# A readable whole number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _trim(col: str) -> str:
    return _TRIM.format(c=col)


# ---------------------------------------------------------------- commuting flows

BLOCK_FLOWS_CTE = f"""
od_rows AS (SELECT DISTINCT * FROM lodes_od),
od_counted AS (
  SELECT h_geocode, w_geocode, createdate,
         CASE WHEN regexp_full_match({_trim('s000')}, '{_NUMBER}')
              THEN TRY_CAST({_trim('s000')} AS DOUBLE) END AS v
  FROM od_rows),
od_latest AS (SELECT h_geocode, w_geocode, max(createdate) AS md FROM od_rows GROUP BY h_geocode, w_geocode),
block_flows AS (
  SELECT c.h_geocode, c.w_geocode,
         CASE WHEN count(*) = count(CASE WHEN v = floor(v) THEN 1 END)
              THEN CAST(sum(CAST(v AS BIGINT)) AS BIGINT) END AS commuters
  FROM od_counted c JOIN od_latest l
    ON c.h_geocode = l.h_geocode AND c.w_geocode = l.w_geocode AND c.createdate = l.md
  GROUP BY c.h_geocode, c.w_geocode)"""

TRACT_FLOWS_CTE = BLOCK_FLOWS_CTE + """,
tract_flows AS (
  SELECT xh.trct AS h_tract, xw.trct AS w_tract,
         CASE WHEN count(*) = count(b.commuters) THEN CAST(sum(b.commuters) AS BIGINT) END AS commuters
  FROM block_flows b
  LEFT JOIN block_xwalk xh ON b.h_geocode = xh.tabblk2010
  LEFT JOIN block_xwalk xw ON b.w_geocode = xw.tabblk2010
  GROUP BY xh.trct, xw.trct),
area_tract_flows AS (
  SELECT * FROM tract_flows
  WHERE h_tract IN (SELECT geoid FROM tract_shapes) AND w_tract IN (SELECT geoid FROM tract_shapes)),
tract_residents AS (
  SELECT h_tract AS tract,
         CASE WHEN count(*) = count(commuters) THEN CAST(sum(commuters) AS BIGINT) END AS residents
  FROM area_tract_flows GROUP BY h_tract),
tract_jobs AS (
  SELECT w_tract AS tract,
         CASE WHEN count(*) = count(commuters) THEN CAST(sum(commuters) AS BIGINT) END AS jobs
  FROM area_tract_flows GROUP BY w_tract),
tract_profile AS (
  SELECT s.geoid, s.name,
         (SELECT max(value) FROM census_values c WHERE c.geoid = s.geoid AND c.variable = 'TP001') AS total_pop,
         r.residents, j.jobs
  FROM tract_shapes s
  LEFT JOIN tract_residents r ON r.tract = s.geoid
  LEFT JOIN tract_jobs j ON j.tract = s.geoid),
top_flows AS (
  SELECT h_tract, w_tract, commuters FROM (
    SELECT *, rank() OVER (ORDER BY commuters DESC) AS rk FROM area_tract_flows
    WHERE h_tract <> w_tract AND commuters IS NOT NULL) WHERE rk <= 100)"""

BLOCK_FLOWS_SQL = f"WITH {BLOCK_FLOWS_CTE}\nSELECT * FROM block_flows"

OD_COUNT_QUARANTINE_SQL = f"""
SELECT h_geocode, w_geocode, s000, createdate FROM (SELECT DISTINCT * FROM lodes_od)
WHERE NOT coalesce(regexp_full_match({_trim('s000')}, '{_NUMBER}')
                   AND TRY_CAST({_trim('s000')} AS DOUBLE) = floor(TRY_CAST({_trim('s000')} AS DOUBLE)), false)"""

TRACT_FLOWS_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM tract_flows"
AREA_TRACT_FLOWS_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM area_tract_flows"
TRACT_RESIDENTS_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM tract_residents"
TRACT_JOBS_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM tract_jobs"
TRACT_PROFILE_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM tract_profile"
TOP_FLOWS_SQL = f"WITH {TRACT_FLOWS_CTE}\nSELECT * FROM top_flows"

UNMAPPED_BLOCKS_SQL = f"""
WITH {BLOCK_FLOWS_CTE},
ends AS (
  SELECT h_geocode AS block, commuters AS home, 0 AS work FROM block_flows WHERE commuters IS NOT NULL
  UNION ALL
  SELECT w_geocode AS block, 0 AS home, commuters AS work FROM block_flows WHERE commuters IS NOT NULL)
SELECT block, CAST(sum(home) AS BIGINT) AS home_commuters, CAST(sum(work) AS BIGINT) AS work_commuters
FROM ends WHERE block NOT IN (SELECT tabblk2010 FROM block_xwalk) GROUP BY block"""

CENSUS_TRACTS_WIDE_SQL = """
SELECT s.geoid, s.name,
  (SELECT max(value) FROM census_values c WHERE c.geoid = s.geoid AND c.variable = 'TP001') AS tp001,
  (SELECT max(value) FROM census_values c WHERE c.geoid = s.geoid AND c.variable = 'TP002') AS tp002,
  (SELECT max(value) FROM census_values c WHERE c.geoid = s.geoid AND c.variable = 'HU001') AS hu001,
  (SELECT max(value) FROM census_values c WHERE c.geoid = s.geoid AND c.variable = 'HU002') AS hu002
FROM tract_shapes s WHERE starts_with(s.geoid, '93001')"""

# ---------------------------------------------------------------- projections as staged SQL


def _lambert_inverse_sql(src: str, x: str, y: str, keep: str) -> str:
    """SELECTs turning state-plane feet into lon/lat degrees (Snyder's Lambert inverse)."""
    p = crs_mod.STATE_PLANE_FT
    n, big_f, rho0 = p.constants
    e2 = p.ellipsoid.e2
    e4, e6, e8 = e2 ** 2, e2 ** 3, e2 ** 4
    a = p.ellipsoid.a
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    s1 = (f"SELECT {keep}, ({x}) * {p.unit_m!r} - {p.false_easting_m!r} AS dx, "
          f"{rho0!r} - (({y}) * {p.unit_m!r} - {p.false_northing_m!r}) AS dy FROM {src}")
    s2 = (f"SELECT {keep}, pi() / 2 - 2 * atan(pow(sqrt(dx * dx + dy * dy) / {a * big_f!r}, {1 / n!r})) AS chi, "
          f"degrees(atan2(dx, dy) / {n!r} + {math.radians(p.lon0)!r}) AS lon FROM ({s1})")
    return (f"SELECT {keep}, lon, degrees(chi + {c2!r} * sin(2 * chi) + {c4!r} * sin(4 * chi) "
            f"+ {c6!r} * sin(6 * chi) + {c8!r} * sin(8 * chi)) AS lat FROM ({s2})")


def _albers_forward_sql(src: str, lon: str, lat: str, keep: str) -> str:
    """SELECTs turning lon/lat degrees into California Albers metres x, y."""
    p = crs_mod.CA_ALBERS
    n, c, rho0 = p.constants
    e, e2, a = p.ellipsoid.e, p.ellipsoid.e2, p.ellipsoid.a
    s1 = f"SELECT {keep}, sin(radians({lat})) AS s, (radians({lon}) - {math.radians(p.lon0)!r}) * {n!r} AS theta FROM {src}"
    s2 = (f"SELECT {keep}, sqrt({c!r} - {n!r} * {1 - e2!r} * (s / (1 - {e2!r} * s * s) - {1 / (2 * e)!r} "
          f"* ln((1 - {e!r} * s) / (1 + {e!r} * s)))) * {a / n!r} AS rho, theta FROM ({s1})")
    return (f"SELECT {keep}, {p.false_easting_m!r} + rho * sin(theta) AS x, "
            f"{p.false_northing_m + rho0!r} - rho * cos(theta) AS y FROM ({s2})")


def _ecef_sql(src: str, lon: str, lat: str, keep: str, prefix: str) -> str:
    ell = crs_mod.WGS84
    s1 = (f"SELECT {keep}, sin(radians({lat})) AS sp, cos(radians({lat})) AS cp, radians({lon}) AS lam, "
          f"{ell.a!r} / sqrt(1 - {ell.e2!r} * sin(radians({lat})) * sin(radians({lat}))) AS nu FROM {src}")
    return (f"SELECT {keep}, nu * cp * cos(lam) AS {prefix}x, nu * cp * sin(lam) AS {prefix}y, "
            f"nu * {1 - ell.e2!r} * sp AS {prefix}z FROM ({s1})")


PREPARE_STOPS_CTE = """
raw_stops AS (
  SELECT DISTINCT stop_name, routes_ser AS routes_served, routes_cou,
         geometry.parts[1][1][1].x AS sx, geometry.parts[1][1][1].y AS sy
  FROM transit_stops),
prepare_stops AS (""" + _lambert_inverse_sql("raw_stops", "sx", "sy", "stop_name, routes_served, routes_cou") + ")"

PREPARE_STOPS_SQL = f"WITH {PREPARE_STOPS_CTE}\nSELECT * FROM prepare_stops"

BUSIEST_STOPS_SQL = f"""WITH {PREPARE_STOPS_CTE}
SELECT * FROM prepare_stops WHERE routes_cou = (SELECT max(routes_cou) FROM prepare_stops)"""

STOPS_TO_ALBERS_SQL = f"""WITH {PREPARE_STOPS_CTE}
{_albers_forward_sql('prepare_stops', 'lon', 'lat', 'stop_name, routes_served, routes_cou')}"""

SERVICE_TYPES_CTE = """
service_types AS (
  SELECT DISTINCT route AS route_id, type_serv AS service_type, route || ' ' || route_name AS full_route_name_id
  FROM route_lines)"""

SERVICE_TYPES_SQL = f"WITH {SERVICE_TYPES_CTE}\nSELECT * FROM service_types"

SERVICE_TYPE_LEGEND_SQL = """
SELECT service_type, CAST(row_number() OVER (ORDER BY service_type COLLATE "binary") AS INTEGER) AS slot
FROM (SELECT DISTINCT type_serv AS service_type FROM route_lines)"""

ROUTE_PATTERN_LINES_SQL = """
SELECT DISTINCT route AS route_id, route_name, type_serv AS service_type FROM route_lines
WHERE regexp_matches(route, '^6|71')"""

# Split on ', ' into at most N pieces, N the greatest recorded count; the last piece keeps the rest.
STOP_ROUTES_CTE = PREPARE_STOPS_CTE + "," + SERVICE_TYPES_CTE + """,
split_stops AS (
  SELECT s.*, string_split(routes_served, ', ') AS p,
         greatest((SELECT max(routes_cou) FROM prepare_stops), 1) AS n
  FROM prepare_stops s WHERE routes_served IS NOT NULL),
limited AS (
  SELECT * EXCLUDE (p, n),
         CASE WHEN len(p) > n THEN list_concat(p[1:n - 1], [array_to_string(p[n:], ', ')]) ELSE p END AS pieces
  FROM split_stops),
pieces AS (
  SELECT * EXCLUDE (pieces), unnest(pieces) AS route_id, generate_subscripts(pieces, 1) AS pos FROM limited),
stop_routes AS (
  SELECT p.stop_name, p.routes_cou, 'route_' || CAST(p.pos AS VARCHAR) AS route_number, p.route_id,
         t.service_type, t.full_route_name_id, p.lon, p.lat
  FROM pieces p LEFT JOIN service_types t ON p.route_id = t.route_id)"""

STOP_ROUTES_SQL = f"WITH {STOP_ROUTES_CTE}\nSELECT * FROM stop_routes"

ROUTES_WITHOUT_LINES_SQL = f"""WITH {STOP_ROUTES_CTE}
SELECT route_id, count(*) AS stop_rows FROM stop_routes
WHERE route_id <> '' AND route_id NOT IN (SELECT route_id FROM service_types) GROUP BY route_id"""

STOP_ROUTE_COUNT_MISMATCH_SQL = f"""WITH {PREPARE_STOPS_CTE}
SELECT stop_name, routes_served, routes_cou, listed FROM (
  SELECT *, CAST(len(list_filter(list_transform(string_split(routes_served, ','),
                                                lambda x: {_TRIM.format(c="x")}), lambda x: x <> '')) AS INTEGER) AS listed
  FROM prepare_stops WHERE routes_served IS NOT NULL)
WHERE listed <> routes_cou"""

# ---------------------------------------------------------------- centroids


def _centroid_sql(src: str, geom: str, keep: str) -> str:
    """Area-weighted centroid per row of ``src``: exterior rings add, holes subtract."""
    return f"""
  SELECT {keep}, sum(w * cx) / sum(w) AS cx, sum(w * cy) / sum(w) AS cy FROM (
    SELECT {keep}, ri, a2, (CASE WHEN ri = 1 THEN abs(a2) ELSE -abs(a2) END) / 2 AS w,
           x0 + mx / (3 * a2) AS cx, y0 + my / (3 * a2) AS cy FROM (
      SELECT {keep}, pi_, ri, any_value(x0) AS x0, any_value(y0) AS y0,
             sum(ux * ny - nx * uy) AS a2, sum((ux + nx) * (ux * ny - nx * uy)) AS mx,
             sum((uy + ny) * (ux * ny - nx * uy)) AS my FROM (
        SELECT {keep}, pi_, ri, x0, y0, vx - x0 AS ux, vy - y0 AS uy,
               lead(vx) OVER w - x0 AS nx, lead(vy) OVER w - y0 AS ny FROM (
          SELECT {keep}, pi_, ri, vi, v.x AS vx, v.y AS vy, ring[1].x AS x0, ring[1].y AS y0 FROM (
            SELECT {keep}, pi_, ri, ring, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM (
              SELECT {keep}, pi_, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM (
                SELECT {keep}, unnest({geom}.parts) AS part, generate_subscripts({geom}.parts, 1) AS pi_
                FROM {src}))))
        WINDOW w AS (PARTITION BY {keep}, pi_, ri ORDER BY vi))
      WHERE nx IS NOT NULL GROUP BY {keep}, pi_, ri)
    WHERE a2 <> 0)
  GROUP BY {keep}"""


def _albers_geometry_sql(src: str, keep: str) -> str:
    """Tract polygons with every vertex in California Albers metres, as (keep, geometry)."""
    verts = f"""
      SELECT {keep}, pi_, ri, vi, v.x AS lon, v.y AS lat FROM (
        SELECT {keep}, pi_, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi FROM (
          SELECT {keep}, pi_, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM (
            SELECT {keep}, unnest(geometry.parts) AS part, generate_subscripts(geometry.parts, 1) AS pi_
            FROM {src})))"""
    proj = _albers_forward_sql(f"({verts})", "lon", "lat", f"{keep}, pi_, ri, vi")
    rings = f"""
      SELECT {keep}, pi_, ri, list({{'x': x, 'y': y}} ORDER BY vi) AS ring FROM ({proj}) GROUP BY {keep}, pi_, ri"""
    parts = f"SELECT {keep}, pi_, list(ring ORDER BY ri) AS part FROM ({rings}) GROUP BY {keep}, pi_"
    return f"SELECT {keep}, {{'parts': list(part ORDER BY pi_)}} AS geometry FROM ({parts}) GROUP BY {keep}"


TRACT_CENTROIDS_CTE = TRACT_FLOWS_CTE + f""",
lonlat_centroids AS ({_centroid_sql('tract_shapes', 'geometry', 'geoid')}),
tract_centroids AS (
  SELECT p.*, c.cx AS centroid_lon, c.cy AS centroid_lat
  FROM tract_profile p LEFT JOIN lonlat_centroids c ON p.geoid = c.geoid)"""

TRACT_CENTROIDS_SQL = f"WITH {TRACT_CENTROIDS_CTE}\nSELECT * FROM tract_centroids"

ALBERS_SHAPES_CTE = f"""
albers_shapes AS ({_albers_geometry_sql('tract_shapes', 'geoid')})"""

ALBERS_CENTROIDS_CTE = ALBERS_SHAPES_CTE + f""",
albers_centroids AS ({_centroid_sql('albers_shapes', 'geometry', 'geoid')})"""

TRACT_CENTROIDS_ALBERS_SQL = f"""WITH {ALBERS_CENTROIDS_CTE}
SELECT s.geoid, s.name, c.cx AS x, c.cy AS y FROM tract_shapes s LEFT JOIN albers_centroids c ON s.geoid = c.geoid"""

# ---------------------------------------------------------------- distance joins, brute force

STOP_TRACTS_200M_CTE = STOP_ROUTES_CTE + "," + TRACT_CENTROIDS_CTE + f""",
served AS (SELECT row_number() OVER () AS sr_id, * FROM stop_routes
           WHERE route_id IS NOT NULL AND service_type IS NOT NULL),
served_xyz AS ({_ecef_sql('served', 'lon', 'lat', '*', 'e')}),
cent_xyz AS ({_ecef_sql('tract_centroids', 'centroid_lon', 'centroid_lat', 'geoid, residents, jobs', 'c')}),
stop_tracts_200m AS (
  SELECT s.sr_id, s.stop_name, s.route_number, s.route_id, s.service_type, c.geoid, c.residents, c.jobs,
         s.lon, s.lat
  FROM served_xyz s LEFT JOIN cent_xyz c
    ON (s.ex - c.cx) * (s.ex - c.cx) + (s.ey - c.cy) * (s.ey - c.cy) + (s.ez - c.cz) * (s.ez - c.cz) <= 40000.0)"""

STOP_TRACTS_200M_SQL = f"""WITH {STOP_TRACTS_200M_CTE}
SELECT stop_name, route_number, route_id, service_type, geoid, residents, jobs FROM stop_tracts_200m"""

ROUTE_STATS_CTE = STOP_TRACTS_200M_CTE + f""",
route_totals AS (
  SELECT route_id, service_type, CAST(coalesce(sum(jobs), 0) AS BIGINT) AS jobs,
         CAST(coalesce(sum(residents), 0) AS BIGINT) AS residents, CAST(count(*) AS BIGINT) AS stop_count
  FROM stop_tracts_200m GROUP BY route_id, service_type),
prepared_lines AS (
  SELECT DISTINCT route AS route_id, route_name, type_serv AS service_type, mode,
         CASE WHEN regexp_full_match({_trim('rt_len_mil')}, '{_PLAIN}')
              THEN TRY_CAST({_trim('rt_len_mil')} AS DOUBLE) END AS route_length_miles,
         geometry
  FROM route_lines),
route_stats AS (
  SELECT t.route_id, t.service_type, t.jobs, t.residents, t.stop_count, l.route_name, l.route_length_miles,
         CASE WHEN l.route_length_miles IS NULL THEN NULL
              WHEN l.route_length_miles = 0 THEN CAST('inf' AS DOUBLE)
              ELSE t.stop_count / l.route_length_miles END AS stops_per_mile
  FROM route_totals t LEFT JOIN prepared_lines l ON t.route_id = l.route_id AND t.service_type = l.service_type)"""

ROUTE_STATS_SQL = f"WITH {ROUTE_STATS_CTE}\nSELECT * FROM route_stats"

ROUTE_REACH_SQL = f"""WITH {ROUTE_STATS_CTE}
SELECT route_id, service_type, route_name, stops_per_mile, residents + jobs AS residents_plus_jobs FROM route_stats"""

ROUTE_EFFICIENCY_SQL = f"""WITH {ROUTE_STATS_CTE}
SELECT route_id, service_type, route_length_miles, stop_count, stops_per_mile, 'residents' AS variable,
       residents AS value FROM route_stats
UNION ALL
SELECT route_id, service_type, route_length_miles, stop_count, stops_per_mile, 'jobs' AS variable,
       jobs AS value FROM route_stats"""

ROUTE_COVERAGE_ONCE_SQL = f"""WITH {STOP_TRACTS_200M_CTE},
tracts_once AS (
  SELECT route_id, service_type, sum(jobs) AS jobs, sum(residents) AS residents FROM (
    SELECT DISTINCT route_id, service_type, geoid, jobs, residents FROM stop_tracts_200m WHERE geoid IS NOT NULL)
  GROUP BY route_id, service_type),
stops_once AS (
  SELECT route_id, service_type, count(*) AS stop_count FROM (
    SELECT DISTINCT route_id, service_type, stop_name, lon, lat FROM stop_tracts_200m)
  GROUP BY route_id, service_type)
SELECT s.route_id, s.service_type, CAST(coalesce(t.jobs, 0) AS BIGINT) AS jobs,
       CAST(coalesce(t.residents, 0) AS BIGINT) AS residents, CAST(s.stop_count AS BIGINT) AS stop_count
FROM stops_once s LEFT JOIN tracts_once t ON s.route_id = t.route_id AND s.service_type = t.service_type"""

STOP_TRACTS_700M_CTE = STOP_ROUTES_CTE + "," + ALBERS_CENTROIDS_CTE + f""",
stop_routes_known AS (SELECT * FROM stop_routes WHERE route_id IS NOT NULL),
stop_routes_albers AS ({_albers_forward_sql('stop_routes_known', 'lon', 'lat', 'stop_name, route_id, service_type')}),
stop_tracts_700m AS (
  SELECT s.stop_name, s.route_id, c.geoid FROM stop_routes_albers s LEFT JOIN albers_centroids c
    ON (s.x - c.cx) * (s.x - c.cx) + (s.y - c.cy) * (s.y - c.cy) <= 490000.0)"""

STOP_TRACTS_700M_SQL = f"WITH {STOP_TRACTS_700M_CTE}\nSELECT * FROM stop_tracts_700m"

_INCIDENCE = "incidence AS (SELECT DISTINCT route_id, geoid FROM stop_tracts_700m WHERE geoid IS NOT NULL)"


def _coverage_sql(pairs: str, a: str, b: str, extra: str = "") -> str:
    return f"""
  SELECT p.*, CAST(count(i2.route_id) AS BIGINT) AS transit_connections,
         coalesce(array_to_string(list_sort(list(i2.route_id) FILTER (WHERE i2.route_id IS NOT NULL)), ', '), '')
           AS routes_served_by
  FROM {pairs} p
  LEFT JOIN incidence i1 ON i1.geoid = p.{a} AND p.{a} <> p.{b}
  LEFT JOIN incidence i2 ON i2.geoid = p.{b} AND i2.route_id = i1.route_id
  GROUP BY ALL"""


PAIR_CONNECTION_COUNT_SQL = f"""WITH {STOP_TRACTS_700M_CTE}, {_INCIDENCE},
pair AS (SELECT '93001000100' AS from_tract, '93001000300' AS to_tract),
cov AS ({_coverage_sql('pair', 'from_tract', 'to_tract')})
SELECT from_tract, to_tract, transit_connections FROM cov"""

PAIR_CONNECTION_ROUTES_SQL = f"""WITH {STOP_TRACTS_700M_CTE}, {_INCIDENCE},
pair AS (SELECT '93001000100' AS from_tract, '93001000300' AS to_tract),
cov AS ({_coverage_sql('pair', 'from_tract', 'to_tract')})
SELECT from_tract, to_tract, routes_served_by FROM cov"""

COVERAGE_CTE = (STOP_TRACTS_700M_CTE + "," + TRACT_FLOWS_CTE + f""", {_INCIDENCE},
top_coverage AS ({_coverage_sql('top_flows', 'h_tract', 'w_tract')}),
all_coverage AS ({_coverage_sql('(SELECT * FROM area_tract_flows WHERE h_tract <> w_tract)', 'h_tract', 'w_tract')})""")

COMMUTE_COVERAGE_SQL = f"WITH {COVERAGE_CTE}\nSELECT * FROM top_coverage"
ALL_FLOW_COVERAGE_SQL = f"WITH {COVERAGE_CTE}\nSELECT * FROM all_coverage"
UNSERVED_TOP_FLOWS_SQL = f"""WITH {COVERAGE_CTE}
SELECT h_tract, w_tract, commuters FROM top_coverage WHERE transit_connections = 0"""
COVERAGE_SHARE_BY_HOME_TRACT_SQL = f"""WITH {COVERAGE_CTE}
SELECT h_tract, CAST(sum(commuters) AS BIGINT) AS commuters,
       CAST(sum(CASE WHEN transit_connections > 0 THEN commuters ELSE 0 END) AS BIGINT) AS covered_commuters,
       CASE WHEN sum(commuters) <> 0
            THEN sum(CASE WHEN transit_connections > 0 THEN commuters ELSE 0 END) / sum(commuters) END
         AS covered_share
FROM all_coverage WHERE commuters IS NOT NULL GROUP BY h_tract"""

FLOW_COVERAGE_BY_DISTANCE_SQL = f"""WITH {COVERAGE_CTE},
located AS (
  SELECT a.commuters, a.transit_connections,
         sqrt((h.cx - w.cx) * (h.cx - w.cx) + (h.cy - w.cy) * (h.cy - w.cy)) / 1000.0 AS km
  FROM all_coverage a
  LEFT JOIN albers_centroids h ON h.geoid = a.h_tract
  LEFT JOIN albers_centroids w ON w.geoid = a.w_tract
  WHERE a.commuters IS NOT NULL),
banded AS (
  SELECT *, CASE WHEN km IS NULL THEN NULL WHEN km >= 20 THEN 4 WHEN km >= 10 THEN 3 WHEN km >= 5 THEN 2
                 WHEN km >= 2 THEN 1 ELSE 0 END AS band
  FROM located)
SELECT CAST([0.0, 2.0, 5.0, 10.0, 20.0][band + 1] AS DOUBLE) AS band_from_km,
       CAST([2.0, 5.0, 10.0, 20.0, NULL][band + 1] AS DOUBLE) AS band_to_km,
       CAST(count(*) AS BIGINT) AS flows, CAST(sum(commuters) AS BIGINT) AS commuters,
       CAST(sum(CASE WHEN transit_connections > 0 THEN commuters ELSE 0 END) AS BIGINT) AS covered_commuters,
       CASE WHEN sum(commuters) <> 0
            THEN sum(CASE WHEN transit_connections > 0 THEN commuters ELSE 0 END) / sum(commuters) END
         AS covered_share
FROM banded GROUP BY band"""

TRACT_FLOW_DISTANCE_PROFILE_SQL = f"""WITH {TRACT_FLOWS_CTE}, {ALBERS_CENTROIDS_CTE},
located AS (
  SELECT a.h_tract, a.commuters,
         sqrt((h.cx - w.cx) * (h.cx - w.cx) + (h.cy - w.cy) * (h.cy - w.cy)) / 1000.0 AS km
  FROM area_tract_flows a
  LEFT JOIN albers_centroids h ON h.geoid = a.h_tract
  LEFT JOIN albers_centroids w ON w.geoid = a.w_tract
  WHERE a.commuters IS NOT NULL),
banded AS (
  SELECT h_tract, commuters,
         CASE WHEN km IS NULL THEN NULL WHEN km >= 20 THEN 4 WHEN km >= 10 THEN 3 WHEN km >= 5 THEN 2
              WHEN km >= 2 THEN 1 ELSE 0 END AS band
  FROM located),
grouped AS (
  SELECT h_tract, band, CAST(count(*) AS BIGINT) AS flows, CAST(sum(commuters) AS BIGINT) AS commuters
  FROM banded GROUP BY h_tract, band),
tract_total AS (SELECT h_tract, sum(commuters) AS t FROM banded GROUP BY h_tract)
SELECT g.h_tract, CAST([0.0, 2.0, 5.0, 10.0, 20.0][g.band + 1] AS DOUBLE) AS band_from_km,
       CAST([2.0, 5.0, 10.0, 20.0, NULL][g.band + 1] AS DOUBLE) AS band_to_km, g.flows, g.commuters,
       CASE WHEN t.t <> 0 THEN g.commuters / t.t END AS tract_share
FROM grouped g JOIN tract_total t ON g.h_tract IS NOT DISTINCT FROM t.h_tract"""

FLOW_COVERAGE_BY_SERVICE_TYPE_SQL = f"""WITH {COVERAGE_CTE},
typed_incidence AS (
  SELECT DISTINCT s.route_id, s.service_type, c.geoid FROM stop_routes_albers s JOIN albers_centroids c
    ON (s.x - c.cx) * (s.x - c.cx) + (s.y - c.cy) * (s.y - c.cy) <= 490000.0),
flows AS (SELECT * FROM area_tract_flows WHERE h_tract <> w_tract AND commuters IS NOT NULL),
hits AS (
  SELECT DISTINCT f.h_tract, f.w_tract, f.commuters, i1.service_type
  FROM flows f JOIN typed_incidence i1 ON i1.geoid = f.h_tract
  JOIN incidence i2 ON i2.geoid = f.w_tract AND i2.route_id = i1.route_id),
total AS (SELECT sum(commuters) AS t FROM flows)
SELECT h.service_type, CAST(count(*) AS BIGINT) AS flows, CAST(sum(h.commuters) AS BIGINT) AS covered_commuters,
       CAST(max(total.t) AS BIGINT) AS all_commuters,
       CASE WHEN max(total.t) <> 0 THEN sum(h.commuters) / max(total.t) END AS covered_share
FROM hits h, total GROUP BY h.service_type"""

TRACT_TRANSIT_SERVICE_SQL = f"""WITH {STOP_TRACTS_700M_CTE}
SELECT s.geoid, CAST(count(DISTINCT m.route_id) AS BIGINT) AS route_count,
       CAST(count(DISTINCT m.stop_name) AS BIGINT) AS stop_count
FROM tract_shapes s LEFT JOIN stop_tracts_700m m ON m.geoid = s.geoid GROUP BY s.geoid"""

TRACT_EXTENT_SQL = """
SELECT substr(geoid, 1, 5) AS county, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
FROM (SELECT geoid, unnest(flatten(flatten(geometry.parts))) AS v FROM tract_shapes) GROUP BY 1"""

CORRIDOR_EXTENT_SQL = f"""WITH {ALBERS_SHAPES_CTE}
SELECT min(v.x) - 700 AS xmin, min(v.y) - 700 AS ymin, max(v.x) + 700 AS xmax, max(v.y) + 700 AS ymax
FROM (SELECT unnest(flatten(flatten(geometry.parts))) AS v FROM albers_shapes
      WHERE geoid IN ('93001000100', '93001000300'))"""


OD_CURRENT_UPSERT_SQL = f"""WITH {BLOCK_FLOWS_CTE}
SELECT b.h_geocode, b.w_geocode, l.md AS createdate, b.commuters
FROM block_flows b JOIN od_latest l ON b.h_geocode = l.h_geocode AND b.w_geocode = l.w_geocode"""

OD_STREAM_WORK_TOTALS_SQL = f"""WITH {BLOCK_FLOWS_CTE}
SELECT w_geocode, CASE WHEN count(*) = count(commuters) THEN CAST(sum(commuters) AS BIGINT) END AS commuters
FROM block_flows GROUP BY w_geocode"""


def _count_sql(col: str) -> str:
    value = f"CASE WHEN regexp_full_match({_trim(col)}, '{_NUMBER}') THEN TRY_CAST({_trim(col)} AS DOUBLE) END"
    return f"CASE WHEN ({value}) = floor({value}) THEN CAST({value} AS BIGINT) END"


OD_COUNT_REPAIR_SQL = f"""WITH {BLOCK_FLOWS_CTE},
summed AS (
  SELECT o.h_geocode, o.w_geocode, o.createdate, o.s000, {_count_sql('s000')} AS total,
         {' + '.join(_count_sql(c) for c in ('sa01', 'sa02', 'sa03'))} AS age_total,
         {' + '.join(_count_sql(c) for c in ('se01', 'se02', 'se03'))} AS earnings_total,
         {' + '.join(_count_sql(c) for c in ('si01', 'si02', 'si03'))} AS industry_total
  FROM od_rows o JOIN od_latest l
    ON o.h_geocode = l.h_geocode AND o.w_geocode = l.w_geocode AND o.createdate = l.md)
SELECT h_geocode, w_geocode, createdate, s000, age_total, earnings_total, industry_total,
       CASE WHEN age_total = earnings_total AND age_total = industry_total AND age_total >= 0 THEN age_total END AS repaired
FROM summed
WHERE total IS NULL OR total <> age_total OR total <> earnings_total OR total <> industry_total"""

BLOCK_FLOWS_BY_SIZE_SQL = f"""WITH {BLOCK_FLOWS_CTE}
SELECT row_number() OVER by_size AS position, h_geocode, w_geocode, commuters,
       CAST(coalesce(sum(commuters) OVER by_size, 0) AS BIGINT) AS running_commuters
FROM block_flows
WINDOW by_size AS (ORDER BY commuters DESC NULLS LAST, h_geocode, w_geocode ROWS UNBOUNDED PRECEDING)"""


def all_queries() -> dict[str, str]:
    """Reference SQL of every query that has one, by query name."""
    return {
        "block_flows": BLOCK_FLOWS_SQL,
        "od_count_quarantine": OD_COUNT_QUARANTINE_SQL,
        "od_count_repair": OD_COUNT_REPAIR_SQL,
        "block_flows_by_size": BLOCK_FLOWS_BY_SIZE_SQL,
        "tract_flows": TRACT_FLOWS_SQL,
        "area_tract_flows": AREA_TRACT_FLOWS_SQL,
        "tract_residents": TRACT_RESIDENTS_SQL,
        "tract_jobs": TRACT_JOBS_SQL,
        "census_tracts_wide": CENSUS_TRACTS_WIDE_SQL,
        "tract_profile": TRACT_PROFILE_SQL,
        "tract_centroids": TRACT_CENTROIDS_SQL,
        "top_flows": TOP_FLOWS_SQL,
        "unmapped_blocks": UNMAPPED_BLOCKS_SQL,
        "prepare_stops": PREPARE_STOPS_SQL,
        "busiest_stops": BUSIEST_STOPS_SQL,
        "stops_to_albers": STOPS_TO_ALBERS_SQL,
        "service_types": SERVICE_TYPES_SQL,
        "service_type_legend": SERVICE_TYPE_LEGEND_SQL,
        "route_pattern_lines": ROUTE_PATTERN_LINES_SQL,
        "stop_routes": STOP_ROUTES_SQL,
        "routes_without_lines": ROUTES_WITHOUT_LINES_SQL,
        "stop_route_count_mismatch": STOP_ROUTE_COUNT_MISMATCH_SQL,
        "tract_centroids_albers": TRACT_CENTROIDS_ALBERS_SQL,
        "stop_tracts_200m": STOP_TRACTS_200M_SQL,
        "route_stats": ROUTE_STATS_SQL,
        "route_reach": ROUTE_REACH_SQL,
        "route_efficiency": ROUTE_EFFICIENCY_SQL,
        "route_coverage_once": ROUTE_COVERAGE_ONCE_SQL,
        "stop_tracts_700m": STOP_TRACTS_700M_SQL,
        "pair_connection_count": PAIR_CONNECTION_COUNT_SQL,
        "pair_connection_routes": PAIR_CONNECTION_ROUTES_SQL,
        "commute_coverage": COMMUTE_COVERAGE_SQL,
        "all_flow_coverage": ALL_FLOW_COVERAGE_SQL,
        "unserved_top_flows": UNSERVED_TOP_FLOWS_SQL,
        "coverage_share_by_home_tract": COVERAGE_SHARE_BY_HOME_TRACT_SQL,
        "flow_coverage_by_distance": FLOW_COVERAGE_BY_DISTANCE_SQL,
        "tract_flow_distance_profile": TRACT_FLOW_DISTANCE_PROFILE_SQL,
        "flow_coverage_by_service_type": FLOW_COVERAGE_BY_SERVICE_TYPE_SQL,
        "tract_transit_service": TRACT_TRANSIT_SERVICE_SQL,
        "tract_extent": TRACT_EXTENT_SQL,
        "od_current_upsert": OD_CURRENT_UPSERT_SQL,
        "od_stream_work_totals": OD_STREAM_WORK_TOTALS_SQL,
        "corridor_extent": CORRIDOR_EXTENT_SQL,
    }
