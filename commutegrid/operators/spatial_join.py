"""Within-distance joins as equi-joins on grid cells.

A bare distance predicate plans as a nested-loop join that compares every pair.
Here both sides are binned into cubic (or square) cells whose side is at least
the search distance.  The right side -- the side the caller expects to be
smaller -- is copied into the 3^k neighbouring cells of its own cell; the left
side keeps exactly one cell.  The join is then a hash or sort-merge equi-join on
the cell index with the exact distance test as an extra condition, so

* every pair within the distance meets in exactly one cell (no pair repeats,
  so a left join needs no repair), and
* adaptive execution sees an ordinary equi-join: it broadcasts the right side
  when its measured size is small and splits skewed cells (a dense downtown)
  when it is not.

Longitude/latitude points are compared by the straight-line distance between
their Earth-centred coordinates on the WGS84 ellipsoid, which equals the
geodesic distance to far below a millimetre at the radii used here, and needs no
special case at the poles or the antimeridian.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import crs as crs_mod

_HELPER = "__sj_"


def _offsets(dims: int) -> Column:
    """The 3^dims cell offsets in {-1, 0, 1}^dims, as one array literal of bigint arrays."""
    combos = itertools.product((-1, 0, 1), repeat=dims)
    return F.expr("array(" + ", ".join("array(" + ", ".join(f"{v}L" for v in c) + ")" for c in combos) + ")")


def _bin_once(df: DataFrame, carried: list[str], binned: list[str], cell: float, names: list[str]) -> DataFrame:
    """Add the cell index of ``binned`` coordinates as ``names``.

    The ``carried`` columns (those the join condition reads) and the cells pass
    through a generator.  A join condition implies NOT NULL filters on them,
    and the optimizer pushes such filters down through projections by copying
    the defining formula (a map projection, a polygon centroid) into them.  A
    filter on generator output stays above the generator, so every formula is
    computed once.
    """
    rest = [c for c in df.columns if c not in carried]
    fields = [F.col(c).alias(c) for c in carried] + [
        F.floor(F.col(b) / cell).cast("long").alias(n) for b, n in zip(binned, names)]
    return df.select(*rest, F.inline(F.array(F.struct(*fields)))).select(*df.columns, *names)


def _bin_with_neighbours(df: DataFrame, carried: list[str], binned: list[str], cell: float,
                         names: list[str]) -> DataFrame:
    """One copy of each row per neighbouring cell (3^k of them), through a generator as in ``_bin_once``."""
    base = df.withColumns({f"{n}_base": F.floor(F.col(b) / cell).cast("long") for b, n in zip(binned, names)})
    rest = [c for c in df.columns if c not in carried]
    copies = F.transform(_offsets(len(binned)), lambda o: F.struct(
        *[F.col(c).alias(c) for c in carried],
        *[(F.col(f"{n}_base") + o[i]).alias(n) for i, n in enumerate(names)]))
    return base.select(*rest, F.inline(copies)).select(*df.columns, *names)


def within_distance_join(left: DataFrame, right: DataFrame, left_coords: list[str], right_coords: list[str],
                         distance: float, how: str = "left", cell_size: float | None = None,
                         distance_col: str | None = None) -> DataFrame:
    """Join rows whose coordinates lie within ``distance`` (inclusive, Euclidean).

    ``left_coords`` and ``right_coords`` name 2 or 3 coordinate columns; the
    names must not clash between the sides.  ``how`` is ``"inner"`` or
    ``"left"`` (unmatched left rows keep NULL right columns).  The output has
    the columns of both sides, plus ``distance_col`` when given.
    """
    if len(left_coords) != len(right_coords) or len(left_coords) not in (2, 3):
        raise ValueError("give two or three coordinate columns per side")
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    dims = len(left_coords)
    cell = float(cell_size) if cell_size else max(float(distance), 1e-6)
    if cell < distance:
        raise ValueError("cell size must be at least the distance")

    lcells = [f"{_HELPER}l{i}" for i in range(dims)]
    rcells = [f"{_HELPER}r{i}" for i in range(dims)]

    lhs = _bin_once(left, left_coords, left_coords, cell, lcells)
    rhs = _bin_with_neighbours(right, right_coords, right_coords, cell, rcells)

    sq = None
    for lc, rc in zip(left_coords, right_coords):
        d = F.col(lc) - F.col(rc)
        sq = d * d if sq is None else sq + d * d
    cond = [F.col(a) == F.col(b) for a, b in zip(lcells, rcells)] + [sq <= float(distance) ** 2]
    out = lhs.join(rhs, on=cond, how=how).drop(*lcells, *rcells)
    if distance_col:
        out = out.withColumn(distance_col, F.sqrt(sq))
    return out


def with_earth_xyz(df: DataFrame, lon: str, lat: str, prefix: str) -> DataFrame:
    """Add Earth-centred coordinates ``{prefix}x, {prefix}y, {prefix}z`` (metres)."""
    return crs_mod.with_earth_xyz_columns(df, lon, lat, (f"{prefix}x", f"{prefix}y", f"{prefix}z"))


def geodesic_within_join(left: DataFrame, right: DataFrame, left_lonlat: tuple[str, str],
                         right_lonlat: tuple[str, str], distance_m: float, how: str = "left",
                         distance_col: str | None = None) -> DataFrame:
    """Within-distance join of longitude/latitude points on the WGS84 ellipsoid."""
    lp, rp = f"{_HELPER}le", f"{_HELPER}re"
    lhs = with_earth_xyz(left, *left_lonlat, prefix=lp)
    rhs = with_earth_xyz(right, *right_lonlat, prefix=rp)
    lcols = [f"{lp}{a}" for a in "xyz"]
    rcols = [f"{rp}{a}" for a in "xyz"]
    out = within_distance_join(lhs, rhs, lcols, rcols, distance_m, how=how, distance_col=distance_col)
    return out.drop(*lcols, *rcols)


def planar_within_join(left: DataFrame, right: DataFrame, left_xy: tuple[str, str], right_xy: tuple[str, str],
                       distance: float, how: str = "left") -> DataFrame:
    """Within-distance join of planar points (coordinates in the same projected system)."""
    return within_distance_join(left, right, list(left_xy), list(right_xy), distance, how=how)


def line_point_within_join(lines: DataFrame, points: DataFrame, geometry: str, point_xy: tuple[str, str],
                           distance: float, geodesic: bool, piece_length: float | None = None) -> DataFrame:
    """Pairs of (line row, point row) whose least distance to any segment is within ``distance``.

    Each segment is cut into pieces no longer than ``piece_length`` (100 m by
    default for geodesic lines, so a straight chord stays within 0.2 mm of the
    surface; ``distance`` for planar ones).  A piece is binned by its midpoint in
    cells of side ``distance + piece_length / 2``; points are copied into the
    neighbouring cells.  The exact point-to-segment distance decides, and pairs
    are made distinct, so a line near a point through many pieces gives one row.
    The output has all line columns except the geometry, and all point columns.
    Identical line rows collapse into one.
    """
    if piece_length is None:
        piece_length = min(float(distance), 100.0) if geodesic else max(float(distance), 1e-6)
    piece_length = max(piece_length, 1e-6)
    h = _HELPER
    attrs = [c for c in lines.columns if c != geometry]
    path = F.col(f"{h}path")
    segs = (lines
            .withColumn(f"{h}key", F.sha2(F.to_json(F.col(geometry)), 256))
            .withColumn(f"{h}path", F.explode(F.flatten(F.col(geometry)["parts"])))
            .withColumn(f"{h}seg", F.explode(F.zip_with(
                F.slice(path, 1, F.size(path) - 1), F.slice(path, 2, F.size(path) - 1),
                lambda a, b: F.struct(a.alias("a"), b.alias("b")))))
            .drop(geometry, f"{h}path"))
    segs = segs.withColumns({f"{h}ax": F.col(f"{h}seg.a.x"), f"{h}ay": F.col(f"{h}seg.a.y"),
                             f"{h}bx": F.col(f"{h}seg.b.x"), f"{h}by": F.col(f"{h}seg.b.y")}).drop(f"{h}seg")
    if geodesic:
        segs = with_earth_xyz(segs, f"{h}ax", f"{h}ay", f"{h}ae")
        segs = with_earth_xyz(segs, f"{h}bx", f"{h}by", f"{h}be")
        ends = [(f"{h}ae{c}", f"{h}be{c}") for c in "xyz"]
    else:
        ends = [(f"{h}ax", f"{h}bx"), (f"{h}ay", f"{h}by")]
    seg_len = F.sqrt(sum((F.col(p) - F.col(q)) ** 2 for p, q in ends))
    k = F.greatest(F.lit(1), F.ceil(seg_len / piece_length).cast("int"))
    pieces = (segs.withColumn(f"{h}k", k)
              .withColumn(f"{h}i", F.explode(F.sequence(F.lit(0), F.col(f"{h}k") - 1))))
    t0 = F.col(f"{h}i") / F.col(f"{h}k")
    t1 = (F.col(f"{h}i") + 1) / F.col(f"{h}k")
    ax, ay, bx, by = (F.col(f"{h}{c}") for c in ("ax", "ay", "bx", "by"))
    pieces = pieces.withColumns({f"{h}p0x": ax + (bx - ax) * t0, f"{h}p0y": ay + (by - ay) * t0,
                                 f"{h}p1x": ax + (bx - ax) * t1, f"{h}p1y": ay + (by - ay) * t1})
    if geodesic:
        dims = 3
        names_s = [f"{h}s{i}" for i in range(dims)]
        names_e = [f"{h}e{i}" for i in range(dims)]
        pieces = crs_mod.with_earth_xyz_columns(pieces, f"{h}p0x", f"{h}p0y", tuple(names_s))
        pieces = crs_mod.with_earth_xyz_columns(pieces, f"{h}p1x", f"{h}p1y", tuple(names_e))
    else:
        dims = 2
        names_s = [f"{h}s{i}" for i in range(dims)]
        names_e = [f"{h}e{i}" for i in range(dims)]
        pieces = pieces.withColumns({names_s[0]: F.col(f"{h}p0x"), names_s[1]: F.col(f"{h}p0y"),
                                     names_e[0]: F.col(f"{h}p1x"), names_e[1]: F.col(f"{h}p1y")})
    names_m = [f"{h}m{i}" for i in range(dims)]
    pieces = pieces.withColumns({m: (F.col(sn) + F.col(en)) / 2 for m, sn, en in zip(names_m, names_s, names_e)})
    pieces = pieces.select(*attrs, f"{h}key", *names_s, *names_e, *names_m)

    if geodesic:
        pts = with_earth_xyz(points, point_xy[0], point_xy[1], f"{h}p")
        pts = pts.withColumnsRenamed({f"{h}px": f"{h}p0", f"{h}py": f"{h}p1", f"{h}pz": f"{h}p2"})
    else:
        pts = points.withColumns({f"{h}p0": F.col(point_xy[0]), f"{h}p1": F.col(point_xy[1])})
    names_p = [f"{h}p{i}" for i in range(dims)]

    cell = float(distance) + piece_length / 2 + 1e-9
    lcells = [f"{h}lc{i}" for i in range(dims)]
    rcells = [f"{h}rc{i}" for i in range(dims)]
    lhs = _bin_once(pieces, names_s + names_e, names_m, cell, lcells)
    rhs = _bin_with_neighbours(pts, names_p, names_p, cell, rcells)

    # Exact distance from the point to the piece (clamped projection).
    dot_ab = None
    dot_ap = None
    for sn, en, pn in zip(names_s, names_e, names_p):
        ab = F.col(en) - F.col(sn)
        ap = F.col(pn) - F.col(sn)
        dot_ab = ab * ab if dot_ab is None else dot_ab + ab * ab
        dot_ap = ab * ap if dot_ap is None else dot_ap + ab * ap
    t = F.when(dot_ab > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot_ap / dot_ab))).otherwise(F.lit(0.0))
    sq = None
    for sn, en, pn in zip(names_s, names_e, names_p):
        d = F.col(pn) - (F.col(sn) + (F.col(en) - F.col(sn)) * t)
        sq = d * d if sq is None else sq + d * d
    cond = [F.col(x) == F.col(y) for x, y in zip(lcells, rcells)] + [sq <= float(distance) ** 2]
    helpers = lcells + rcells + names_s + names_e + names_m + names_p
    matched = lhs.join(rhs, on=cond, how="inner").drop(*helpers)
    return matched.dropDuplicates(attrs + [f"{h}key"] + points.columns).drop(f"{h}key")


def locate_points_on_lines(lines: DataFrame, points: DataFrame, geometry: str, line_key: list[str],
                           point_xy: tuple[str, str], point_key: list[str], match_on: list[str],
                           distance: float) -> DataFrame:
    """Position along each line of every point within ``distance`` of it (planar coordinates).

    Pairs are formed only between a line row and a point row equal on the
    ``match_on`` columns (present on both sides).  For each pair the nearest
    location on the line is found; ``measure`` is its distance from the line's
    start along the line (its paths taken in order, gaps between paths not
    counted) and ``offset`` its distance from the point.  When several
    locations are equally near, the one with the least measure is kept.  The
    output has ``line_key``, ``point_key``, ``measure`` and ``offset``.

    Segments are cut into pieces no longer than ``distance`` and binned by
    midpoint; points are copied into the neighbouring cells, so the join is an
    equi-join on (match columns, cell) and never pairs a point with the far
    parts of its line.  The along-line start of each segment is a running sum
    over the segments of one line, so one line's segments meet in one task.
    """
    h = _HELPER
    radius = max(float(distance), 1e-6)
    paths = F.flatten(F.col(geometry)["parts"])
    segments = F.flatten(F.transform(paths, lambda p: F.zip_with(
        F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1), lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))))
    segs = (lines.select(*line_key, *[c for c in match_on if c not in line_key],
                         F.posexplode(segments).alias(f"{h}i", f"{h}seg"))
            .select("*", f"{h}seg.*").drop(f"{h}seg"))
    seg_len = F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
    before = Window.partitionBy(*line_key).orderBy(f"{h}i").rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.withColumn(f"{h}len", seg_len).withColumn(
        f"{h}m0", F.coalesce(F.sum(f"{h}len").over(before), F.lit(0.0)))
    k = F.greatest(F.lit(1), F.ceil(F.col(f"{h}len") / radius).cast("int"))
    pieces = segs.withColumn(f"{h}k", k).withColumn(f"{h}j", F.explode(F.sequence(F.lit(0), F.col(f"{h}k") - 1)))
    t0 = F.col(f"{h}j") / F.col(f"{h}k")
    t1 = (F.col(f"{h}j") + 1) / F.col(f"{h}k")
    ax, ay, bx, by = (F.col(c) for c in ("ax", "ay", "bx", "by"))
    pieces = pieces.select(
        *line_key, *[c for c in match_on if c not in line_key],
        (ax + (bx - ax) * t0).alias(f"{h}s0"), (ay + (by - ay) * t0).alias(f"{h}s1"),
        (ax + (bx - ax) * t1).alias(f"{h}e0"), (ay + (by - ay) * t1).alias(f"{h}e1"),
        (F.col(f"{h}m0") + F.col(f"{h}len") * t0).alias(f"{h}pm"))
    pieces = pieces.withColumns({f"{h}c0": (F.col(f"{h}s0") + F.col(f"{h}e0")) / 2,
                                 f"{h}c1": (F.col(f"{h}s1") + F.col(f"{h}e1")) / 2})
    cell = radius * 1.5 + 1e-9
    lcells, rcells = [f"{h}lc0", f"{h}lc1"], [f"{h}rc0", f"{h}rc1"]
    lhs = _bin_once(pieces, [f"{h}s0", f"{h}s1", f"{h}e0", f"{h}e1", f"{h}pm"], [f"{h}c0", f"{h}c1"], cell, lcells)
    pts = points.select(*match_on, *[c for c in point_key if c not in match_on],
                        F.col(point_xy[0]).alias(f"{h}p0"), F.col(point_xy[1]).alias(f"{h}p1"))
    rhs = _bin_with_neighbours(pts, [f"{h}p0", f"{h}p1"], [f"{h}p0", f"{h}p1"], cell, rcells)
    rhs = rhs.withColumnsRenamed({c: f"{h}r_{c}" for c in match_on})

    abx = F.col(f"{h}e0") - F.col(f"{h}s0")
    aby = F.col(f"{h}e1") - F.col(f"{h}s1")
    apx = F.col(f"{h}p0") - F.col(f"{h}s0")
    apy = F.col(f"{h}p1") - F.col(f"{h}s1")
    ab2 = abx * abx + aby * aby
    t = F.when(ab2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), (abx * apx + aby * apy) / ab2))).otherwise(0.0)
    dx = F.col(f"{h}p0") - (F.col(f"{h}s0") + abx * t)
    dy = F.col(f"{h}p1") - (F.col(f"{h}s1") + aby * t)
    cond = ([F.col(c) == F.col(f"{h}r_{c}") for c in match_on]
            + [F.col(a) == F.col(b) for a, b in zip(lcells, rcells)]
            + [dx * dx + dy * dy <= float(distance) ** 2])
    pairs = lhs.join(rhs, on=cond, how="inner").select(
        *line_key, *[c for c in point_key if c not in line_key],
        F.struct((dx * dx + dy * dy).alias("d2"), (F.col(f"{h}pm") + F.sqrt(ab2) * t).alias("measure")).alias(f"{h}b"))
    best = pairs.groupBy(*line_key, *[c for c in point_key if c not in line_key]).agg(F.min(f"{h}b").alias(f"{h}b"))
    return best.select(*line_key, *[c for c in point_key if c not in line_key],
                       F.col(f"{h}b.measure").alias("measure"), F.sqrt(F.col(f"{h}b.d2")).alias("offset"))


def buffer_points(x: Column, y: Column, radius: float, segments_per_quadrant: int = 30) -> Column:
    """A closed polygon ring approximating a disc of ``radius`` round (x, y) (planar)."""
    n = 4 * segments_per_quadrant
    step = 2 * math.pi / n
    # The last vertex repeats the first exactly, so the ring is closed.
    ring = F.transform(F.sequence(F.lit(0), F.lit(n)), lambda i: F.struct(
        (x + F.cos(F.when(i < n, i).otherwise(0) * step) * radius).alias("x"),
        (y + F.sin(F.when(i < n, i).otherwise(0) * step) * radius).alias("y")))
    return F.struct(F.lit("Polygon").alias("kind"), F.array(F.array(ring)).alias("parts"))
