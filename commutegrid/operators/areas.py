"""Points and lines in polygons, as equi-joins on grid cells.

Coordinates are planar; edges are straight between vertices.  Every part of a MultiPolygon is matched on its own, and holes
are outside.  A point on an edge that two polygons share belongs to one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Side of the cells in which lines meet edges, in degrees: about a kilometre.
EDGE_CELL = 0.01


def _steps(path: Column) -> Column:
    """The straight steps of a path, each as its start ``a`` and end ``b``."""
    count = F.greatest(F.size(path) - 1, F.lit(0))
    return F.zip_with(F.slice(path, 1, count), F.slice(path, 2, count), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _upward(step: Column) -> Column:
    """The step from its lower to its upper end, so that polygons on both sides see the same numbers."""
    ends = [F.struct(step[end]["y"].alias("y"), step[end]["x"].alias("x")) for end in "ab"]
    low, high = F.least(*ends), F.greatest(*ends)
    return F.struct(low["y"].alias("y0"), low["x"].alias("x0"), high["y"].alias("y1"), high["x"].alias("x1"))


def with_areas(points: DataFrame, x: str, y: str, areas: DataFrame, key: str, geometry: str, name: str) -> DataFrame:
    """Each distinct row of ``points`` with ``name``, the sorted keys of all areas that hold its point; often one or none.

    A part of an area lies in cells at least as wide as itself, so it has four at most, and a point looks up one cell of
    each width in use.  Widths are powers of two, so there are few.  A point in a part crosses its edges an odd number of
    times on its way east.
    """
    parts = areas.select(F.col(key).alias("_key"), F.explode(F.col(geometry)["parts"]).alias("_part"))
    edges = F.filter(F.transform(F.flatten(F.transform("_part", _steps)), _upward), lambda e: e["y0"] < e["y1"])
    bounds = [fn(F.flatten("_part")[axis]).alias(f"_{end}{axis}")
              for end, fn in (("low", F.array_min), ("high", F.array_max)) for axis in "xy"]
    parts = parts.select("_key", edges.alias("_edges"), *bounds)
    width = F.greatest(F.col("_highx") - F.col("_lowx"), F.col("_highy") - F.col("_lowy"), F.lit(2.0**-20))
    parts = parts.withColumn("_width", F.pow(F.lit(2.0), F.ceil(F.log2(width)))).dropna(subset=["_width"])
    widths = [row[0] for row in parts.select("_width").distinct().collect()]
    for axis in "xy":
        cells = F.sequence(F.floor(F.col(f"_low{axis}") / F.col("_width")), F.floor(F.col(f"_high{axis}") / F.col("_width")))
        parts = parts.withColumn(f"_cell{axis}", F.explode(cells))
    looked = points.withColumn("_width", F.explode(F.array(*map(F.lit, widths or [1.0]))))
    looked = looked.withColumns({"_cellx": F.floor(F.col(x) / F.col("_width")), "_celly": F.floor(F.col(y) / F.col("_width"))})
    crossed = F.filter("_edges", lambda e: (e["y0"] <= F.col(y)) & (F.col(y) < e["y1"]) & (
        F.col(x) < e["x0"] + (F.col(y) - e["y0"]) * ((e["x1"] - e["x0"]) / (e["y1"] - e["y0"]))))
    near = F.col(x).between(F.col("_lowx"), F.col("_highx")) & F.col(y).between(F.col("_lowy"), F.col("_highy"))
    held = F.when(near, F.when(F.size(crossed) % 2 == 1, F.col("_key")))
    return (looked.join(parts, ["_width", "_cellx", "_celly"], "left").select(*points.columns, held.alias("_key"))
            .groupBy(*points.columns).agg(F.array_sort(F.collect_set("_key")).alias(name)))


def _pieces(steps: DataFrame, columns: list[str], side: float) -> DataFrame:
    """Steps (``ax``, ``ay``, ``bx``, ``by``) cut into equal pieces no longer than ``side`` along either axis."""
    across, up = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    count = F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(across), F.abs(up)) / side).cast("int"))
    cut = steps.withColumn("_n", count).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    # The last piece ends exactly where the step does.
    at = [F.col("_i") / F.col("_n"), (F.col("_i") + 1) / F.col("_n")]
    ends = [F.when(part == 1, F.col(f"b{axis}")).otherwise(F.col(f"a{axis}") + length * part).alias(f"{end}{axis}")
            for end, part in zip("ab", at) for axis, length in (("x", across), ("y", up))]
    return cut.select(*columns, *ends)


def _in_cells(pieces: DataFrame, side: float) -> DataFrame:
    """A copy of each piece for each cell that its box touches; four at most."""
    for axis in "xy":
        ends = [F.floor(fn(f"a{axis}", f"b{axis}") / side) for fn in (F.least, F.greatest)]
        pieces = pieces.withColumn(f"_cell{axis}", F.explode(F.sequence(*ends)))
    return pieces


def cut_at_edges(lines: DataFrame, key: str, geometry: str, areas: DataFrame, area_geometry: str,
                 side: float = EDGE_CELL) -> DataFrame:
    """The lines' steps cut wherever they cross an edge of an area, so that each piece lies in the same areas throughout.

    Returns ``key``, the ends ``ax``, ``ay``, ``bx``, ``by`` and ``times``, how often the lines of the key run there in this
    direction.  Lines and edges are cut to cell size first and meet only in their own cells.  An edge that two areas share
    is compared once.
    """
    ends = ["ax", "ay", "bx", "by"]
    steps = (lines.select(key, F.explode(F.flatten(F.transform(F.flatten(F.col(geometry)["parts"]), _steps))).alias("_s"))
             .select(key, *(F.col(f"_s.{end}.{axis}").alias(end + axis) for end in "ab" for axis in "xy")))
    pieces = _pieces(steps, [key], side).groupBy(key, *ends).agg(F.count("*").alias("times"))
    rings = F.flatten(F.col(area_geometry)["parts"])
    edges = (areas.select(F.explode(F.transform(F.flatten(F.transform(rings, _steps)), _upward)).alias("_e"))
             .select(F.col("_e.x0").alias("ax"), F.col("_e.y0").alias("ay"), F.col("_e.x1").alias("bx"), F.col("_e.y1").alias("by")).distinct())
    edges = _in_cells(_pieces(edges, [], side), side).withColumnsRenamed({end: f"_{end}" for end in ends})

    across, up, edge_across, edge_up = (F.col(b) - F.col(a) for a, b in (("ax", "bx"), ("ay", "by"), ("_ax", "_bx"), ("_ay", "_by")))
    away_x, away_y = F.col("_ax") - F.col("ax"), F.col("_ay") - F.col("ay")
    turn = across * edge_up - up * edge_across
    along = F.when(turn != 0, (away_x * edge_up - away_y * edge_across) / turn)
    on_edge = F.when(turn != 0, (away_x * up - away_y * across) / turn)
    # A cut too many does no harm, so edges reach a little further than their ends.
    cut = F.when((along > 0) & (along < 1) & on_edge.between(-1e-9, 1 + 1e-9), along)
    met = (_in_cells(pieces, side).join(edges, ["_cellx", "_celly"], "left")
           .groupBy(key, *ends, "times").agg(F.collect_set(cut).alias("_cuts")))
    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), "_cuts"))
    between = F.explode(F.zip_with(F.slice("_all", 1, F.size("_all") - 1), F.slice("_all", 2, F.size("_all") - 1),
                                   lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("_t")
    return met.withColumn("_all", cuts).select(key, "times", *ends, between).select(
        key, "times", *((F.col(f"a{axis}") + (F.col(f"b{axis}") - F.col(f"a{axis}")) * F.col(f"_t.{end}")).alias(end + axis)
                        for end in "ab" for axis in "xy"))
