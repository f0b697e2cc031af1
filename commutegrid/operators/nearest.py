"""Nearest-match joins: for each point the closest of many others, however far.

Points and others are sorted into cubic cells of several sizes, each twice as wide as the next smaller one.  The search goes
from cells that hold everything down a size at a time, on both sides at once.  Two cells hold nothing further apart than
their farthest corners, so the least such distance bounds the nearest match of all points in a cell, and cells that lie
wholly beyond that bound are left out before they are opened.  Points of one smallest cell share the search and compare
only the few others that are left.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each size of cell is this many times the next smaller one.
STEP = 2
_HELPER = "_near_"


def nearest_join(points: DataFrame, others: DataFrame, coords: list[str], other_coords: list[str], key: str,
                 smallest: float = 500.0) -> DataFrame:
    """Each point with the nearest row of ``others``, and ``distance``, the straight line between them.

    ``coords`` and ``other_coords`` name the coordinate columns of each side in one plane or space; names must not clash.
    ``key`` names a column that no point lacks.  Of equally near rows the one with the least coordinates is taken, then the
    least in its other columns.  Points without coordinates, and all points if there are no others, are left out.  Cells have
    sides of ``smallest`` at least.
    """
    dims = range(len(coords))
    cells = [f"{_HELPER}{at}" for at in dims]
    known = others.dropna(subset=other_coords)
    # One row: where the others begin and how far they reach.
    reach = known.agg(*(F.min(name) for name in other_coords), *(F.max(name) for name in other_coords)).first()
    if reach[0] is None:
        return points.join(others, F.lit(False)).withColumn("distance", F.lit(0.0))
    starts = reach[:len(coords)]
    span = max(high - low for low, high in zip(starts, reach[len(coords):], strict=True))
    levels = max(1, ceil(log(max(span * 1.001, smallest) / smallest, STEP)))
    located = known.select("*", *(F.floor((F.col(name) - start) / smallest).alias(cell)
                                  for name, start, cell in zip(other_coords, starts, cells, strict=True)))
    occupied = located.select(*cells).distinct()

    boxes = [f"{name}box" for name in cells]
    placed = points.dropna(subset=[key, *coords]).select("*", *(
        F.floor((F.col(name) - start) / smallest).alias(box) for name, start, box in zip(coords, starts, boxes, strict=True)))
    # The search reads the cells with points once for each size.
    wanted = placed.select(*boxes).distinct().checkpoint()

    def sized(table: DataFrame, names: list[str], level: int) -> DataFrame:
        """The cells of a size, and the next larger ones that hold them as ``{name}up``."""
        wide = table.select(*(F.floor(F.col(name) / STEP**level).alias(f"{name}in") for name in names)).distinct()
        return wide.select("*", *(F.floor(F.col(f"{name}in") / STEP).alias(f"{name}up") for name in names))

    found = sized(wanted, boxes, levels).crossJoin(F.broadcast(sized(occupied, cells, levels)))
    found = found.select(*(F.col(f"{name}in").alias(name) for name in (*boxes, *cells)))
    for level in range(levels - 1, -1, -1):
        for table, names in ((wanted, boxes), (occupied, cells)):
            found = found.join(sized(table, names, level), [F.col(name) == F.col(f"{name}up") for name in names])
        found = found.select(*(F.col(f"{name}in").alias(name) for name in (*boxes, *cells)))
        # Distances are counted in sides of these cells.
        steps = [F.abs(F.col(box) - F.col(cell)) for box, cell in zip(boxes, cells, strict=True)]
        least = reduce(add, (F.greatest(step - 1, F.lit(0)) * F.greatest(step - 1, F.lit(0)) for step in steps))
        most = reduce(add, ((step + 1) * (step + 1) for step in steps))
        bound = F.min(most).over(Window.partitionBy(*boxes))
        found = found.select("*", (least <= bound).alias(f"{_HELPER}open")).where(f"{_HELPER}open").drop(f"{_HELPER}open")
    rest = [name for name in others.columns if name not in other_coords]
    near = found.join(located, cells).groupBy(*boxes).agg(F.collect_list(F.struct(*other_coords, *rest)).alias(f"{_HELPER}others"))

    def match(other: Column) -> Column:
        steps = [F.col(a) - other[b] for a, b in zip(coords, other_coords, strict=True)]
        apart = F.sqrt(reduce(add, (step * step for step in steps)))
        return F.struct(apart.alias("distance"), *(other[name].alias(name) for name in (*other_coords, *rest)))

    best = F.array_min(F.transform(f"{_HELPER}others", match)).alias(f"{_HELPER}best")
    return (placed.join(near, boxes).select(*points.columns, F.inline(F.array(best)))
            .select(*points.columns, *others.columns, "distance"))
