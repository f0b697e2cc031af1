"""Groups of points that chains of short steps link."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components


def with_cluster(rows: DataFrame, x: str, y: str, distance: float, name: str) -> DataFrame:
    """Add ``name``, equal for rows whose points a chain of steps of at most ``distance`` links (planar coordinates).

    Points are sorted into cells so small that all points of a cell lie within the distance.  Cells are then linked
    instead of points, so many points in one place are one node.  Two cells are compared only if they are close, and
    only by their distinct points.  ``name`` holds a cell of the group; rows without a point share a null.  ``rows`` is
    read twice.
    """
    side = distance / sqrt(2)
    cell = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
                  F.struct(F.floor(F.col(x) / side).alias("i"), F.floor(F.col(y) / side).alias("j")))
    placed = rows.withColumn("_cell", cell)
    cells = placed.dropna(subset=["_cell"]).groupBy("_cell").agg(F.collect_set(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).alias("_points"))
    # Half of the cells around; the other half find this one.
    ahead = F.array(*(F.struct((F.col("_cell.i") + i).alias("i"), (F.col("_cell.j") + j).alias("j"))
                      for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)))
    others = cells.select(F.col("_cell").alias("_other"), F.col("_points").alias("_others"))
    close = F.exists("_points", lambda a: F.exists("_others", lambda b: (
        (a["x"] - b["x"]) ** 2 + (a["y"] - b["y"]) ** 2 <= float(distance) ** 2)))
    links = cells.withColumn("_other", F.explode(ahead)).join(others, "_other").filter(close)
    roots = components(links.select("_cell", "_other"), "_cell", "_other").select(F.col("node").alias("_cell"), F.col("root").alias("_root"))
    return placed.join(roots, "_cell", "left").select(*rows.columns, F.coalesce("_root", "_cell").alias(name))
