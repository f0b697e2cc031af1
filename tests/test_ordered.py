"""Stored order, positions and running totals of flows, with ties over the borders of ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from commutegrid.plans.flows import stored_by_size

FLOWS = "h string, w string, commuters bigint"


def plain(rows):
    ordered = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), (r[0] is None, r[0] or ""), (r[1] is None, r[1] or "")))
    found, total = [], 0
    for position, (h, w, commuters) in enumerate(ordered, 1):
        total += commuters or 0
        found.append((position, h, w, commuters, total))
    return found


@pytest.mark.parametrize("count", [0, 1, 900])
def test_files_hold_the_rows_in_order(spark, tmp_path, count):
    """Most flows have one commuter, so equal counts fill several files."""
    draw = random.Random(count)
    rows = [(f"h{at % 30:02}" if at % 50 else None, f"w{at // 30:02}", draw.choice([1, 1, 1, 1, 2, 7, 0, -1, None])) for at in range(count)]
    path = str(tmp_path / "flows")
    flows = spark.createDataFrame(draw.sample(rows, len(rows)), FLOWS).repartition(5)
    stored_by_size(flows, path, ranges=7)
    found = spark.read.parquet(path) if count else spark.createDataFrame([], "position long")
    assert sorted(map(tuple, found.collect())) == plain(rows)
    files = sorted((tmp_path / "flows").glob("*.parquet"))
    in_turn = [r.position for file in files for r in spark.read.parquet(str(file)).select("position").collect()]
    assert in_turn == list(range(1, count + 1))
    assert count < 900 or len(files) > 3


def test_order_is_the_tables_own(spark, tmp_path):
    flows = spark.createDataFrame([("b", "é", 1), ("b", "z", 1), ("B", "a", 1)], FLOWS)
    stored_by_size(flows, str(tmp_path / "flows"))
    assert [r.w for r in spark.read.parquet(str(tmp_path / "flows")).orderBy(F.col("position")).collect()] == ["a", "z", "é"]
