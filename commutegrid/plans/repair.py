"""Recovering unreadable or wrong job totals from the same row's counts by group.

A row's jobs are split three ways: by age, by earnings and by industry.  Each split should add up to the row's total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import parse_count
from .upsert import merge_rows

SPLITS = {"age_total": ("sa01", "sa02", "sa03"), "earnings_total": ("se01", "se02", "se03"), "industry_total": ("si01", "si02", "si03")}


def checked_counts(od: DataFrame) -> DataFrame:
    """The commuting rows that count, each with its three split totals, ``wrong`` and ``repaired``.

    A split's total is null if any of its counts can't be read.  A row is wrong if its own total can't be read or differs
    from a split.  It is repaired if the three splits agree on a number that isn't negative.
    """
    totals = {name: reduce(F.try_add, (parse_count(F.col(part)) for part in parts)) for name, parts in SPLITS.items()}
    rows = merge_rows(None, od).withColumns(totals | {"count": parse_count(F.col("s000"))})
    differs = reduce(lambda a, b: a | b, (F.coalesce(F.col(name) != F.col("count"), F.lit(False)) for name in SPLITS))
    agreed = (F.col("age_total") == F.col("earnings_total")) & (F.col("age_total") == F.col("industry_total")) & (F.col("age_total") >= 0)
    wrong = F.col("count").isNull() | differs
    return rows.withColumns({"wrong": wrong, "repaired": F.when(wrong & agreed, F.col("age_total"))})


def repaired_rows(checked: DataFrame) -> DataFrame:
    """The rows with repaired totals in place of the wrong ones; other totals stay as they are."""
    return checked.withColumn("s000", F.coalesce(F.col("repaired").cast("string"), "s000"))
