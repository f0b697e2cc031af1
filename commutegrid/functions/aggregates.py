"""Aggregate expressions with explicit missing-value rules.

Spark's ``sum`` skips NULLs.  The commuting roll-ups need a *strict* sum that is
missing as soon as one input is missing, and the route totals need a sum that
skips NULLs but gives 0 rather than NULL for an all-missing group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_sum(col: Column | str) -> Column:
    """Sum that is NULL if any input is NULL (partial-aggregation friendly)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count_if(c.isNull()) == 0, F.sum(c))


def sum_skip_nulls(col: Column | str) -> Column:
    """Sum that ignores NULLs and is 0 when there is nothing to add."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def null_count(col: Column | str) -> Column:
    """Number of NULL inputs; lets a strict sum be carried through several levels."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_if(c.isNull())
