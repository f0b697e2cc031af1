"""Tables in order, with positions and running totals, without a single task that sees every row.

Rows are dealt into ranges of the order and sorted within them.  Each range reports its number of rows and its sum, and the
totals of the ranges before it turn its own positions into positions in the table.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks get this module's functions with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_positions(rows: DataFrame, order: list[Column], amount: str, position: str = "position",
                   running: str = "running", ranges: int | None = None) -> DataFrame:
    """The rows in ``order``, each with its position from 1 and the sum of ``amount`` up to it; nulls add nothing.

    ``amount`` is a whole number.  Partitions follow each other in order, so files written from the result do as well.
    Without ``ranges``, small neighbouring ones are merged.  The order should tell rows apart, or a large group of equal ones stays in one range.  The sorted rows are saved in
    the checkpoint folder, so a repeated task finds them as they were.
    """
    placed = rows.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order).checkpoint()
    # One row for each range.
    ranges = (placed.groupBy(F.spark_partition_id().alias("range"))
              .agg(F.count("*").alias("rows"), F.coalesce(F.sum(amount), F.lit(0)).alias("total")).orderBy("range").collect())
    numbers = [row["range"] for row in ranges]
    before = {number: (count, total) for number, count, total in zip(
        numbers, accumulate((row["rows"] for row in ranges), initial=0), accumulate((row["total"] for row in ranges), initial=0))}
    schema = T.StructType([T.StructField(position, T.LongType()), *rows.schema.fields, T.StructField(running, T.LongType())])
    at = rows.columns.index(amount)

    def run(batches):
        count, total = before.get(TaskContext.get().partitionId(), (0, 0))
        for batch in batches:
            sums = total + np.cumsum(batch.column(at).cast(pa.int64()).fill_null(0).to_numpy())
            places = np.arange(count + 1, count + 1 + len(batch))
            yield pa.RecordBatch.from_arrays([pa.array(places), *batch.columns, pa.array(sums)], schema.names)
            count, total = count + len(batch), int(sums[-1]) if len(batch) else total

    return placed.mapInArrow(run, schema)
