"""Reading tables and measuring whole texts in Arrow batches."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import shared_dir

# The six ASCII white-space characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
WORD = "[^\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def measured(frame: DataFrame, text: str, fields: str, measure: Callable[[str], tuple]) -> DataFrame:
    """Replaces the text column by the fields (DDL) that ``measure`` returns for each whole text.

    A null text is measured as an empty one.  The other columns pass through unchanged.  Rows travel in Arrow
    batches, whose bytes Spark bounds, so memory follows the longest text and not the number of rows.
    """
    added = T._parse_datatype_string(fields)
    kept = [name for name in frame.columns if name != text]
    result = T.StructType([frame.schema[name] for name in kept] + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches):
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            found = list(zip(*(measure(value or "") for value in texts), strict=True)) or [[]] * len(arrow)
            new = [pa.array(values, field.type) for values, field in zip(found, arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *new], [*kept, *arrow.names])

    return frame.select(*kept, text).mapInArrow(run, result)


def saved(frame: DataFrame) -> DataFrame:
    """Writes a narrow table to the shared checkpoint folder, so that several steps read it and none repeats it."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def joinable(frame: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A saved table to join with texts: sent to all tasks if it has few values, so that the texts needn't move.

    Entries of arrays count as values.  With more than ``most`` the join shuffles both sides, and adaptive execution
    splits large keys.
    """
    frame = saved(frame)
    arrays = [field.name for field in frame.schema if isinstance(field.dataType, T.ArrayType)]
    values = sum((F.greatest(F.size(name), F.lit(0)) for name in arrays), F.lit(len(frame.columns)).cast("long"))
    return F.broadcast(frame) if (frame.agg(F.sum(values)).first()[0] or 0) <= most else frame


def share_edge(share: float) -> int:
    """The 64-bit number below which a share of all hashes lies."""
    return int(share * 2**64) - 2**63


def drawn(share: float, *by: Column | str) -> Column:
    """Whether a row belongs to a share of all rows, drawn by a hash; even the smallest shares keep their size."""
    return F.lit(True) if share >= 1 else F.xxhash64(*by) < F.lit(share_edge(share))


def overlaps(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a start and end overlap any of the spans."""
    ordered = sorted(spans)
    starts, ends = [start for start, _ in ordered], list(accumulate((end for _, end in ordered), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    return test


def word_count(text) -> F.Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
