"""Merging newly delivered commuting rows into the current block-pair table.

The merge keeps, per (home block, work block), the distinct raw rows that
carry the pair's latest ``createdate``.  That state is enough to answer
exactly, whatever the order or grouping of deliveries:

* a later revision replaces the pair's rows, an equal date adds its new rows,
  an earlier date is ignored;
* a delivery merged twice changes nothing, because rows are compared whole;
* the current count of a pair is the sum over its kept rows, NULL if any of
  them is unreadable, which is exactly the block-flow rule.

Every step is keyed by block pair, so state and delivery meet in one shuffle
and a pair's rows never spread over tasks.

The stored state is cut into buckets by a hash of the pair.  A delivery reads and
writes only the buckets that its pairs fall into, into a folder of its own, and
ends with a list of where each bucket's rows are now.  A merge that breaks off
leaves no list, so the state before it stays valid.  The list also keeps a digest
of the rows that each delivery brought to a bucket; a bucket that gets the same
rows once more is left as it is.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.aggregates import null_count
from ..functions.parsing import parse_count
from ..sources.tables import LODES_OD_COLUMNS
from .flows import one_text

PAIR = ["h_geocode", "w_geocode"]
# Buckets of the stored state; one bucket's rows should fit the work of a task.
BUCKETS = 64
# A delivery of at most so many rows is small: every task gets a number for each of its pairs.
SMALL = 2_000_000
# A stored row: ``others`` is one text for the counts by group, which only tell rows apart.  The pair's first row has
# ``commuters``, the current count of the pair.
STATE_DDL = "h_geocode string, w_geocode string, createdate string, s000 string, others string, first boolean, commuters bigint"
RAW = ["h_geocode", "w_geocode", "createdate", "s000", "others"]


def merge_rows(state: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """New state: distinct raw rows of each pair's latest date over old state and delivery."""
    rows = delivery.select(*LODES_OD_COLUMNS)
    if state is not None:
        rows = state.select(*LODES_OD_COLUMNS).unionByName(rows)
    latest = F.max("createdate").over(Window.partitionBy(*PAIR))
    return (rows.repartition(*PAIR).dropDuplicates().withColumn("_latest", latest)
            .filter(F.col("createdate") == F.col("_latest")).drop("_latest"))


def _merged(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows of a new state, from ``RAW`` columns and ``bucket``; each bucket is sorted once, by one task.

    The sort starts with a number made from the pair, as block codes of one county begin alike and are slow to compare.
    """
    in_order = Window.partitionBy("bucket", "_pair", *PAIR).orderBy("createdate", "s000", "others")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeated = [F.col(name).eqNullSafe(F.lag(name).over(in_order)) for name in ("createdate", "s000", "others")]
    kept = (rows.repartitionById(buckets, "bucket").withColumn("_pair", F.xxhash64(*PAIR))
            .select("*", F.last("createdate").over(whole).alias("_latest"), reduce(and_, repeated).alias("_repeated"))
            .filter("createdate = _latest AND NOT _repeated").withColumn("_count", parse_count(F.col("s000"))))
    total = F.when(null_count("_count").over(whole) == 0, F.sum("_count").over(whole))
    first = F.row_number().over(in_order) == 1
    return kept.select(*RAW, first.alias("first"), F.when(first, total).alias("commuters"), "bucket")


def current_table(state: DataFrame) -> DataFrame:
    """One row per pair: latest ``createdate`` and the current commuter count."""
    counted = state.withColumn("_count", parse_count(F.col("s000")))
    agg = counted.groupBy(*PAIR).agg(F.max("createdate").alias("createdate"), F.sum("_count").alias("_sum"),
                                     null_count("_count").alias("_nulls"))
    return agg.select(*PAIR, "createdate",
                      F.when(F.col("_nulls") == 0, F.col("_sum")).cast("bigint").alias("commuters"))


def _buckets(spark: SparkSession, state_path: str | None) -> dict[int, Row]:
    """Of each bucket with rows: their ``path``, the ``merged`` digests, and the number of ``buckets`` in all."""
    return {row.bucket: row for row in spark.read.parquet(f"{state_path}/buckets").collect()} if state_path else {}


def state_rows(spark: SparkSession, state_path: str) -> DataFrame:
    """All rows of a stored state."""
    paths = [row.path for row in _buckets(spark, state_path).values()]
    return spark.read.schema(STATE_DDL).parquet(*paths) if paths else spark.createDataFrame([], STATE_DDL)


def stored_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The current table of a stored state, read as the merges left it."""
    return state_rows(spark, state_path).filter("first").select(*PAIR, "createdate", "commuters")


def _digest() -> Column:
    """A text for a group of rows, whatever their order: their number and the sums of 128 bits of hashes."""
    hashes = [F.xxhash64(*LODES_OD_COLUMNS), F.xxhash64(F.lit(1), *LODES_OD_COLUMNS)]
    # Half a hash at a time, so that sums stay in range.
    halves = [half for value in hashes for half in (F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return F.concat_ws(":", F.count("*"), *map(F.sum, halves))


def merge_delivery(spark: SparkSession, state_path: str | None, delivery: DataFrame, out_path: str,
                   buckets: int = BUCKETS, small: int = SMALL) -> str:
    """Merge one delivery into the state stored at ``state_path``; the new state is listed at ``out_path``.

    If the delivery has at most ``small`` rows, only stored rows of its own pairs are shuffled and sorted with it; the
    others are copied.

    Buckets without new rows keep their files, which the new state goes on using, so the folders of earlier
    merges must stay.  A state keeps the number of ``buckets`` that it began with.  Returns ``out_path``.
    """
    stored = _buckets(spark, state_path)
    buckets = next((row.buckets for row in stored.values()), buckets)
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int").alias("bucket")
    # One row with a short text for each bucket.
    counted = delivery.groupBy(bucket).agg(_digest().alias("digest"), F.count("*").alias("rows")).collect()
    brought = {row.bucket: row.digest for row in counted}
    merged = {number: row.merged for number, row in stored.items()}
    new = [number for number, digest in brought.items() if digest not in merged.get(number, [])]
    listed = {number: (number, row.path, row.merged, buckets) for number, row in stored.items()}
    if new:
        others = [name for name in LODES_OD_COLUMNS if name not in RAW]
        rows = delivery.select(*RAW[:-1], one_text(others).alias("others"), bucket)
        if len(new) < len(brought):
            rows = rows.filter(F.col("bucket").isin(new))
        before = [stored[number].path for number in new if number in stored]
        untouched = None
        if before:
            state = spark.read.schema(STATE_DDL).parquet(*before).select("*", bucket)
            if sum(row.rows for row in counted) <= small:
                # Other pairs with the same number are merged as well, which leaves them as they are.
                named = F.broadcast(rows.select(F.xxhash64(*PAIR).alias("_named")).distinct())
                is_named = F.xxhash64(*PAIR) == F.col("_named")
                untouched = state.join(named, is_named, "left_anti")
                state = state.join(named, is_named, "left_semi")
            rows = rows.unionByName(state.select(*RAW, "bucket"))
        merged_rows = _merged(rows, buckets)
        if untouched is not None:
            merged_rows = merged_rows.unionByName(untouched)
        merged_rows.write.partitionBy("bucket").parquet(f"{out_path}/rows")
        listed |= {number: (number, f"{out_path}/rows/bucket={number}", [*merged.get(number, []), brought[number]], buckets)
                   for number in new}
    table = spark.createDataFrame(sorted(listed.values()), "bucket int, path string, merged array<string>, buckets int")
    table.coalesce(1).write.parquet(f"{out_path}/buckets")
    return out_path
