"""Mixing the sources of a corpus to target weights, by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .rows import joinable, word_count


def ranked_weights(sources: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", place % cycle + 1)


def targets(sources: DataFrame, most: float = 3.0, source: str = "source") -> DataFrame:
    """Adds ``target``: the total of ``source_size`` shared by ``weight``, at most ``most`` times a source's own size.

    What a source can't take is shared among the others by weight, until none is above its limit.  All open sources end
    at one level (target / weight).  With the sources in the order in which they reach their limits, that level is the
    largest of what would be left for each one and those after it.  The table has one row for each source.
    """
    full = F.lit(most) * F.col("source_size")
    order = Window.orderBy(full / F.col("weight"), F.col(source).asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("_level", (F.sum("source_size").over(everything) - before) / after)
            .withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(full, F.col("weight") * F.col("_level"))).drop("_level"))


def _chance(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1 that depends on the seed and the row's values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def with_copies(docs: DataFrame, weigh=ranked_weights, most: float = 3.0, seed: int = 17, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """Adds ``size`` (words), ``source_size``, ``target`` and ``copies`` to the columns of ``docs``.

    A source's rate is its target divided by its size.  Each document gets floor(rate) copies, and one more with the
    rate's fraction as its probability, drawn from a hash of the seed and the row, so reruns agree.  Empty documents
    take no words and keep one copy if their whole source is empty.  A null source is a source of its own.  Columns of
    ``docs`` named like the added ones are replaced.
    """
    added = {"size", "source_size", "target", "copies"} - {key, text, source}
    docs = docs.select(*(name for name in docs.columns if name not in added)).withColumn("size", word_count(text))
    sources = docs.groupBy(source).agg(F.sum("size").alias("source_size"))
    shares = joinable(targets(weigh(sources, source), most, source).withColumnRenamed(source, "_source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    whole = F.floor(rate)
    return (docs.join(shares, F.col(source).eqNullSafe(F.col("_source")))
            .withColumn("copies", (whole + (_chance(seed, key, text) < rate - whole).cast("int")).cast("int"))
            .drop("_source", "weight"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it has copies."""
    rows = with_copies(docs, **options).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return rows.select(*docs.columns)
