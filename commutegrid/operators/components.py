"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, first: str, second: str) -> DataFrame:
    """For each linked node: ``node`` and ``root``, the smallest node that can be reached from it.

    Alternates two rewrites until nothing changes: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows.  Both keep the components and need a number of rounds that grows with the logarithm
    of the longest chain.  Each round is a grouped minimum and a join, so a node with very many links is combined
    before it is shuffled, and adaptive execution splits its side of the join.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
             .where("high <> low").distinct().checkpoint())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        larger = (both.join(least, "high").where("low > high")
                  .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        links = (larger.join(least, "high").select(ends, F.col("least").alias("low"))
                 .where("high <> low").distinct().checkpoint())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
