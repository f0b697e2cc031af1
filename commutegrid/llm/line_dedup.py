"""Removing lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import joinable


def _blank(line: Column) -> Column:
    return ~line.rlike("[^\\x20\\x09-\\x0D]")


def boilerplate(docs: DataFrame, ratio: float, least: int, site: str = "source", text: str = "text") -> DataFrame:
    """For each site: ``lines``, the hashes of the lines that over ``ratio`` of its pages contain, ``least`` at least.

    A page counts a line once.  Equal pages of several lines count as one page, so that copies of a page don't make its
    own text boilerplate.  A site has at most (lines of a page on average) / ``ratio`` such lines, so the list stays
    short however large the site is.
    """
    several = F.instr(F.trim(F.col(text), F.lit("\n")), "\n") > 0
    docs = docs.select(site, text, F.when(several, F.xxhash64(text)).alias("_page"))
    count = F.count_distinct("_page") + F.count_if(F.col("_page").isNull())
    pages = docs.groupBy(site).agg(count.alias("pages"))
    lines = (docs.select(site, "_page", F.explode(F.array_distinct(F.split(text, "\n"))).alias("line"))
             .where(~_blank(F.col("line"))).groupBy(site, F.xxhash64("line").alias("line")).agg(count.alias("on")))
    pages = pages.withColumnRenamed(site, "_site")
    common = (lines.where(F.col("on") >= least).join(pages, F.col(site).eqNullSafe(F.col("_site")))
              .where(F.col("on") > ratio * F.col("pages")))
    return common.groupBy("_site").agg(F.collect_list("line").alias("_common"))


def without_boilerplate(docs: DataFrame, ratio: float = 0.05, least: int = 2, site: str = "source",
                        text: str = "text") -> DataFrame:
    """The documents without their site's boilerplate lines, with ``n_lines`` and ``n_dropped``.

    Blank lines stay.  A document of boilerplate alone stays with an empty text, a null text stays null with no lines,
    and rows without a site form a site.  Columns of ``docs`` named like the added ones are replaced.
    """
    added = {"n_lines", "n_dropped"} - {site, text}
    docs = docs.select(*(name for name in docs.columns if name not in added))
    common = joinable(boilerplate(docs, ratio, least, site, text))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: _blank(line) | ~F.array_contains("_common", F.xxhash64(line)))
    return (docs.join(common, F.col(site).eqNullSafe(F.col("_site")), "left").drop("_site")
            .withColumn("_kept", F.when(F.col("_common").isNull(), lines).otherwise(kept))
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
            .withColumn("n_dropped", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")))
            .withColumn(text, F.array_join("_kept", "\n")).drop("_kept", "_common"))
