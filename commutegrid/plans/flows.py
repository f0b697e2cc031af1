"""Commuter flows: from raw block-to-block counts to tract flows and tract totals.

The commuting file is the largest input.  Its rows are shuffled by home block,
where repeats and revisions collapse and the home tract is looked up, then by
work block for the work tract, and the sums of each task once more by tract pair.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aggregates import null_count, strict_sum
from ..functions.geometry import with_centroid
from ..functions.parsing import parse_count, strip_space
from ..operators.ordered import with_positions
from ..session import more_partitions


def one_text(names: list[str]) -> F.Column:
    """One text for several text columns, equal only if all of them are, nulls included."""
    text = F.concat(*(part for name in names for part in (F.lit(","), F.col(name))))
    # With a comma in a value, or a null, parts could be mistaken for others.
    plain = reduce(and_, (~F.contains(F.col(name), F.lit(",")) for name in names))
    return F.when(plain, text).otherwise(F.concat(F.lit(",,"), F.to_json(F.array(*names))))


PAIR = ["_pair", "h_geocode", "w_geocode"]


def _current_rows(od: DataFrame, counts: tuple[str, ...], place: tuple[str, ...]) -> DataFrame:
    """The rows that count, with ``counts`` as numbers, null where unreadable.

    Exact repeated rows count once, and per (home block, work block) only the rows carrying the pair's latest
    ``createdate`` count.

    The rows are shuffled once, by ``place``, one or both ends of the pair, and sorted once.  The sort starts with a
    number made from the pair, as block codes of one county begin alike and are slow to compare.  A large file gets more
    tasks than the session's setting, so that each sorts its rows in memory.
    """
    more = more_partitions(od)
    values = [name for name in od.columns if name not in ("h_geocode", "w_geocode", "createdate")]
    # Numbers are narrower than their text, which is in ``_row`` already.
    rows = od.select("h_geocode", "w_geocode", "createdate", one_text(values).alias("_row"),
                     *(parse_count(F.col(name)).alias(name) for name in counts))
    rows = rows.repartition(*([more] if more else []), *place).withColumn("_pair", F.xxhash64("h_geocode", "w_geocode"))
    in_order = Window.partitionBy(*PAIR).orderBy("createdate", "_row")
    newest = F.last("createdate").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = [F.lag(name).over(in_order).alias(f"_{name}_before") for name in ("createdate", "_row")]
    return (rows.select("*", newest.alias("_newest"), *before)
            .filter("createdate <=> _newest AND NOT (createdate <=> _createdate_before AND _row <=> __row_before)")
            .select(*PAIR, "createdate", *counts))


def current_counts(od: DataFrame, counts: tuple[str, ...], place: tuple[str, ...] = ("h_geocode", "w_geocode")) -> DataFrame:
    """Per (home block, work block): the latest ``createdate``, the sum of each of ``counts``, and ``{count}_nulls``, how
    many of them are unreadable.

    Exact repeated rows count once, and per pair only the rows carrying the pair's latest ``createdate`` count.  The sums
    keep to the place and order of these rows, so they neither shuffle, sort nor build a hash table.
    """
    sums = [total for name in counts for total in (F.sum(name).alias(name), null_count(name).alias(f"{name}_nulls"))]
    # A text among the results lets Spark aggregate the rows as they are sorted.
    return (_current_rows(od, counts, place).groupBy(*PAIR)
            .agg(F.any_value("createdate").alias("createdate"), *sums).drop("_pair"))


def current_commuters(od: DataFrame) -> DataFrame:
    """Block flows in parts: the ``commuters`` of each raw row that counts, placed by home block.

    A pair with several such rows has several parts, one of them NULL if its count is unreadable.  Strict sums over tracts
    are the same as those of whole block flows, and the sums per pair are saved.
    """
    known = F.when(F.col("createdate").isNotNull(), F.col("s000"))
    return _current_rows(od, ("s000",), ("h_geocode",)).select("h_geocode", "w_geocode", known.alias("commuters"))


def block_flows(od: DataFrame, place: tuple[str, ...] = ("h_geocode", "w_geocode")) -> DataFrame:
    """One current commuter count per (home block, work block).

    Exact repeated rows count once; per pair only the rows carrying the pair's
    latest ``createdate`` count; ``commuters`` sums their parsed ``s000`` and is
    NULL if any counted row is unreadable.

    A pair holds only its own repeats and revisions, so no task receives a hot
    group even when one work block has a large share of all rows.  With the home
    block alone as ``place``, the flows can be joined by it without another
    shuffle; few people live in one block, so this spreads them as well.
    """
    return dated_block_flows(od, place).drop("createdate")


def dated_block_flows(od: DataFrame, place: tuple[str, ...] = ("h_geocode", "w_geocode")) -> DataFrame:
    """Block flows with the ``createdate`` of the rows that count."""
    # The date has to be used, or the last sums would go back to a hash table.
    known = F.when((F.col("s000_nulls") == 0) & F.col("createdate").isNotNull(), F.col("s000"))
    return current_counts(od, ("s000",), place).select("h_geocode", "w_geocode", "createdate", known.cast("bigint").alias("commuters"))


def od_count_quarantine(od: DataFrame) -> DataFrame:
    """Distinct raw commuting rows whose total count is not a readable whole number."""
    bad = od.filter(parse_count(F.col("s000")).isNull())
    return bad.dropDuplicates().select("h_geocode", "w_geocode", "s000", "createdate")


def _crosswalk(xwalk: DataFrame) -> DataFrame:
    return xwalk.select(F.col("tabblk2010").alias("_block"), F.col("trct").alias("_tract"))


def with_tracts(flows: DataFrame, crosswalk: DataFrame, how: str) -> DataFrame:
    """Block flows with ``h_tract`` and ``w_tract`` in place of their blocks.

    ``crosswalk`` has one row for each ``_block``, with its ``_tract``.  A task holds its share of the crosswalk in a hash
    table, so the many flows are never sorted, and adaptive execution can split a busy work block's flows among tasks.
    A tract that the flows have already isn't looked up again.
    """
    for end, tract in (("h_geocode", "h_tract"), ("w_geocode", "w_tract")):
        flows = (flows if tract in flows.columns else _with_tract(flows, crosswalk, how, end, tract)).drop(end)
    return flows


def _with_tract(flows: DataFrame, crosswalk: DataFrame, how: str, end: str, tract: str) -> DataFrame:
    places = crosswalk.hint("shuffle_hash")
    return flows.join(places, F.col(end) == F.col("_block"), how).drop("_block").withColumnRenamed("_tract", tract)


def with_home_tract(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Block flows with ``h_tract`` besides their blocks, NULL for a block with no crosswalk row."""
    return _with_tract(flows, _crosswalk(xwalk), "left", "h_geocode", "h_tract")


def _roll_up_to_tracts(flows: DataFrame, crosswalk: DataFrame, how: str) -> DataFrame:
    """Map both ends of block flows to tracts and sum strictly per tract pair."""
    return with_tracts(flows, crosswalk, how).groupBy("h_tract", "w_tract").agg(strict_sum("commuters").cast("bigint").alias("commuters"))


def area_crosswalk(xwalk: DataFrame, tracts: DataFrame) -> DataFrame:
    """The crosswalk's blocks in the study area (the tracts of ``tracts``)."""
    return _crosswalk(xwalk).join(tracts.select(F.col("geoid").alias("_tract")).distinct(), "_tract", "left_semi")


def tract_flows(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Home-tract by work-tract flows; a block with no crosswalk row has a NULL tract."""
    return _roll_up_to_tracts(flows, _crosswalk(xwalk), "left")


def area_tract_flows(flows: DataFrame, xwalk: DataFrame, tracts: DataFrame) -> DataFrame:
    """Tract flows with both ends inside the study area (the tracts of ``tracts``).

    The crosswalk is restricted to the area before it meets the flows, so blocks
    outside the area drop out at the first join instead of being rolled up.
    """
    return _roll_up_to_tracts(flows, area_crosswalk(xwalk, tracts), "inner")


def tract_residents(area_flows: DataFrame) -> DataFrame:
    """Area commuters by home tract (workers living there and working in the area)."""
    return (area_flows.groupBy(F.col("h_tract").alias("tract"))
            .agg(strict_sum("commuters").cast("bigint").alias("residents")))


def tract_jobs(area_flows: DataFrame) -> DataFrame:
    """Area commuters by work tract."""
    return (area_flows.groupBy(F.col("w_tract").alias("tract"))
            .agg(strict_sum("commuters").cast("bigint").alias("jobs")))


def tract_totals(area_flows: DataFrame) -> DataFrame:
    """Residents and jobs of every tract with a flow, from one pass over the flows.

    Each flow contributes to its home tract's residents and its work tract's
    jobs; both are strict sums, and NULL for a tract with no flow on that side.
    One aggregation (one shuffle) replaces two.
    """
    ends = area_flows.select(F.explode(F.array(
        F.struct(F.col("h_tract").alias("tract"), F.lit(True).alias("home"), F.col("commuters").alias("n")),
        F.struct(F.col("w_tract").alias("tract"), F.lit(False).alias("home"), F.col("commuters").alias("n")),
    )).alias("e")).select("e.*")

    def side(home: bool) -> F.Column:
        on_side = F.col("home") if home else ~F.col("home")
        total = F.sum(F.when(on_side, F.col("n")))
        nulls = F.count_if(on_side & F.col("n").isNull())
        return F.when(F.count_if(on_side) > 0, F.when(nulls == 0, total)).cast("bigint")

    return ends.groupBy("tract").agg(side(True).alias("residents"), side(False).alias("jobs"))


CENSUS_VARIABLES = ("TP001", "TP002", "HU001", "HU002")


def census_wide(census: DataFrame, variables=CENSUS_VARIABLES) -> DataFrame:
    """One row per geoid with the listed census variables as lower-case columns.

    Repeated (geoid, variable) rows are copies, so any one of them gives the value.
    """
    picked = census.filter(F.col("variable").isin(*variables))
    return picked.groupBy("geoid").agg(*[
        F.max(F.when(F.col("variable") == v, F.col("value"))).cast("bigint").alias(v.lower())
        for v in variables])


def census_tracts_wide(census: DataFrame, tracts: DataFrame, county: str = "93001") -> DataFrame:
    """One county's tracts with their census variables as columns."""
    in_county = tracts.filter(F.col("geoid").startswith(county)).select("geoid", "name")
    values = census_wide(census.filter(F.col("geoid").startswith(county)))
    return in_county.join(values, "geoid", "left")


PROFILE_COLUMNS = ["geoid", "name", "total_pop", "residents", "jobs"]


def tract_profile(tracts: DataFrame, census: DataFrame, area_flows: DataFrame,
                  keep_geometry: bool = False) -> DataFrame:
    """Every area tract with population, resident commuters and jobs (NULL where none)."""
    base = tracts.select("geoid", "name", *(["geometry"] if keep_geometry else []))
    pop = census_wide(census, ("TP001",)).select("geoid", F.col("tp001").alias("total_pop"))
    out = (base.join(pop, "geoid", "left")
           .join(tract_totals(area_flows).withColumnRenamed("tract", "geoid"), "geoid", "left"))
    return out.select(*PROFILE_COLUMNS, *(["geometry"] if keep_geometry else []))


def tract_centroids(tracts: DataFrame, census: DataFrame, area_flows: DataFrame) -> DataFrame:
    """The tract profile with each polygon replaced by its area-weighted centroid.

    The centroid is computed in the plane of the stored longitude/latitude
    degrees: ``centroid_lon``, ``centroid_lat``.
    """
    return profile_centroids(tract_profile(tracts, census, area_flows, keep_geometry=True))


def profile_centroids(profile: DataFrame) -> DataFrame:
    """A tract profile with geometry, each polygon replaced by its centroid."""
    return with_centroid(profile, "geometry", "centroid_lon", "centroid_lat").select(
        *PROFILE_COLUMNS, "centroid_lon", "centroid_lat")


def top_flows(area_flows: DataFrame, n: int = 100) -> DataFrame:
    """The largest flows between different tracts, ties at the boundary included.

    A sorted limit finds the n-th largest count, and every flow of at least that many commuters stays, so no task ever
    ranks all flows, whatever n is.
    """
    cand = area_flows.filter((F.col("h_tract") != F.col("w_tract")) & F.col("commuters").isNotNull())
    least = cand.select("commuters").orderBy(F.col("commuters").desc()).limit(n).agg(F.min("commuters")).scalar()
    return cand.filter(F.col("commuters") >= least).select("h_tract", "w_tract", "commuters")


def block_commuters(flows: DataFrame) -> DataFrame:
    """Per ``block``: the commuters who live there and those who work there; unknown counts are left out."""
    known = flows.filter(F.col("commuters").isNotNull())
    ends = known.select(F.explode(F.array(
        F.struct(F.col("h_geocode").alias("block"), F.col("commuters").alias("home"),
                 F.lit(0).cast("bigint").alias("work")),
        F.struct(F.col("w_geocode").alias("block"), F.lit(0).cast("bigint").alias("home"),
                 F.col("commuters").alias("work")))).alias("e")).select("e.*")
    return ends.groupBy("block").agg(F.sum("home").alias("home_commuters"), F.sum("work").alias("work_commuters"))


def unmapped_blocks(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Blocks with no crosswalk row and the commuters they send and receive.

    Both ends are summed per block first (map-side partial aggregation), so the
    anti-join meets one row per block.
    """
    cw = xwalk.select(F.col("tabblk2010").alias("block"))
    return block_commuters(flows).join(cw, "block", "left_anti").select(
        "block", F.col("home_commuters").cast("bigint"), F.col("work_commuters").cast("bigint"))


def flow_size_quantiles_approx(flows: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Quartiles of block-flow sizes per work tract.

    Equal sizes of a work block are counted before the crosswalk join, so a block that receives a large share of all
    rows meets it as a few rows.  A tract's quartiles then come from the running counts of its distinct sizes.
    """
    sizes = (flows.filter(F.col("commuters").isNotNull()).groupBy("w_geocode", "commuters")
             .agg(F.count("*").alias("_pairs")))
    cw = _crosswalk(xwalk)
    counts = (sizes.join(cw, sizes["w_geocode"] == cw["_block"]).groupBy(F.col("_tract").alias("w_tract"), "commuters")
              .agg(F.sum("_pairs").alias("_pairs")))
    by_size = Window.partitionBy("w_tract").orderBy("commuters")
    ranked = counts.withColumns({"_upto": F.sum("_pairs").over(by_size),
                                 "_n": F.sum("_pairs").over(Window.partitionBy("w_tract"))})
    quartiles = [F.min(F.when(F.col("_upto") >= share * F.col("_n"), F.col("commuters"))).cast("bigint").alias(name)
                 for share, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    return ranked.groupBy("w_tract").agg(F.max("_n").cast("bigint").alias("n"), *quartiles)


def home_blocks_approx(od: DataFrame, xwalk: DataFrame, lg_k: int = 13) -> DataFrame:
    """Approximate number of distinct home blocks per work tract.

    Each work block's rows shrink to one sketch before the crosswalk join, and a tract merges the sketches of its
    blocks.  A sketch lists its first few hundred values, so small counts are exact; larger ones are within about 1%.
    """
    blocks = od.groupBy("w_geocode").agg(F.hll_sketch_agg("h_geocode", F.lit(lg_k)).alias("_homes"))
    cw = _crosswalk(xwalk)
    return (blocks.join(cw, blocks["w_geocode"] == cw["_block"]).groupBy(F.col("_tract").alias("w_tract"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_homes")).cast("bigint").alias("home_blocks")))


__all__ = [
    "block_flows", "od_count_quarantine", "tract_flows", "area_tract_flows", "tract_residents",
    "tract_jobs", "tract_totals", "census_wide", "census_tracts_wide", "tract_profile", "tract_centroids",
    "profile_centroids", "top_flows", "block_commuters", "unmapped_blocks",
    "flow_size_quantiles_approx", "home_blocks_approx", "strip_space",
]


def stored_by_size(flows: DataFrame, path: str, ranges: int | None = None) -> None:
    """Write flows from largest to smallest, with their position and the running total of commuters.

    The first two columns name the ends; they settle the order of equal counts in binary text order.  Unknown counts and
    ends come last.  Files hold the rows in order, one after another by name.
    """
    ends = flows.columns[:2]
    order = [F.col("commuters").desc_nulls_last(), *(F.col(end).asc_nulls_last() for end in ends)]
    with_positions(flows, order, "commuters", running="running_commuters", ranges=ranges).write.parquet(path)
