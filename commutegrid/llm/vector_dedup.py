"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Unit vectors are turned to their principal axes, so that the first coordinates differ most.  Tiles of vectors are compared
with tiles: the products of the leading coordinates first, and the rest can add at most the product of the two remaining
lengths.  A pair is left as soon as that bound falls below the threshold.  Vectors with all entries equal are compared once.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import components
from .components import joined
from .rows import joinable, saved
from .whitening import usable

# Vectors of a label that one task compares with as many others, and vectors of a tile.
BLOCK, TILE = 1 << 15, 512
# Leading coordinates that are compared first; each further step doubles them.
LEADING = 16
# Far above the rounding error of a cosine; pairs this close to the threshold are measured again on the given entries.
SLACK = 1e-9


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """A row for each vector; shorter ones end in zeros, and negative zeros become positive."""
    found = np.zeros((len(vectors), dims))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found + 0.0


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1.  Scaling by the largest entry first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """The axes of the unit vectors in column ``vector``, by falling spread; only sums leave the tasks."""
    def run(batches):
        total = np.zeros((dims, dims))
        for batch in batches:
            units = _units(_matrix(batch.column(0), dims))
            total += units.T @ units
        one, other = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array(total[one, other])],
                                         ["one", "other", "value"])

    total = np.zeros((dims, dims))
    for row in vectors.select("vector").mapInArrow(run, "one int, other int, value double").groupBy("one", "other").sum("value").collect():
        total[row[0], row[1]] = total[row[1], row[0]] = row[2]
    return np.linalg.eigh(total)[1][:, ::-1]


def near_pairs(left: np.ndarray, right: np.ndarray | None, axes: np.ndarray, least: float):
    """Yields index arrays of the pairs with a cosine of at least ``least``, a pair of tiles at a time.

    Without ``right`` the left vectors are compared with each other, each pair once.
    """
    dims = len(axes)
    cuts = [0, *(cut for cut in (LEADING << step for step in range(dims.bit_length())) if cut < dims), dims]

    def tiles(vectors: np.ndarray) -> list[tuple]:
        units = _units(vectors)
        turned = units @ axes
        rests = np.sqrt(np.cumsum((turned * turned)[:, ::-1], axis=1)[:, ::-1])
        rests = np.column_stack([rests, np.zeros(len(rests))])[:, cuts]
        order = np.argsort(turned[:, 0], kind="stable")
        parts = (order[at:at + TILE] for at in range(0, len(order), TILE))
        return [(part, units[part], turned[part], rests[part]) for part in parts]

    ours = tiles(left)
    theirs = ours if right is None else tiles(right)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    for at, (a, a_units, a_turned, a_rests) in enumerate(ours):
        for b, b_units, b_turned, b_rests in theirs[at if right is None else 0:]:
            # Tiles are sorted by the first coordinate, in which near vectors can't be far apart.
            if a_turned[0, 0] - b_turned[-1, 0] > reach or b_turned[0, 0] - a_turned[-1, 0] > reach:
                continue
            dots = a_turned[:, :cuts[1]] @ b_turned[:, :cuts[1]].T
            possible = dots + np.outer(a_rests[:, 1], b_rests[:, 1]) >= least - SLACK
            one, other = np.nonzero(np.triu(possible, 1) if a is b else possible)
            found = dots[one, other]
            for step in range(1, len(cuts) - 1):
                part = slice(cuts[step], cuts[step + 1])
                found += np.einsum("ij,ij->i", a_turned[one, part], b_turned[other, part])
                alive = found + a_rests[one, step + 1] * b_rests[other, step + 1] >= least - SLACK
                one, other, found = one[alive], other[alive], found[alive]
            close = np.abs(found - least) <= SLACK
            found[close] = np.einsum("ij,ij->i", a_units[one[close]], b_units[other[close]])
            near = found >= least
            yield a[one[near]], b[other[near]]


def _compared(axes: np.ndarray, least: float):
    """For the vectors of two blocks: each linked vector's ``links`` and ``near``, one vector of its group."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block, low, high = (table[name].to_numpy() for name in ("id", "copies", "block", "low", "high"))
        vectors = _matrix(table["vector"].combine_chunks(), len(axes))
        first, second = np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])
        same = low[0] == high[0]
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for left, right in near_pairs(vectors[first], None if same else vectors[second], axes, least):
            left, right = first[left], second[right]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            joined(parent, left, right)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "links": links[linked], "near": ids[parent[linked]]})

    return run


def near_links(heads: DataFrame, dims: int, least: float, block: int = BLOCK) -> DataFrame:
    """For each of the distinct vectors with a link: ``id``, ``links`` and ``near``, possibly in several rows.

    ``heads`` has ``label``, ``id``, ``copies`` and ``vector``.  Vectors of a label are dealt into blocks, and each pair
    of blocks is a task's work, so memory stays bounded and a label with most vectors is shared among tasks.
    """
    axes = principal_axes(heads, dims)
    large = joinable(heads.groupBy("label").count().where(F.col("count") > block)
                     .select("label", F.ceil(F.col("count") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    dealt = heads.join(large, "label", "left").withColumn("block", own).select("*", F.inline(pairs))
    return (dealt.select("label", "low", "high", "block", "id", "copies", "vector").groupBy("label", "low", "high")
            .applyInArrow(_compared(axes, least), "id long, links long, near long"))


def near_duplicates(frame: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", block: int = BLOCK) -> DataFrame:
    """One row for each vector: its key, ``n_links`` and ``component``, the smallest key that links lead to.

    Vectors link if their labels are equal and their cosine is at least ``least``; ``n_links`` counts other vectors.
    Vectors that are null, zero or hold null or non-finite entries, and rows without a label or key, link with nothing and
    are components of their own.  Shorter vectors than the longest count as ending in zeros.  Equal rows are copies that
    link; rows with one key and different vectors share their component.  The key is a whole number.
    """
    rows = frame.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    good = usable(F.col("vector")) & F.exists("vector", lambda c: c != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    dims = rows.where(good).agg(F.max(F.size("vector"))).first()[0] or 1
    schema = T.StructType([*rows.schema.fields, T.StructField("print", T.BinaryType())])

    def run(batches):
        for batch in batches:
            prints = [blake2b(row.tobytes(), digest_size=16).digest() for row in _matrix(batch.column(2), dims)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.binary())], schema.names)

    printed = rows.where(good).mapInArrow(run, schema)
    heads = saved(printed.groupBy("label", "print").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    found = saved(near_links(heads, dims, least, block))
    groups = components(found, "id", "near").withColumnsRenamed({"node": "id", "root": "component"})
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    # Most vectors have no links; the others reach their copies by the print.
    known = (heads.select("label", "print", "id", "copies").join(linked, "id", "left").where("copies > 1 OR links > 0")
             .select("label", "print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    found = printed.select("id", "label", "print").join(known, ["label", "print"], "left").select("id", "n_links", "component")
    rest = rows.where(~good).select("id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component"))
    return found.unionByName(rest).select(F.col("id").cast(frame.schema[key].dataType).alias(key),
                                          F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                          F.coalesce("component", "id").alias("component"))
