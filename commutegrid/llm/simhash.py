"""Near duplicates by SimHash: fingerprints of word shingles, linked where few bits differ.

Distinct fingerprints form a binary trie, one level for each bit.  The self-join walks pairs of trie nodes together,
adds up the bits in which their paths differ, and leaves a pair as soon as that exceeds the allowed distance.  To share
the walk among tasks, the 64 bits are cut into one block more than bits may differ: two near fingerprints agree in a
whole block at least, so the tries below equal block values hold every link.  A block value shared by very many
fingerprints is cut again by the bits that remain.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from .components import joined
from .rows import measured, saved

SEED = 42
# Shingles whose bits are counted at once, and node pairs that a walk holds at once.
BLOCK = 1 << 16
# Fingerprints below one block value that one task walks; more are cut by further bits.
SUBTREE = 8192


def fingerprint(text: str, width: int) -> int:
    """The SimHash of a text as a signed 64-bit number: a bit is 1 if set in over half of its shingles' hashes.

    Words are separated by ASCII white space and only A-Z are lower-cased.  A text with fewer words than ``width`` is
    one shingle; without words the fingerprint is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined, ends = b" ".join(words), list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[width - 1:], strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans), "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        rows = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def near_pairs(prints: np.ndarray, lows: np.ndarray, highs: np.ndarray, distance: int):
    """Yields index arrays of the pairs within ``distance`` bits, for each range of sorted distinct fingerprints.

    A trie node is a range of the sorted fingerprints that share a prefix.  Nodes with one fingerprint are compared
    outright.  Node pairs are walked in blocks, so memory stays bounded however many there are.
    """
    ones: dict[int, np.ndarray] = {}
    walk = [(63, lows, highs, lows, highs, np.zeros(len(lows), np.int8))]
    while walk:
        bit, *pairs = walk.pop()
        if len(pairs[0]) > BLOCK:
            half = len(pairs[0]) // 2
            walk += [(bit, *(x[:half] for x in pairs)), (bit, *(x[half:] for x in pairs))]
            continue
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[leaves], b[leaves]
        near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= distance)
        yield left[near], right[near]
        a, a_end, b, b_end, differ = (x[~leaves] for x in pairs)
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = (end - (ones[bit][end] - ones[bit][start]) for start, end in ((a, a_end), (b, b_end)))
        other = np.where(a == b, a_mid, a_end)  # a node paired with itself has one mixed pair of children, not two
        children = [np.concatenate(x) for x in ((a, a_mid, a, a_mid), (a_mid, a_end, a_mid, other),
                                                (b, b_mid, b_mid, b), (b_mid, b_end, b_end, b_mid),
                                                (differ, differ, differ + 1, differ + 1))]
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= distance)
        if alive.any():
            walk.append((bit - 1, *(x[alive] for x in children)))


def _links(distance: int):
    """Reads rows sorted by subtree and fingerprint; links each fingerprint to the first one of its group."""
    def walked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        ends = np.append(starts[1:], len(prints))
        several = ends - starts > 1
        parent = np.arange(len(prints))
        for left, right in near_pairs(prints, starts[several], ends[several], distance):
            joined(parent, left, right)
        linked = np.flatnonzero(parent != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (linked, parent[linked])],
                                          ["print", "near"])

    def run(batches):
        keys, prints = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:2], axis=1)])
            prints = np.concatenate([prints, columns[2].view(np.uint64)])
            # The last subtree may go on in the next batch.
            cut = len(keys) - int(np.argmax((keys[::-1] != keys[-1]).any(axis=1))) if len(keys) else 0
            if cut and cut < len(keys):
                yield walked(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
        if len(keys):
            yield walked(keys, prints)

    return run


def _cut(mask: int, parts: int) -> list[int]:
    """The mask with one more block of its unset bits set, for each of ``parts`` blocks."""
    unset = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = np.array_split(unset, parts)
    return [mask | sum(1 << int(bit) for bit in block) for block in blocks]


def _signed(mask: int) -> F.Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def near_links(prints: DataFrame, distance: int, subtree: int = SUBTREE) -> DataFrame:
    """Links (``print``, ``near``) that connect all distinct fingerprints within ``distance`` bits of each other.

    A group of near fingerprints gets one link less than it has members, not all its pairs.
    """
    masks, links = [0], None
    rest = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        cuts = F.create_map(*(x for mask in masks for x in (_signed(mask), F.array(*map(_signed, _cut(mask, distance + 1))))))
        rows = (rest.select("print", F.explode(cuts[F.col("mask")]).alias("mask"))
                .withColumn("value", F.col("mask").bitwiseAND(F.col("print"))))
        if len(masks) > 1:  # several ways of cutting can end at one mask
            rows = rows.distinct()
        masks = list(dict.fromkeys(cut for mask in masks for cut in _cut(mask, distance + 1)))
        full = rows.groupBy("mask", "value").count().where(F.col("count") > subtree).select("mask", "value")
        # Below about 20 open bits no subtree can hold more distinct fingerprints than a task can walk.
        last = 64 - min(mask.bit_count() for mask in masks) <= 20
        full = None if last else saved(full)
        more = full is not None and not full.isEmpty()
        light = rows.join(full, ["mask", "value"], "left_anti") if more else rows
        found = (light.select("mask", "value", "print").repartition("mask", "value")
                 .sortWithinPartitions("mask", "value", F.expr("print < 0"), "print")
                 .mapInArrow(_links(distance), "print long, near long"))
        links = found if links is None else links.unionByName(found)
        if not more:
            return links
        rest = rows.join(full, ["mask", "value"], "left_semi").select("print", "mask")


def classes(prints: DataFrame, distance: int) -> DataFrame:
    """For each distinct fingerprint with a link: ``print`` and ``root``, one fingerprint for its whole group."""
    return components(near_links(prints, distance), "print", "near").withColumnRenamed("node", "print")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row for each document: its key, ``print`` and ``component``, the smallest key that it is linked to.

    Links are followed on, so a component may hold documents further apart than ``distance``.  Documents without words
    (null, empty) have the fingerprint 0 and are linked like any other.  Rows without a key belong to a component but
    never name it; a component of such rows alone is null.  Repeated rows each get a row.
    """
    prints = saved(measured(docs.select(key, text), text, "print long", lambda value: (fingerprint(value, width),)))
    firsts = prints.groupBy("print").agg(F.min(key).alias("first"))
    grouped = (firsts.join(classes(firsts.select("print"), distance), "print", "left")
               .withColumn("root", F.coalesce("root", "print")))
    named = grouped.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(grouped.join(named, "root").select("print", "component"), "print").select(key, "print", "component")


def one_of_each_group(docs: DataFrame, width: int = 3, distance: int = 2, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The documents without their near duplicates: of each component the row with the smallest key stays.

    Rows without a key come last; rows with equal keys are told apart by their text, and equal rows count once.
    """
    ids = [F.coalesce(key, F.lit(-1)).alias("_key"), F.xxhash64(F.col(key).isNull(), text).alias("_text")]
    prints = saved(measured(docs.select(F.col(key).isNull().alias("_unnamed"), *ids, F.col(text).alias("_whole")),
                            "_whole", "print long", lambda value: (fingerprint(value, width),)))
    order = F.struct("_unnamed", "_key", "_text")
    firsts = prints.groupBy("print").agg(F.min(order).alias("first"))
    stay = (firsts.join(classes(firsts.select("print"), distance), "print", "left")
            .groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select("first._key", "first._text"))
    return (docs.select("*", *ids).join(stay, ["_key", "_text"], "left_semi")
            .dropDuplicates(["_key", "_text"]).select(*docs.columns))
