"""SimHash groups against all pairs compared one by one."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from commutegrid.llm import simhash

DOCS = "doc_id long, text string, print string"


def plain_fingerprint(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ") if text.strip() else []
    width = min(width, len(words))
    parts = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "one", "One Two", "a b c d e f a b c", "Été É x y", "w " * 300 + "end"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(" ".join(text.split(" ")).strip(), 3)


def groups(numbers, distance):
    parent = list(range(len(numbers)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(numbers)):
        for j in range(i):
            if (numbers[i] ^ numbers[j]).bit_count() <= distance:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {frozenset(i for i in range(len(numbers)) if root(i) == r) for r in map(root, range(len(numbers)))}


@pytest.mark.parametrize("subtree", [4, 8192])
def test_linked_groups_equal_all_pairs(spark, subtree):
    """Made-up fingerprints in chains and dense clusters; a small subtree limit makes the walk cut them again."""
    random = np.random.default_rng(5)
    numbers = {int(x) for x in random.integers(0, 1 << 63, 60)}
    for start in list(numbers)[:12]:
        for _ in range(12):
            start ^= 1 << int(random.integers(0, 64))
            numbers.add(start)
    numbers = sorted(numbers)
    signed = [x - (1 << 64) if x >> 63 else x for x in numbers]
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "print long"), 2, subtree)
    found = dict(map(tuple, simhash.components(links, "print", "near").collect()))
    by_root = {}
    for at, number in enumerate(signed):
        by_root.setdefault(found.get(number, number), set()).add(at)
    assert {frozenset(x) for x in by_root.values()} == groups(numbers, 2)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, None, "x"), (3, "", "x"), (None, "a b c d", "x"), (4, "other words here", None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(((r.doc_id, r.component) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(1, 1), (1, 1), (2, 2), (3, 2), (None, 1), (4, 4)], key=str)
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_a_group_of_unnamed_rows_keeps_one(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert simhash.one_of_each_group(docs).collect() == [Row(doc_id=None, text="a b c")]
