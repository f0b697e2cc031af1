"""Links between embeddings against all pairs compared one by one."""

import numpy as np
import pytest

from commutegrid.llm import vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, copies string"


def plain(rows, least):
    """Links and components of each row by comparing every pair."""
    def usable(v):
        return v is not None and None not in v and np.isfinite(v).all() and np.any(v)

    def near(one, other):
        if one[2] is None or one[2] != other[2] or None in (one[0], other[0]) or not usable(one[1]) or not usable(other[1]):
            return False
        a, b = np.array(one[1], np.float64), np.array(other[1], np.float64)
        return a @ b / np.sqrt((a @ a) * (b @ b)) >= least

    links = [{j for j, other in enumerate(rows) if i != j and near(one, other)} for i, one in enumerate(rows)]
    found = []
    for i, row in enumerate(rows):
        seen, ahead = {i}, [i]
        while ahead:
            new = links[ahead.pop()] - seen
            seen |= new
            ahead += new
        found.append((row[0], len(links[i]), min(rows[j][0] for j in seen) if row[0] is not None else None))
    return sorted(found, key=str)


@pytest.mark.parametrize(("dims", "block"), [(40, 1 << 15), (40, 30), (3, 50)])
def test_links_equal_all_pairs(spark, dims, block):
    """Chains and dense groups of near copies, exact copies and odd rows; small blocks deal a label among tasks."""
    random = np.random.default_rng(dims)
    rows = []
    for start in random.normal(size=(40, dims)):
        label = int(random.integers(0, 3))
        for _ in range(int(random.integers(1, 9))):
            rows.append((len(rows), np.float32(start).tolist(), label, "x"))
            start = start + random.normal(size=dims) * 0.13
    rows += [(len(rows) + at, rows[5][1], rows[5][2], "x") for at in range(20)]
    rows += [(1000, None, 1, "x"), (1001, [0.0] * dims, 1, "x"), (1002, [0.0] * dims, 1, "x"), (1003, [float("nan")] * dims, 1, "x"),
             (1004, [None] * dims, 1, "x"), (1005, rows[5][1], None, "x"), (None, rows[5][1], rows[5][2], "x")]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS).repartition(4), block=block)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, 0.98)


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1, "x")]):
        found = vector_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()
        assert [tuple(r) for r in found] == [(1, 0, 1)] * len(rows)
