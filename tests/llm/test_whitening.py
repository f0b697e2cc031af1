"""Whitening against plain sums over small whole numbers."""

from fractions import Fraction

import numpy as np
import pytest

from commutegrid.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("top", [1, 300, 1 << 20, (1 << 62) - 1])
def test_products_of_bit_planes_are_exact(top):
    numbers = np.random.default_rng(3).integers(-top, top + 1, (150, 5))
    numbers[:, 4] = 7
    plain = [[sum(int(a) * int(b) for a, b in zip(numbers[:, i], numbers[:, j])) for j in range(5)] for i in range(5)]
    assert whitening.products(numbers).tolist() == plain


def test_whitened_rows_equal_a_plain_version(spark):
    random = np.random.default_rng(8)
    rows = [(at, (random.normal(size=6) * [3, 2, 1, .5, .2, .1]).astype(np.float32).tolist(), "x") for at in range(400)]
    rows += [(400, rows[0][1], "x"), (None, rows[1][1], "x")]
    bad = [(500, None, "x"), (501, [1.0, None, 1.0], "x"), (502, [float("nan")] * 6, "x"), (503, [float("inf")] * 6, "x")]
    found = whitening.whitened(spark.createDataFrame(rows + bad, VECTORS).repartition(5)).collect()
    assert len(found) == 4 * len(rows)

    whole = {row[0]: [int(np.floor(np.float64(np.float32(c)) * 256)) for c in row[1]] for row in rows}
    fit = np.array(sorted({tuple(x) for x in whole.values()}), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array([[float(Fraction(int(x * n - s), n)) for x, s in zip(row, sums)] for row in fit])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    signs = {}
    for r in found:
        at = r.component - 1
        apart = [n * x - s for x, s in zip(whole[r.vec_id], sums)]
        plain = sum(a / n * d for a, d in zip(apart, directions[:, at])) / values[at] ** .5
        assert (r.n, int(r.deviation)) == (n, sum(a * a for a in apart))
        assert r.explained == pytest.approx(values[at] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        if abs(plain) > 1e-6:
            assert abs(r.whitened) == pytest.approx(abs(plain), rel=1e-6)
            signs.setdefault(at, set()).add(r.whitened * plain > 0)
    assert all(len(both) == 1 for both in signs.values())


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [], "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whitening.whitened(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_short_vectors_and_huge_entries(spark):
    rows = [(1, [1.0], "x"), (2, [1.0, 0.0], "x"), (3, [3e38, -3e38], "x"), (4, [0.5, 0.25], "x")]
    found = whitening.whitened(spark.createDataFrame(rows, VECTORS), components=1).collect()
    assert {r.vec_id: r.n for r in found} == {1: 3, 2: 3, 3: 3, 4: 3}
    assert len({r.whitened for r in found if r.vec_id < 3}) == 1
