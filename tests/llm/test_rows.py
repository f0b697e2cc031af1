"""Shares drawn by a hash, and tables small enough to send to all tasks."""

import pytest

from commutegrid.llm.rows import drawn, share_edge


@pytest.mark.parametrize("documents", [20_000, 10**9, 10**12, 10**15])
def test_the_expected_sample_keeps_its_size(documents):
    assert (share_edge(10_000 / documents) + 2**63) / 2**64 * documents == pytest.approx(10_000, rel=1e-4)


def test_shares_of_rows(spark):
    ids = spark.range(20_000)
    assert ids.where(drawn(0.1, "id")).count() == pytest.approx(2000, abs=200)
    assert ids.where(drawn(1.5, "id")).count() == 20_000
