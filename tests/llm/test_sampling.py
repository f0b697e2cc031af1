"""Collision rates against generalised Jaccard similarity, and edited texts against plain slicing."""

import hashlib
from collections import Counter

import numpy as np

from commutegrid.llm import sampling


def test_likeness_is_near_generalised_jaccard(spark):
    # Each pair of neighbours has words of its own, so that the samples are independent.
    random = np.random.default_rng(3)
    texts = [" ".join(f"v{i // 2}.{int(x)}" for x in random.zipf(1.3, 300) % 90) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(sampling.compared(docs, 3).collect())
    assert len(rows) == 300
    exact, n = [], len(texts)
    for i, row in enumerate(rows):
        after, size = texts[(i + 1) % n], len(texts[i])
        edited = texts[i][:size - size // 4] + after[:size // 4]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for other, found in ((edited, row.near_edited), (after, row.near_next)):
            a, b = Counter(texts[i].split()), Counter(other.split())
            exact.append(((a & b).total() / (a | b).total(), found))
    wanted, found = np.array(exact).T
    assert abs((wanted - found).mean()) < 0.01 and np.abs(wanted - found).max() < 0.2


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "a b a"), (2, "a b a"), (2, "a b a"), (3, None), (9, ""), (None, "ünï é"), (5, "x")]
    found = sampling.compared(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(found) == len(rows)
    assert len({r.fingerprint for r in found if r.doc_id in (1, 2)}) == 1
    assert [r.near_next for r in found if r.doc_id == 1] == [1.0]
    assert [r.n_chars for r in found if r.doc_id is None] == [5]
    one = sampling.compared(spark.createDataFrame([(1, "abcd efgh")], "doc_id long, text string"), 4).collect()[0]
    assert one.near_next == 1.0 and one.edited_sha256 == hashlib.sha256(b"abcd efab").hexdigest()
    assert sampling.compared(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
