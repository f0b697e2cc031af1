"""Shares of sources against repeated resharing, and copies near the shares."""

import math

from commutegrid.llm import mixing


def reshared(sizes, weights, most=3.0):
    full, total = {}, float(sum(sizes))
    while True:
        left = total - sum(full.values())
        open_ = [i for i in range(len(sizes)) if i not in full]
        shares = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i: most * sizes[i] for i in open_ if shares[i] > most * sizes[i] + 1e-9}
        if not over:
            return [full.get(i, shares.get(i)) for i in range(len(sizes))]
        full |= over


def test_targets_equal_repeated_resharing(spark):
    for sizes in ([10, 20, 30], [1, 1000, 5, 40, 3], [0, 7, 100, 2], [50], [0, 0]):
        weights = [i % 3 + 1 for i in range(len(sizes))]
        rows = spark.createDataFrame([(str(i), s) for i, s in enumerate(sizes)], "source string, source_size long")
        found = mixing.targets(mixing.ranked_weights(rows)).orderBy("source").collect()
        assert all(math.isclose(r.target, x, abs_tol=1e-6) for r, x in zip(found, reshared(sizes, weights), strict=True))


def test_copies_follow_the_rate_and_reruns_agree(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None, 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.with_copies(docs)
    taken = {r.source: (r.taken, r.target) for r in found.groupBy("source").agg({"target": "max"}).withColumnRenamed("max(target)", "target")
             .join(found.selectExpr("source s", "size * copies n").groupBy("s").sum("n").withColumnRenamed("sum(n)", "taken"),
                   mixing.F.col("source").eqNullSafe(mixing.F.col("s"))).collect()}
    assert all(abs(a / b - 1) < 0.05 for a, b in taken.values()) and len(taken) == 2
    copies = {r.doc_id: r.copies for r in found.collect()}
    assert copies == {r.doc_id: r.copies for r in mixing.with_copies(docs.repartition(5)).collect()}
    assert mixing.mixed(docs).count() == sum(copies.values()) and max(copies.values()) <= 3


def test_empty_and_wordless_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [r.copies for r in mixing.with_copies(docs).collect()] == [1, 1, 1]
    assert mixing.mixed(docs.limit(0)).collect() == []
