"""The learner on held-out texts made up for the test."""

import math
from binascii import crc32

import numpy as np

from commutegrid.llm import jobs, toxicity


def made_up(start, count):
    random = np.random.default_rng(start)
    for i in range(start, start + count):
        words = [f"w{chr(97 + int(x) % 26)}{chr(97 + int(x) // 26)}" for x in random.integers(0, 600, 40)]
        toxic = i % 4 == 0
        if toxic:
            words[int(random.integers(40))] = ("Nasty!", "VILE,")[i % 8 // 4]
        yield i, " ".join(words), int(toxic)


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame([row[:2] for row in made_up(0, 1500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made_up(0, 1500)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert len(model[0]) < 2000
    test = list(made_up(5000, 400))
    scores = {r.doc_id: r.score for r in toxicity.scored(
        spark.createDataFrame([row[:2] for row in test], "doc_id long, text string"), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in test]) > 0.97


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity.scored(docs, model).collect()] == [0.5] * 3


def test_weights_equal_a_plain_learner():
    """One number after the other, as the method is published."""
    draw = np.random.default_rng(2)
    rows = [(np.unique(draw.integers(0, 40, 12)).astype(np.int32), int(draw.random() < 0.3)) for _ in range(300)]
    bias, z, n = 1 << toxicity.BITS, {}, {}

    def weight(at):
        pull = z.get(at, 0.0)
        if abs(pull) <= toxicity.L1:
            return 0.0
        return -(pull - math.copysign(toxicity.L1, pull)) * toxicity.ALPHA / (toxicity.BETA + math.sqrt(n[at]))

    for found, label in rows * 2:
        weights = {at: weight(at) for at in [*found.tolist(), bias]}
        slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for at, value in weights.items():
            before = n.get(at, 0.0)
            n[at] = before + slope * slope
            z[at] = z.get(at, 0.0) + slope - (math.sqrt(n[at]) - math.sqrt(before)) / toxicity.ALPHA * value
    learned = toxicity.fitted(rows, passes=2)
    assert np.flatnonzero(learned).tolist() == sorted(at for at in z if weight(at))
    assert all(abs(learned[at] - weight(at)) < 1e-9 for at in z)


def test_held_out_labels_are_never_learned(spark, tmp_path):
    """The labels of the held-out third are turned round, which must change no score."""
    rows = list(made_up(0, 600))
    held = {i for i, *_ in rows if crc32(str(i).encode()) % 3 == 1}
    scores = []
    for name in ("right", "turned"):
        spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
        labels = [(i, 1 - y if name == "turned" and i in held else y) for i, _, y in rows]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
        scores.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in jobs.toxicity_scores(spark, str(tmp_path / name)).collect()})
    assert scores[0] == scores[1] and len(scores[0]) == len(rows)
    assert all(out == (i in held) and predicted == (score >= 0.7) for i, (out, score, predicted) in scores[0].items())
    assert len({score for _, score, _ in scores[0].values()}) > 2
