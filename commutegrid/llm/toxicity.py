"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from binascii import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import drawn, measured

BITS = 20
# Letters lower-cased; ASCII punctuation, digits and control characters separate words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Odd multipliers that mix the hashes of two words, for neighbours and for words with one between.
NEXT, SKIP, SECOND = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
# The learner: step size, its smoothing, and the summed gradient that a weight needs to leave 0.
ALPHA, BETA, L1 = 4.0, 1.0, 8.0


def features(text: str) -> np.ndarray:
    """Hashed words, pairs of neighbours, and pairs with a word between; repeats included."""
    words = text.encode().translate(LETTERS).split()
    single = np.fromiter(map(crc32, words), np.uint64, len(words)) * SECOND
    grams = [single, single[:-1] * NEXT + single[1:], single[:-2] * SKIP + single[2:]]
    return (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int32)


def fitted(rows: list[tuple[np.ndarray, int]], passes: int = 5) -> np.ndarray:
    """FTRL-proximal weights (the last one is the bias) from (distinct features, label) rows.

    Every coordinate has its own learning rate, and a weight leaves 0 only once its summed gradient exceeds L1.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        pull = z[at]
        free = np.abs(pull) > L1
        return np.where(free, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(n[at])) / ALPHA), 0.0)

    for _ in range(passes):
        for found, label in rows:
            at = np.append(found, 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(np.arange(len(z)))


def train(docs: DataFrame, labels: DataFrame, most: int = 16_000, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Non-zero weights as (features, values), learned from a sample of about ``most`` labelled documents.

    The sample is drawn by a hash of the key, so it doesn't depend on the order of rows.  Tasks hash its texts, and the
    learner, which takes one document after the other, runs over the bounded sample in the calling process.  Rows
    without a key or label are left out; of several labels for a key the largest counts.  Without labelled documents
    there are no weights, and every score is 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    # About ``most`` rows of two numbers.
    sample = known.where(drawn(most / max(1, known.count()), F.lit("sample"), key))
    chosen = docs.select(key, text).join(F.broadcast(sample), key)
    grams = measured(chosen, text, "grams array<int>", lambda value: (np.unique(features(value)),))
    rows = grams.select(F.xxhash64(F.lit("order"), key).alias("order"), "grams", "_label").toArrow().combine_chunks()
    grams, known = rows["grams"].combine_chunks(), rows["_label"].to_numpy()
    ends, values = grams.offsets.to_numpy(), grams.values.to_numpy()
    order = np.lexsort((known, rows["order"].to_numpy()))
    weights = fitted([(values[ends[at]:ends[at + 1]], known[at]) for at in order])
    used = np.flatnonzero(weights)
    return used, weights[used]


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text") -> DataFrame:
    """Replaces the text by ``score``, from 0 to 1: the higher, the likelier toxic.  A null text is an empty one."""
    at, values = model
    cache: list[np.ndarray] = []

    def score(value: str) -> tuple[float]:
        if not cache:
            dense = np.zeros((1 << BITS) + 1)
            dense[at] = values
            cache.append(dense)
        weights, grams = cache[0], features(value)
        hits = np.unique(grams[weights[grams] != 0])
        return (float(1 / (1 + np.exp(-np.clip(weights[hits].sum() + weights[-1], -35, 35)))),)

    return measured(docs, text, "score double", score)
