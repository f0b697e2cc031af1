"""Whitening of embeddings with exact statistics.

Entries are rounded down to whole numbers of ``1 / scale``.  To sum the products of every two dimensions, each
dimension's numbers are shifted to start at zero and cut into bit planes: one bit of each row, packed into 64-bit words.
Two planes have as many rows in common as their AND has set bits, and these counts, weighted by the planes' powers of
two, add up to the exact sum of products.  Sums and centring stay whole numbers of any size; only the finished covariance
becomes floating point.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .rows import saved

SMALL, WHOLE = np.iinfo(np.int16), np.iinfo(np.int64)
# Rows whose planes are compared at once.
BLOCK = 1 << 14
LOW = (1 << 64) - 1


class Whitening(NamedTuple):
    """Count and sums of the fitted vectors, and their leading components by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def usable(vector: F.Column) -> F.Column:
    """Whether a vector and all its entries are known and finite."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)), F.lit(False))


def rounded(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Whole numbers of ``1 / scale``, a row for each vector; short vectors end in zeros, huge entries at 64 bits."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    numbers = np.where(values >= 2.0**63, WHOLE.max, np.clip(values, -(2.0**63), 2.0**62 * 1.99).astype(np.int64))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), dims), np.int64)
    found[np.arange(dims) < lengths[:, None]] = numbers
    return found


def _bytes(numbers: np.ndarray) -> list[bytes]:
    """Each row as bytes: 16-bit numbers if all of them fit, else 64-bit ones."""
    small = ((numbers >= SMALL.min) & (numbers <= SMALL.max)).all(axis=1)
    short = numbers.astype("<i2")
    return [(short if fits else numbers)[at].tobytes() for at, fits in enumerate(small)]


def _numbers(rows: pa.Array, dims: int) -> np.ndarray:
    return np.array([np.frombuffer(row, "<i2" if len(row) == 2 * dims else "<i8") for row in rows.to_pylist()],
                    np.int64).reshape(len(rows), dims)


def products(numbers: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns, as Python's whole numbers."""
    shifts = numbers.min(axis=0)
    shifted = numbers.astype(np.uint64) - shifts.astype(np.uint64)
    widths = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    planes = np.concatenate([shifted[:, at] >> np.arange(width, dtype=np.uint64)[:, None] & np.uint64(1)
                             for at, width in enumerate(widths)]).astype(np.uint8)
    packed = np.packbits(planes, axis=1)
    words = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for at, plane in enumerate(words):
        common[at, at:] = common[at:, at] = np.bitwise_count(words[at:] & plane).sum(axis=1, dtype=np.int64)
    # Weighted counts fit 64 bits unless some column is very wide.
    exact = np.int64 if 2 * max(widths) + len(numbers).bit_length() < 62 else object
    weights = np.array([1 << bit for width in widths for bit in range(width)], exact)
    starts = np.cumsum([0, *widths[:-1]])
    crossed = np.add.reduceat(np.add.reduceat(common * weights * weights[:, None], starts, axis=0), starts, axis=1)
    sums = np.add.reduceat(np.diag(common) * weights, starts).astype(object)
    shifts = shifts.astype(object)
    return (crossed.astype(object) + np.outer(shifts, sums) + np.outer(sums, shifts) + len(numbers) * np.outer(shifts, shifts))


def _moments(dims: int):
    """Adds up counts, sums and products over a task's vectors; a column of ones makes all three products."""
    def run(batches):
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            numbers = _numbers(batch.column(0), dims)
            for at in range(0, len(numbers), BLOCK):
                part = numbers[at:at + BLOCK]
                total += products(np.column_stack([part, np.ones(len(part), np.int64)]))
        if total[dims, dims]:
            one, other = np.triu_indices(dims + 1)
            found = total[one, other].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(one, pa.int32()), pa.array(other, pa.int32()), pa.array([x >> 64 for x in found], pa.decimal128(38)),
                 pa.array([x & LOW for x in found], pa.decimal128(20))], ["one", "other", "high", "low"])

    return run


def distinct_vectors(frame: DataFrame, dims: int, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Each distinct rounded vector once, as bytes."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_bytes(rounded(batch.column(0), dims, scale)), pa.binary())], ["vector"])

    return frame.where(usable(F.col(vector))).select(vector).mapInArrow(run, "vector binary").distinct()


def fitted(vectors: DataFrame, dims: int, components: int = 4) -> Whitening | None:
    """The leading principal components of the rounded vectors; None without vectors.

    Only the summed products reach the calling process: one number for every two dimensions.  Directions without
    variance are left out.
    """
    sums = (vectors.mapInArrow(_moments(dims), "one int, other int, high decimal(38,0), low decimal(20,0)")
            .groupBy("one", "other").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect())
    if not sums:
        return None
    total = np.zeros((dims + 1, dims + 1), object)
    for row in sums:
        total[row.one, row.other] = total[row.other, row.one] = (int(row.high) << 64) + int(row.low)
    n, means = total[dims, dims], total[dims, :dims]
    centred = n * total[:dims, :dims] - np.outer(means, means)
    covariance = np.array([[value / n**2 for value in row] for row in centred.tolist()], np.float64).reshape(dims, dims)
    values, directions = np.linalg.eigh(covariance)
    whole = sum(centred[at, at] for at in range(dims)) / n**2
    order = [at for at in range(dims - 1, -1, -1) if values[at] > whole * dims * np.finfo(float).eps][:components]
    return Whitening(n, means.tolist(), directions[:, order], values[order], values[order] / whole)


def projected(numbers: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """The whitened components of each row, and the exact squared length of ``n * row - sums``."""
    widest = max((abs(x) for x in (*numbers.min(axis=0).tolist(), *numbers.max(axis=0).tolist())), default=0)
    reach = model.n * widest + max(map(abs, model.sums), default=0)
    exact = np.int64 if reach**2 * max(1, len(model.sums)) < 1 << 63 else object
    apart = numbers.astype(exact) * model.n - np.array(model.sums, exact)
    return (apart / model.n).astype(np.float64) @ model.directions / np.sqrt(model.variances), (apart * apart).sum(axis=1)


def identity_error(vectors: DataFrame, dims: int, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, measured over all of them."""
    names = [f"c{at}" for at in range(len(model.variances))]

    def run(batches):
        for batch in batches:
            if len(batch):
                found = projected(_numbers(batch.column(0), dims), model)[0]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], names)

    pairs = [(one, other) for at, one in enumerate(names) for other in names[at:]]
    found = vectors.mapInArrow(run, ", ".join(f"{name} double" for name in names)).agg(
        *(F.abs(F.covar_pop(one, other) - float(one == other)) for one, other in pairs))
    return max(found.first())


def whitened(frame: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """A row for each usable vector and leading component: the vector's whitened coordinate, with facts of the fit.

    The fit counts each distinct rounded vector once.  ``deviation`` is the exact squared length of ``n * x - sums`` for the
    rounded vector x, null beyond 38 digits; ``explained`` is the component's share of the variance; ``identity_error`` is
    how far the covariance of the whitened fit is from the identity.

    Vectors that are null or hold null or non-finite entries have no rows.  Shorter vectors than the longest count as
    ending in zeros.  Directions without variance give no component, so equal vectors alone, like an empty table, give no
    rows.  Repeated rows each get their rows, also without a key.
    """
    kind = frame.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind)] + T._parse_datatype_string(
        "component int, deviation decimal(38,0), whitened double").fields)
    frame = frame.select(key, vector)
    good = frame.where(usable(F.col(vector)))
    dims = good.agg(F.max(F.size(vector))).first()[0] or 0
    vectors = saved(distinct_vectors(frame, dims, vector, scale))
    model = fitted(vectors, dims, components) if dims else None
    if model is None or not len(model.variances):
        return frame.sparkSession.createDataFrame([], schema).selectExpr(
            f"`{key}`", "component", "0L AS n", "deviation", "whitened", "0D AS explained", "0D AS identity_error")
    error, count = identity_error(vectors, dims, model), len(model.variances)

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            found, apart = projected(rounded(batch.column(1), dims, scale), model)
            apart = pa.array([x if x < 10**38 else None for x in apart.tolist()], pa.decimal128(38))
            row = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)).cast(to_arrow_type(kind)), pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()),
                 apart.take(pa.array(row)), pa.array(found.ravel())], schema.names)

    shares = F.array(*map(F.lit, model.explained.tolist()))
    return good.mapInArrow(run, schema).select(
        key, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))
