"""Whitening of embeddings with a covariance found by polarisation.

Entries become whole numbers first, so sums over any number of rows are exact.
The covariance of two dimensions is never multiplied out: one pass sums the
squared centred values of every dimension and of the sum of every pair of
dimensions, and ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``.  Squares
are taken around the nearest whole number to the mean and the remainder is set
right in exact arithmetic, so neither a large common offset nor many rows cost
precision.  The number of sums depends on the dimensions alone; tasks send one
set each, and the matrix is small enough to be decomposed on the driver.

Odd input: vectors that are null or hold null, NaN or infinite entries are left
out, as are those with another number of dimensions than most have (of equally
many, the larger number).  Entries beyond 2**18 from their dimension's mean raise
an error.  Repeated rows count each time and a null ``vec_id`` is kept.  A
component without variance has ``whitened`` 0 and no part in ``identity_error``.
``deviation`` is null where it is too large for a long.  A table without usable
vectors gives no rows; columns other than ``vec_id`` and ``embedding`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.corpus import corpus_table

STEPS = 64           # steps per unit to which entries are rounded down
OFFSET = 1_000_000   # added to every entry, so that whole numbers are positive
BLOCK = 1024         # rows worked on at once
FARTHEST = 2 ** 24   # from the mean; a block's squares then fit a long
RESULT = ("vec_id {}, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


class Whitening(NamedTuple):
    """What turns vectors into whitened components."""

    n: int
    sums: np.ndarray          # per dimension, whole numbers
    components: np.ndarray    # one unit eigenvector a column, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows on all components, each divided by its deviation."""
        # the mean's whole part goes first, so a large offset costs no digits
        centred = (x - self.sums // self.n) - (self.sums % self.n) / self.n
        varies = self.varies()
        return centred @ self.components * np.where(varies, 1 / np.sqrt(np.where(varies, self.eigenvalues, 1)), 0)

    def varies(self) -> np.ndarray:
        """Which components have variance beyond rounding."""
        return self.eigenvalues > self.trace * 1e-12

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Per row, the sum of (n * x - sums)^2 over all dimensions."""
        whole = self.sums // self.n
        off = self.n * (x - whole) - (self.sums - self.n * whole)
        size = (((x - whole) * float(self.n)) ** 2).sum(1)
        return np.ma.array((off * off).sum(1), mask=size > 2.0 ** 62)


def usable_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors are there in full, how long each is, and all their entries."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    faults = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    ends = np.cumsum(sizes)
    there = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    return there & (faults[ends] == faults[ends - sizes]) & (sizes > 0), sizes, entries


def whole_numbers(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors' places, and their entries as rows of whole numbers."""
    usable, sizes, entries = usable_rows(vectors)
    usable &= sizes == dimensions
    x = np.floor(entries[np.repeat(usable, sizes)] * STEPS).reshape(-1, dimensions)
    if np.abs(x).max(initial=0) > 2 * FARTHEST:
        raise ValueError("an embedding holds an entry too large to be summed exactly")
    return np.flatnonzero(usable), x.astype(np.int64) + OFFSET


def most_common_size(embeddings: DataFrame) -> tuple[int, int]:
    """The number of dimensions most usable vectors have, and how many have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, sizes, _ = usable_rows(batch["embedding"])
            size, n = np.unique(sizes[usable], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(size, pa.int64()), pa.array(n, pa.int64())],
                                             names=["size", "n"])

    row = (embeddings.select("embedding").mapInArrow(count, "size bigint, n bigint").groupBy("size")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first())
    return (row["size"], row["n"]) if row else (0, 0)


def summed(embeddings: DataFrame, dimensions: int, work: Callable[[np.ndarray], np.ndarray],
           shape: tuple[int, int], largest: int) -> np.ndarray:
    """The sum of ``work(rows)`` over all blocks of rows, exact if it gives whole numbers.

    ``largest`` bounds what one block can give; a task sends its sum on before it
    could outgrow a long.  The result has as many entries as ``shape`` says.
    """
    exact = largest > 0
    kind = "bigint" if exact else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, blocks = np.zeros(shape, np.int64 if exact else float), 0

        def sums() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                              names=["place", "total"])
        for batch in batches:
            x = whole_numbers(batch["embedding"], dimensions)[1]
            for at in range(0, len(x), BLOCK):
                if exact and (blocks + 1) * largest > 2 ** 62:
                    yield sums()
                    total, blocks = np.zeros_like(total), 0
                total, blocks = total + work(x[at:at + BLOCK]), blocks + 1
        if blocks:
            yield sums()

    parts = embeddings.select("embedding").mapInArrow(add, f"place bigint, total {kind}")
    rows = parts.groupBy("place").agg(F.sum(
        F.col("total").cast("decimal(20,0)") if exact else F.col("total")).alias("total")).collect()
    out = np.zeros(shape[0] * shape[1], object if exact else float)
    for r in rows:
        out[r["place"]] = int(r["total"]) if isinstance(r["total"], Decimal) else r["total"]
    return out.reshape(shape)


def squares_of_pairs(x: np.ndarray) -> np.ndarray:
    """Sums of (x_i + x_j)^2 for i < j, and of x_i^2 on the diagonal."""
    if np.abs(x).max(initial=0) > FARTHEST:
        raise ValueError("an embedding holds an entry too far from its dimension's mean")
    sums = np.zeros((x.shape[1],) * 2, np.int64)
    for i in range(x.shape[1]):
        pairs = x[:, i:] + x[:, i:i + 1]
        pairs[:, 0] = x[:, i]
        sums[i, i:] = np.einsum("rj,rj->j", pairs, pairs)
    return sums


def fit(embeddings: DataFrame) -> Whitening | None:
    """Whitening of all usable vectors, or None if there are none."""
    d, n = most_common_size(embeddings)
    if not n:
        return None
    sums = summed(embeddings, d, lambda x: x.sum(0, keepdims=True), (1, d),
                  BLOCK * (2 * FARTHEST + OFFSET))[0]
    near = np.array([int(s // n) for s in sums])  # whole numbers next to the mean
    rest = sums - n * near                        # what the sums of (x - near) are
    squares = summed(embeddings, d, lambda x: squares_of_pairs(x - near), (d, d),
                     4 * FARTHEST ** 2 * BLOCK)
    # n^2 times each variance, of single dimensions and of sums of two: whole numbers without bound
    single = np.array([n * squares[i, i] - rest[i] ** 2 for i in range(d)], object)
    covariance = np.zeros((d, d))
    for i in range(d):
        covariance[i, i] = single[i] / n ** 2
        for j in range(i + 1, d):
            both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n ** 2)
    eigenvalues, components = np.linalg.eigh(covariance)
    return Whitening(n, sums.astype(np.int64), components[:, ::-1], eigenvalues[::-1],
                     sum(single) / n ** 2)


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """The first whitened components of all usable vectors (vec_id, embedding).

    One row per vector and component: ``whitened``, the share of all variance the
    component ``explained``, the row's exact squared distance ``deviation`` from
    the mean (times n^2), and ``identity_error``, how far the covariance of all
    ``whitened`` values is from the identity, found by a pass over them.
    """
    result = RESULT.format(embeddings.schema["vec_id"].dataType.simpleString())
    model = fit(embeddings)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], result)
    d = len(model.sums)
    k = min(components, d)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)[:, :k]
        return np.vstack([white.T @ white, white.sum(0)])

    total = summed(embeddings, d, products, (k + 1, k), 0)
    mean = total[k] / model.n
    off = np.abs(total[:k] / model.n - np.outer(mean, mean) - np.eye(k))
    real = np.flatnonzero(model.varies()[:k])
    error = float(off[np.ix_(real, real)].max(initial=0))
    explained = model.eigenvalues[:k] / model.trace if model.trace else np.zeros(k)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                places, x = whole_numbers(part["embedding"], d)
                rows, far = np.repeat(np.arange(len(x)), k), model.deviation(x)
                yield pa.RecordBatch.from_arrays([
                    part["vec_id"].take(pa.array(places[rows])),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), model.n)),
                    pa.array(far.data[rows], mask=np.ma.getmaskarray(far)[rows]),
                    pa.array(model.whiten(x)[:, :k].ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                           "identity_error"])

    return embeddings.select("vec_id", "embedding").mapInArrow(project, result)


def corpus_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whiten(corpus_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
