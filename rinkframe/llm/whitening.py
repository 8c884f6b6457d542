"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed up where the vectors are read, from vectors that are
centred first.  Its eigenvectors are found in two precisions: a fast solution in 32 bits is
refined by the iteration of Ogita and Aishima, which consists of matrix products in
higher precision and about doubles the number of right digits each time.  The
iteration cannot tell eigenvectors of nearly equal eigenvalues apart.  Each such cluster is solved on its own:
the matrix, projected on the cluster and shifted by its eigenvalue, is small and has no other part
that its digits could be lost to.

Vectors are arrays of integers (embeddings in fixed point), so that sums over all rows are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Components with less than this share of the greatest variance are rounding errors.
NO_VARIANCE = 1e-13


def is_finite_vector(column: str) -> Column:
    """True for arrays of finite numbers; false for null and for arrays with a null, NaN or infinite entry."""
    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(entry.cast("double"))

    return F.coalesce(F.forall(column, finite), F.lit(False))


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One step of the iteration: better eigenvectors, their eigenvalues, the largest correction, and
    how close eigenvalues may be that it can't tell apart."""
    lack = np.eye(len(matrix)) - vectors.T @ vectors
    product = vectors.T @ (matrix @ vectors)
    values = np.diag(product) / (1 - np.diag(lack))
    unclear = 2 * (np.linalg.norm((product - np.diag(values)).astype(float)) + np.linalg.norm(matrix.astype(float)) * np.linalg.norm(lack.astype(float)))
    distance = values[None, :] - values[:, None]
    apart = np.abs(distance) > unclear
    correction = np.where(apart, (product + values[None, :] * lack) / np.where(apart, distance, 1), lack / 2)
    return vectors + vectors @ correction, values, float(np.abs(correction).max()), unclear


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    The greatest entry of each vector is positive."""
    scale = float(np.abs(matrix).max()) or 1.0
    exact = np.asarray(matrix, np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        vectors, values, change, unclear = refined(exact, vectors)
        order = np.argsort(-values)
        vectors, values = vectors[:, order], values[order]
        ends = [0, *(np.flatnonzero(values[:-1] - values[1:] > unclear) + 1), len(values)]
        for a, b in zip(ends, ends[1:]):
            if b - a > 1:
                own = vectors[:, a:b]
                shifted = own.T @ (exact @ own - values[a:b].mean() * own)
                size = float(np.abs(shifted).max()) or 1.0
                vectors[:, a:b] = own @ np.linalg.eigh((shifted / size).astype(float))[1][:, ::-1]
        if change < 1e-17:
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    vectors = vectors / np.sqrt((vectors ** 2).sum(0))
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _sums(vectors: DataFrame, partial, kind: str) -> dict[int, np.ndarray]:
    """Sums over all tasks of the arrays that ``partial`` gives for a stream of matrices of vectors, by key.
    Only the totals reach Spark's driver."""
    schema = f"key int, total array<{kind}>"

    def rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array([x.tolist() for x in found.values()], pa.list_(
            pa.int64() if kind == "bigint" else pa.float64()))], ["key", "total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows(partial(matrix for batch in batches for matrix in matrices(batch.column(0)).values()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, total in zip(*(column.to_pylist() for column in batch.columns)):
                found[key] = found.get(key, 0) + np.array(total)
        yield rows(found)

    merged = vectors.mapInArrow(first, schema).repartition("key").mapInArrow(merge, schema)
    return {key: np.array(total) for key, total in merged.collect()}


def matrices(column: pa.Array) -> dict[int, np.ndarray]:
    """The vectors of each length as the rows of a matrix."""
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    flat = column.values.to_numpy(zero_copy_only=False)
    return {int(size): flat[(ends[:-1][sizes == size, None] + np.arange(size))] for size in np.unique(sizes)}


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums``; for each component its variance, share of all variance and
    direction; and how far the covariance of the whitened vectors is from the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray
    identity_error: float | None = None

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distances from the mean.  Its whole part is taken off in integers, so that no digit is lost."""
        return (vectors - self.sums // self.n).astype(float) - self.sums % self.n / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The squared distance from the mean times ``n`` squared, exactly; None beyond 64 bits."""
        whole, rest = vectors - self.sums // self.n, self.sums % self.n
        largest = (int(np.abs(whole).max(initial=0)) + 1) * self.n
        if largest ** 2 * max(1, vectors.shape[1]) < 1 << 63:
            return ((self.n * whole - rest) ** 2).sum(1).tolist()
        exact = ((self.n * whole.astype(object) - rest.astype(object)) ** 2).sum(1)
        return [int(x) if x < 1 << 63 else None for x in exact]


def _usable(table: DataFrame, column: str) -> DataFrame:
    return table.where(is_finite_vector(column) & (F.size(column) > 0))


def fit_whitening(table: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit on all vectors of ``table`` that are neither null nor hold a null.

    ``column`` is an array of integers.  Vectors of another length than most are left out.  There are
    fewer than ``components`` if the vectors vary in fewer directions, and None stands for no vectors at all."""
    vectors = _usable(table, column).select(F.col(column).cast("array<bigint>"))

    def add(found: Iterator[np.ndarray]) -> dict[int, np.ndarray]:
        totals: dict[int, np.ndarray] = {}
        for matrix in found:
            size = matrix.shape[1]
            totals[size] = totals.get(size, 0) + np.append(matrix.sum(0), len(matrix))
        return totals

    totals = _sums(vectors, add, "bigint")
    if not totals:
        return None
    size = max(totals, key=lambda size: (totals[size][-1], size))
    model = Whitening(int(totals[size][-1]), totals[size][:-1], np.ones(0), np.ones(0), np.ones((size, 0)))

    def products(of) -> dict[int, np.ndarray]:
        def add(found: Iterator[np.ndarray]) -> dict[int, np.ndarray]:
            total = sum(part.T @ part for part in map(of, found))
            return dict(enumerate(total)) if isinstance(total, np.ndarray) else {}

        rows = _sums(vectors.where(F.size(column) == size), add, "double")
        return np.array([rows[i] for i in sorted(rows)]) / model.n

    covariance = products(model.centred)
    values, directions = eigenvectors(covariance)
    kept = (values > NO_VARIANCE * max(values[0], 0)) & (np.arange(size) < components)
    model.variances, model.directions = values[kept], directions[:, kept]
    if kept.any():
        model.explained = values[kept] / np.trace(covariance)
        model.identity_error = float(np.abs(products(model.whitened) - np.eye(kept.sum())).max())
    return model


def whiten(table: DataFrame, column: str, model: Whitening | None, keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """The columns ``keep`` of each vector's row as the struct ``row``, with ``deviation`` and the array
    ``whitened``, one entry for each component.

    Rows that can't be fitted on (see ``fit_whitening``) are left out."""
    rows = _usable(table, column).where(F.size(column) == (len(model.sums) if model else -1)).select(
        F.struct(*keep).alias("row"), F.col(column).cast("array<bigint>").alias("vector"))
    schema = StructType([*rows.select("row").schema, *StructType.fromDDL("deviation bigint, whitened array<double>")])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors in matrices(batch.column(1)).values():
                found = model.whitened(vectors)
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(vectors), pa.int64()), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(found.ravel()))], schema.names)

    return rows.mapInArrow(project, schema)
