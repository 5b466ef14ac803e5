"""Whitening of embeddings: uncorrelated components of variance one.

Entries are put on a grid of whole numbers, so sums are exact and every run gives the same mean.
The scatter of the centred vectors is summed on Spark. It is a small square matrix, which is factored on
the driver: pivoted Cholesky, then one-sided Jacobi rotations of the triangular factor until its
columns are orthogonal. Their squared lengths are the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.session import cut_lineage

#: Grid values are kept as 32-bit numbers; entries beyond them count as the nearest such number.
GRID_LIMIT = (1 << 31) - 1
#: Matrix entries that a task works on at a time.
RUN_ENTRIES = 1 << 22


def _grid_vectors(column: pa.Array, size: int, scale: float, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in `column`, and their entries on the grid."""
    right_length = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    entries = pc.cast(column.filter(right_length).flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = np.isfinite(entries).all(axis=1)
    values = np.floor(entries[usable] * scale) + offset
    return np.flatnonzero(right_length.to_numpy(zero_copy_only=False))[usable], values.clip(-GRID_LIMIT, GRID_LIMIT).astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, RUN_ENTRIES // size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class _Centre:
    """Mean of n grid vectors as whole numbers: `total` is their sum."""

    def __init__(self, n: int, total: list[int]):
        self.n, self.total = n, total
        self.whole = np.array([t // n for t in total], np.int64)
        self.rest = np.array([t % n / n for t in total])

    def centred(self, values: np.ndarray) -> np.ndarray:
        return (values - self.whole).astype(np.float64) - self.rest

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """Exact sum of (n * value - total)^2 per vector; None where it exceeds a 64-bit number."""
        rest = np.array([t % self.n for t in self.total], object)
        furthest = int(np.abs(values - self.whole).max(initial=0) + 1) * self.n
        kind = np.int64 if furthest**2 * len(self.total) < 1 << 63 else object
        sums = (((values - self.whole).astype(kind) * self.n - rest.astype(kind)) ** 2).sum(axis=1)
        return [int(s) if s < 1 << 63 else None for s in sums]


def _summed(fit: DataFrame, size: int, matrix) -> np.ndarray:
    """Sum over all tasks of the matrix that `matrix` makes of a task's grid vectors.

    A task gives one row per line of its matrix, and Spark sums those column by column.
    """
    like = matrix(np.zeros((0, size), np.int64))
    width = like.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _runs(batches, size):
            values = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4").reshape(-1, size).astype(np.int64)
            total = matrix(values) if total is None else total + matrix(values)
        if total is not None:
            ends = np.arange(0, total.size + 1, width, dtype=np.int32)
            yield pa.record_batch({"line": np.arange(len(total), dtype=np.int32), "cells": pa.ListArray.from_arrays(ends, total.reshape(-1))})

    lines = fit.mapInArrow(partial, f"line int, cells array<{'long' if like.dtype.kind == 'i' else 'double'}>")
    sums = lines.groupBy("line").agg(*[F.sum(F.col("cells")[j]).alias(f"c{j}") for j in range(width)]).orderBy("line").toArrow()
    return np.column_stack([sums[f"c{j}"].to_numpy() for j in range(width)])


def cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """Factor G with G G' = `matrix`, by Cholesky with pivoting; as many columns as the matrix has rank."""
    rest, columns = matrix.astype(np.float64).copy(), []
    least = len(matrix) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), -1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """`factor` after plane rotations of pairs of columns that leave all columns orthogonal.

    Each pass turns every pair once; the pairs of a step share no column and are turned together.
    """
    width = factor.shape[1] + factor.shape[1] % 2
    out = np.zeros((len(factor), width))
    out[:, : factor.shape[1]] = factor
    order, done = np.arange(width), width < 2
    while not done:
        worst = 0.0
        for _ in range(width - 1):
            a, b = order[: width // 2], order[: width // 2 - 1 : -1]
            left, right = out[:, a], out[:, b]
            p, q, s = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            cosine = np.abs(s) / np.maximum(np.sqrt(p * q), np.finfo(float).tiny)
            turned = cosine > np.finfo(float).eps * len(factor)
            zeta = (q - p) / np.where(turned, 2 * s, 1)
            tangent = np.where(turned, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, tangent)
            out[:, a], out[:, b] = c * left - c * tangent * right, c * tangent * left + c * right
            worst = max(worst, float(turned.any()))
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        done = not worst
    return out


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero in falling order, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(cholesky_factor(covariance))
    lengths = np.sqrt((columns**2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, scale: float = 64, offset: int = 0
) -> DataFrame:
    """Whitened components of every vector, in one row per vector and component.

    An entry c counts as floor(scale * c) + offset. Mean and covariance are those of the different
    vectors, each taken once. Returns the id, component (from 1, by falling variance), n (different
    vectors), deviation (exact sum over dimensions of (n * entry - sum)^2; null if beyond a long),
    whitened, explained (share of the whole variance) and identity_error (largest difference between
    the covariance of `whitened` and the identity matrix).

    Left out are null vectors, those with a null or non-finite entry, and those whose length is not the
    most common one (the longest of several such). Directions without variance give no
    component, so a table with a single different vector gives no rows. Repeated ids and rows all count.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    id_type = dict(rows.dtypes)["id"]
    schema = f"id {id_type}, component int, deviation long, whitened double, explained double"
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()

    def finished(found: DataFrame, n: int, identity_error: float) -> DataFrame:
        return found.select(
            F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
            F.lit(identity_error).cast("double").alias("identity_error"),
        )

    nothing = finished(rows.sparkSession.createDataFrame([], schema), 0, 0.0)
    if common is None:
        return nothing
    size = common["length"]

    def to_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches, size):
            _, values = _grid_vectors(batch.column(0), size, scale, offset)
            yield pa.record_batch({"entries": pa.array([v.tobytes() for v in values.astype("<i4")], pa.binary())})

    fit = cut_lineage(rows.select("vector").mapInArrow(to_grid, "entries binary").distinct())
    n = fit.count()
    if n == 0:
        return nothing
    centre = _Centre(n, _summed(fit, size, lambda values: values.sum(axis=0, keepdims=True))[0].tolist())

    def scatter(values: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
        centred = centre.centred(values) if basis is None else centre.centred(values) @ basis
        return centred.T @ centred

    covariance = _summed(fit, size, scatter) / n
    variances, directions = principal_components(covariance)
    kept = min(components, len(variances))
    if kept == 0:
        return nothing
    basis = directions[:, :kept] / np.sqrt(variances[:kept])
    explained = variances[:kept] / np.trace(covariance)
    identity_error = np.abs(_summed(fit, size, lambda v: scatter(v, basis)) / n - np.eye(kept)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _runs(batches, size):
            places, values = _grid_vectors(batch.column(1), size, scale, offset)
            yield pa.record_batch({
                "id": batch.column(0).take(pa.array(np.repeat(places, kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(places)),
                "deviation": pa.array(centre.deviations(values), pa.int64()).take(pa.array(np.repeat(np.arange(len(places)), kept))),
                "whitened": (centre.centred(values) @ basis).reshape(-1),
                "explained": np.tile(explained, len(places)),
            })

    return finished(rows.mapInArrow(project, schema), n, float(identity_error))
