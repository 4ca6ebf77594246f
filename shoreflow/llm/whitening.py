"""Whitening of embeddings: projections on the main directions of their spread, each with variance one.

The rows are reduced to a triangular matrix block by block: every task turns
its centred vectors into one such matrix, and these are merged the same way.
Only the last one, as wide as a vector is long, reaches the driver, which gets
the directions from its bidiagonal form. No product of the data with itself is
formed, so small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreflow.llm.bidiagonal import EPS, right_singular
from shoreflow.session import materialize

COMPONENTS = 16
STEPS = 64            # steps of the grid per unit of an entry
SHIFT = 1_000_000
LARGEST_ENTRY = 2.0 ** 40
ROWS_AT_ONCE = 4096
MERGING_TASKS = 64


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    """A list column without nulls, whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def on_grid(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers of grid steps.

    Null and empty vectors, vectors with null or non-finite entries or entries
    beyond :data:`LARGEST_ENTRY`, and vectors of another length than most are
    left out.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST_ENTRY))
    rows = embeddings.select("vec_id", entries.alias("v")).where((F.size("v") > 0) & finite)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (size["size"] if size else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(STEPS * c) + SHIFT).alias("x"))


def _sums(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``compute`` returns for a block of them; one row a task and place is exchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                total = total + compute(_matrix(batch.column(0).slice(at, ROWS_AT_ONCE)))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    found = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in found.orderBy("place").collect()])


def _triangle(rows: DataFrame, centre: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    def emit(triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()])], ["triangle"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                block = centre(_matrix(batch.column(0).slice(at, ROWS_AT_ONCE)))
                triangle = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        if len(triangle):
            yield emit(triangle)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, size))
        for batch in batches:
            for part in batch.column(0).to_pylist():
                triangle = np.linalg.qr(np.vstack([triangle, np.frombuffer(part).reshape(-1, size)]), mode="r")
        if len(triangle):
            yield emit(triangle)

    parts = rows.select("x").mapInArrow(reduce, "triangle binary")
    for tasks in (MERGING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(merge, "triangle binary")
    return np.frombuffer(parts.first().triangle).reshape(-1, size)


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component (from 1, by falling variance), with the vector's ``whitened`` coordinate.

    Vectors are compared on a grid (see :func:`on_grid`). The directions are
    fitted to each distinct vector once: ``n`` of them. ``explained`` is the
    component's share of their variance, and ``identity_error`` the largest
    entry by which the covariance of their whitened coordinates, measured on
    the data, differs from the identity. ``deviation`` is the exact sum of squares of
    ``n`` times the vector less the sum of the distinct ones.

    Copies of a vector get equal rows. Directions without variance have no
    rows, so fewer components come back if the vectors span fewer dimensions,
    and none if all are equal.
    """
    rows = on_grid(embeddings, vector)
    fitted = materialize(rows.select("x").distinct())
    columns = ("vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
               .format(embeddings.schema["vec_id"].dataType.simpleString()))
    n = fitted.count()
    if n < 2:
        return embeddings.sparkSession.createDataFrame([], columns)
    sums = _sums(fitted, lambda x: x.sum(0), "long")

    def centre(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    triangle = _triangle(fitted, centre, len(sums))
    squares, directions = right_singular(np.vstack([triangle, np.zeros((len(sums) - len(triangle), len(sums)))]), components)
    spread = squares[:components] > (EPS * len(sums)) ** 2 * squares[0]
    variances, directions = squares[:components][spread] / n, directions[:, spread]
    project = directions / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = centre(x) @ project
        return np.append(y.sum(0), (y.T @ y).ravel())

    measured = _sums(fitted, moments, "double") / n
    mean, products = measured[:len(variances)], measured[len(variances):].reshape(len(variances), -1)
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(len(variances))).max())
    explained = variances / (squares.sum() / n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(variances)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                x = _matrix(part.column(1))
                owner = np.repeat(np.arange(len(part)), count)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(owner), n)), pa.array(((n * x - sums) ** 2).sum(1)[owner]), pa.array((centre(x) @ project).ravel()),
                    pa.array(np.tile(explained, len(part))), pa.array(np.full(len(owner), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, columns)
