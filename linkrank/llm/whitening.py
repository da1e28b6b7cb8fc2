"""Whitening of embeddings: new coordinates without correlation, of variance 1.

The directions come from the centred vectors themselves, never from a matrix of
their products, so that small variances keep their accuracy. Each task reduces
its rows block by block to a triangle R with the same singular values (QR); the
triangles of all tasks are merged in two steps, and the last one, no larger than
the number of dimensions, is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.llm.bidiagonal import EPS, right_singular

ROWS_PER_BLOCK = 4096
# Tasks that merge the triangles of all others.
MERGING_TASKS = 32


@dataclass
class Whitening:
    """Fitted on ``n`` vectors: ``sums`` per dimension, and per component (by
    falling variance) its unit ``directions`` (rows), ``variances`` and the
    share of all variance that it explains. ``identity_error`` is the largest
    entry of the whitened vectors' covariance minus the identity."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, block: np.ndarray) -> np.ndarray:
        """Vectors less their mean; exact up to one rounding for integers."""
        sums = np.array(self.sums, dtype=block.dtype)
        if np.issubdtype(block.dtype, np.integer):
            return (block * self.n - sums) / self.n
        return block - sums / self.n

    def project(self, block: np.ndarray) -> np.ndarray:
        return self.centred(block) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def usable(vectors: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """Rows whose vector has ``size`` entries, none of them null, NaN or
    infinite. By default that is the length of most vectors (of equally common
    ones, the greatest). Entries become BIGINT or DOUBLE."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound)
    if size is None:
        common = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        size = common["size"] if common else 0
    entry = vectors.schema[vector].dataType.elementType
    kind = "bigint" if isinstance(entry, T.IntegralType) else "double"
    return rows.where(F.size(vector) == size).withColumn(vector, F.col(vector).cast(f"array<{kind}>"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
            part = batch.column(batch.num_columns - 1).slice(at, ROWS_PER_BLOCK)
            yield part.flatten().to_numpy().reshape(len(part), -1)


def _added(rows: DataFrame, vector: str, statistics: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of a fixed number of ``statistics`` over all blocks of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            found = statistics(block)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["values"])

    parts = rows.select(vector).mapInArrow(run, f"values ARRAY<{kind}>").select(F.posexplode("values").alias("place", "value"))
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r["value"] for r in found])


def _triangle(parts: Iterator[np.ndarray]) -> np.ndarray | None:
    """R of the QR decomposition of all rows of ``parts``."""
    r = None
    for part in parts:
        r = np.linalg.qr(part if r is None else np.vstack([r, part]), mode="r")
    return r


def _reduced(rows: DataFrame, vector: str, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """A square triangle with the singular values of all centred rows."""

    def out(r: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if r is not None:
            columns = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([r.ravel()], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["task", "r"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from out(_triangle(map(centred, _blocks(batches))))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (np.array(r.as_py()).reshape(-1, size) for batch in batches for r in batch.column(1))
        yield from out(_triangle(found))

    ddl = "task INT, r ARRAY<DOUBLE>"
    parts = rows.select(vector).mapInArrow(own, ddl).repartition(MERGING_TASKS, "task").mapInArrow(merged, ddl)
    r = _triangle(np.array(p["r"]).reshape(-1, size) for p in parts.orderBy("task").collect())
    return np.vstack([r, np.zeros((size - len(r), size))])


def fit_whitening(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from all usable
    rows of ``vectors``. Directions without variance can't be whitened and are
    left out; None if there is no usable row."""
    rows = usable(vectors, vector)
    entry = rows.schema[vector].dataType.elementType.simpleString()
    added = _added(rows, vector, lambda b: np.append(b.sum(axis=0), len(b)), entry)
    if not len(added):
        return None
    n, sums = int(added[-1]), added[:-1].tolist()
    none = np.zeros((0, len(sums)))
    found = Whitening(n, sums, none, none[:, 0], none[:, 0])
    squares, directions = right_singular(_reduced(rows, vector, found.centred, len(sums)))
    kept = int((squares > squares[0] * (EPS * len(sums)) ** 2).sum()) if squares[0] > 0 else 0
    kept = min(kept, components)
    if not kept:
        return found
    found.directions, found.variances = directions.T[:kept], squares[:kept] / n
    found.explained = squares[:kept] / squares.sum()

    def products(block: np.ndarray) -> np.ndarray:
        white = found.project(block)
        return np.append(white.T @ white, white.sum(axis=0))

    total = _added(rows, vector, products, "DOUBLE") / n
    mean = total[-kept:]
    covariance = total[:-kept].reshape(kept, kept) - np.outer(mean, mean)
    found.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return found


def whiten(vectors: DataFrame, fitted: Whitening | None, row_id: str, vector: str = "vector") -> DataFrame:
    """``row_id``, the vector and ``whitened`` (one number per component) of all
    usable rows.

    Rows with a null vector or one with null, NaN or infinite entries, or of
    another length than most, are left out. Repeated rows are whitened each,
    a null ``row_id`` stays null, other columns are ignored, and a table
    without usable rows gives none.
    """
    rows = usable(vectors, vector, len(fitted.sums) if fitted else 0)
    rows = rows.select(F.col(row_id).cast("bigint").alias(row_id), vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
                part = batch.slice(at, ROWS_PER_BLOCK)
                white = np.concatenate([fitted.project(block) for block in _blocks(iter([part]))])
                columns = [*part.columns, pa.array(list(white), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, [row_id, vector, "whitened"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def squared_deviation(vector: Column, fitted: Whitening) -> Column:
    """Exact squared distance, times ``n`` squared, of an integer vector from
    the mean."""
    apart = F.zip_with(vector, F.lit(fitted.sums).cast("array<bigint>"), lambda x, s: (x * F.lit(fitted.n) - s) * (x * F.lit(fitted.n) - s))
    return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: total + x)
