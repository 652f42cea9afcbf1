"""Whiten embedding vectors: centre, rotate and scale them so that their leading components are uncorrelated.

Entries count in steps of 1/256: ``c`` becomes the whole number ``floor(256 * c)``.
Each distinct vector enters the statistics once, so copies don't bend them. The steps:

1. Every task reduces its vectors to a sum per dimension, and these to one sum.
2. Every task multiplies the centred vectors to one square matrix; its rows are added up apart from
   each other, so no task holds the matrices of all others.
3. The eigenvectors of this covariance (see :mod:`entityforge.llm.symmetric`) are the components.
   Only they go to the tasks, which project the vectors on them.
4. The covariance of the projected vectors is measured anew, to show how far it is from the identity.

Vectors that are null or empty, or hold null or non-finite entries, take no part. The most
frequent number of dimensions counts (the larger one at a tie), and vectors of another one take no part. Rows that
repeat an id each get their own result. Components without any variance are left out, so vectors that are
all equal have none, and neither has an empty table. Entries beyond 64 bits count as the nearest such number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.symmetric import leading
from entityforge.llm.texts import durable, read_corpus

STEPS = 256
COMPONENTS = 4
_LIMIT = 2.0**63


class Whitening(NamedTuple):
    """What is known of a table of vectors."""

    count: int  #: distinct vectors
    total: list[int]  #: their sum per dimension
    values: np.ndarray  #: variance along each component, falling
    vectors: np.ndarray  #: the components, as columns
    variance: float  #: variance in all dimensions together
    error: float  #: largest difference between the covariance of the whitened vectors and the identity

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Its whole part goes first, so large means cost no digits."""
        whole = np.array([t // self.count for t in self.total])
        rest = np.array([t % self.count / self.count for t in self.total])
        return (numbers - whole) - rest

    def deviations(self, numbers: np.ndarray) -> pa.Array:
        """Exact sum over dimensions of ``(count * x - total) ** 2``; null where it takes over 64 bits."""
        rough = (self.centred(numbers) ** 2).sum(axis=1) * float(self.count) ** 2
        # Products and sums wrap around at 64 bits, which cancels out where the result fits.
        total = np.array([t % (1 << 64) for t in self.total], np.uint64)
        parts = numbers.view(np.uint64) * np.uint64(self.count) - total
        return pa.array((parts * parts).sum(axis=1, dtype=np.uint64).view(np.int64), mask=rough >= _LIMIT * (1 - 1e-9))

    def whitened(self, numbers: np.ndarray) -> np.ndarray:
        return self.centred(numbers) @ (self.vectors / np.sqrt(self.values))


def _numbers(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and whole numbers of the usable vectors, by number of dimensions."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    start = np.cumsum(sizes) - sizes
    found = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[start[rows][:, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        scaled = np.clip(np.floor(matrix[usable] * float(STEPS)), -_LIMIT, np.nextafter(_LIMIT, 0))
        found.append((rows[usable], scaled.astype(np.int64)))
    return found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes, in the narrowest whole numbers that hold it; equal vectors give equal bytes."""
    for batch in batches:
        for _, numbers in _numbers(batch.column(0)):
            reach = np.maximum(numbers.max(axis=1, initial=0), ~numbers.min(axis=1, initial=0))
            width = np.searchsorted([1 << 15, 1 << 31], reach, side="right")
            for k, kind in enumerate(("<i2", "<i4", "<i8")):
                part = numbers[width == k].astype(kind)
                packed = pa.array([row.tobytes() for row in part], pa.binary())
                yield pa.record_batch({"size": pa.array(np.full(len(part), numbers.shape[1], np.int32)), "packed": packed})


def _unpacked(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The vectors of a batch in matrices of one width each."""
    column = batch.column("packed")
    widths = np.asarray(pc.binary_length(column)) // size
    for width in np.unique(widths).tolist():
        part = column.filter(pa.array(widths == width))
        yield np.frombuffer(b"".join(part.to_pylist()), f"<i{width}").reshape(-1, size).astype(np.int64)


def _summed(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``measure`` makes of many at once.

    Every task adds up its own, and the rows of the tasks' matrices are added up in groups of their own.
    """

    def partial(batches):
        total = None
        for batch in batches:
            for numbers in _unpacked(batch, size):
                part = measure(numbers)
                total = part if total is None else total + part
        if total is not None:
            kind = pa.list_(pa.from_numpy_dtype(total.dtype))
            yield pa.record_batch({"line": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total), kind)})

    def add(table: pa.Table) -> pa.Table:
        entries = table.column("entries").combine_chunks()
        total = entries.flatten().to_numpy().reshape(len(entries), -1).sum(axis=0)
        return pa.table({"line": table.column("line")[:1], "entries": pa.array([total], entries.type)})

    kind = "long" if measure(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    schema = f"line int, entries array<{kind}>"
    rows = vectors.select("packed").mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema)
    return np.array([row.entries for row in rows.orderBy("line").collect()])


def fit(vectors: DataFrame, *, embedding: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Find the leading components of the vectors in a column; None if none takes part."""
    distinct = durable(vectors.select(embedding).mapInArrow(_packed, "size int, packed binary").distinct())
    sizes = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, count = sizes
    distinct = distinct.where(F.col("size") == size)
    # The upper and lower halves are added up apart, so that no sum overflows.
    halves = _summed(distinct, size, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]))
    total = [(int(high) << 32) + int(low) for high, low in halves.T]
    rough = Whitening(count, total, np.ones(size), np.eye(size), 0.0, 0.0)

    def products(points: np.ndarray) -> np.ndarray:
        return points.T @ points

    covariance = _summed(distinct, size, lambda x: products(rough.centred(x))) / count
    variance = float(covariance.trace())
    values, axes = leading(covariance, components)
    real = values > variance * size * np.finfo(np.float64).eps
    found = rough._replace(values=values[real], vectors=axes[:, real], variance=variance)
    if not real.any():
        return found
    measured = _summed(distinct, size, lambda x: products(found.whitened(x))) / count
    return found._replace(error=float(np.abs(measured - np.eye(len(measured))).max()))


def whiten(vectors: DataFrame, fitted: Whitening, *, embedding: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one number per component) of every vector that takes part."""

    def project(batches):
        for batch in batches:
            for rows, numbers in _numbers(batch.column(1)):
                if numbers.shape[1] == len(fitted.total):
                    points = pa.array(list(fitted.whitened(numbers)), pa.list_(pa.float64()))
                    columns = [batch.column(0).take(pa.array(rows)), fitted.deviations(numbers), points]
                    yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long"), embedding)
    return rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitening_report(spark, folder: str) -> DataFrame:
    """Every vector's place on each of the leading components, with what these explain."""
    vectors = read_corpus(spark, folder, "embeddings")
    fitted = fit(vectors)
    if fitted is None:
        fitted = Whitening(1, [], np.zeros(0), np.zeros((0, 0)), 1.0, 0.0)
    explained = F.array(*(F.lit(float(v / fitted.variance)) for v in fitted.values)).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.error).alias("identity_error"),
    )
