"""Helpers for tables of embedding vectors: usable rows, matrices of Arrow batches, sums over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries of the largest matrix made at a time.
ENTRIES = 1 << 22


def all_finite(vector: Column) -> Column:
    """True where a vector has entries and each is a finite number; never null."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The most frequent length of the vectors, the smaller of equally frequent ones; 0 without vectors."""
    lengths = vectors.groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    first = lengths.orderBy(F.desc("n"), "length").first()
    return first.length if first else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())


def pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that a matrix of their rows and ``width`` columns stays small."""
    most = max(1, ENTRIES // max(1, width))
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            yield batch.slice(at, most)


def summed(rows: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all batches of an array of ``size`` numbers of Spark type ``kind``.

    Every task adds up its own batches first, so that only the sums are dealt
    out and the driver receives one number for each place of the array.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = values(batch)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(size, dtype=np.int64), "total": total})

    found = rows.mapInArrow(add, f"place bigint, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    result = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    for r in found.collect():
        result[r.place] = r.total
    return result
