"""Whitening of embeddings: uncorrelated directions of equal spread, strongest first.

Vectors are rounded to whole steps, and equal ones are fitted and whitened only
once. The covariance weighs every distinct vector with one or with its number
of copies. It is summed over centred blocks by the tasks; the driver sees the
sums alone, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored
from tallyho.llm.vectors import all_finite, lists, matrix, summed, usual_length

STEPS = 256
# A direction with a smaller share of the variance than this has none but rounding errors.
NO_VARIANCE = 1e-13
LARGEST = 2**63 - 1
OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass
class Fit:
    """The fitted directions (columns of ``axes``), and what they were fitted to."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def centred_products(rows: DataFrame, column: str, centre: np.ndarray, weight: str) -> np.ndarray:
    """Weighted sum of the outer products of ``column`` minus ``centre``."""
    d = len(centre)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = matrix(batch.column(column), d) - centre
        return (centred.T @ (centred * batch.column(weight).to_numpy()[:, None])).ravel()

    return summed(rows, products, d * d, "double").reshape(d, d)


def fit(distinct: DataFrame, length: int, components: int) -> Fit:
    """Fit directions to distinct vectors ``x``, each weighing ``weight``."""

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        weight = batch.column("weight").to_numpy()
        return np.append(weight @ matrix(batch.column("x"), length), weight.sum())

    *sums, n = summed(distinct, totals, length + 1, "bigint").tolist()
    covariance = centred_products(distinct, "x", np.array(sums) / n, "weight") / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    axes, variances, trace = axes[:, order], variances[order], np.trace(covariance)
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))] < 0, -1, 1)
    explained = variances / trace if trace > 0 else np.zeros(len(order))
    return Fit(n, np.array(sums), axes, variances, explained)


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of (n * x - sums)^2 by row; null beyond the range of a long."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if x.shape[1] * most * most <= LARGEST:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v <= LARGEST else None for v in exact]


def whiten(embeddings: DataFrame, components: int = 4, weigh_copies: bool = False, steps: int = STEPS) -> DataFrame:
    """Rows (vec_id, component, n, deviation, whitened, explained, identity_error).

    ``embeddings`` has vec_id and embedding. Each entry c becomes the whole
    number floor(steps * c). One row is returned for each vector and each of
    the first ``components`` directions: the vector's coordinate along it
    divided by the standard deviation there. ``n`` is the weight of all
    distinct vectors, ``deviation`` the vector's squared distance from their
    mean times n^2, ``explained`` the direction's share of the variance and
    ``identity_error`` how far the covariance of the results is from the
    identity at most.

    Rows whose vector is null, empty, of another length than most vectors, or
    holds null or non-finite entries are left out; repeated rows come back
    repeated. A direction without variance has no coordinates: ``whitened`` is
    null there. An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    rows = embeddings.where(all_finite(F.col("embedding"))).select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("x"))
    length = usual_length(rows, "x")
    if not length:
        return spark.createDataFrame([], OUTPUT)
    rows = rows.where(F.size("x") == length)
    weight = F.count(F.lit(1)) if weigh_copies else F.max(F.lit(1).cast("bigint"))
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    fitted = fit(distinct, length, components)
    varied = fitted.explained > NO_VARIANCE
    scale = fitted.axes[:, varied] / np.sqrt(fitted.variances[varied])
    mean = fitted.sums / fitted.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), length)
            found = lists((x - mean) @ scale)
            deviation = pa.array(deviations(x, fitted.n, fitted.sums), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), deviation, found], ["x", "weight", "deviation", "whitened"])

    schema = "x array<bigint>, weight bigint, deviation bigint, whitened array<double>"
    once = stored(distinct.mapInArrow(project, schema), "whitened-vectors")
    error = 0.0
    if varied.any():
        spread = centred_products(once, "whitened", np.zeros(varied.sum()), "weight") / fitted.n
        error = float(np.abs(spread - np.eye(len(spread))).max())

    numbered = [
        F.struct(
            F.lit(k + 1).alias("component"),
            F.get("whitened", F.lit(k)).alias("whitened"),
            F.lit(float(share)).alias("explained"),
        )
        for k, share in enumerate(fitted.explained)
    ]
    parts = rows.join(once, "x").select("vec_id", "deviation", F.inline(F.array(*numbered)))
    return parts.select(
        "vec_id", "component", F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest directions of all distinct ones."""
    return whiten(read_table(spark, folder, "embeddings"))
