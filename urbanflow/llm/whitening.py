"""Whitens embeddings: centres them, turns them onto their principal axes and
scales every axis to unit variance.

Centred rows are reduced by QR block by block, so no covariance is formed and
nothing larger than a square of the dimensions leaves a task. The singular
values of what remains, and their vectors, give the axes (``bidiagonal``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.bidiagonal import right_singular
from urbanflow.llm.vectors import matrix

#: Factors of so many partitions are merged in one task.
MERGED = 256
#: Axes with less than this share of the largest variance are rounding noise.
NOISE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the ``n`` fitted vectors, the ``axes`` as columns, each with
    its ``variances``, and the variance of all dimensions in ``total``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distance to the mean, subtracted from the whole part first."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], np.int64).T
        return (vectors - whole) - rest / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))


def _triangle(rows: np.ndarray) -> np.ndarray:
    """R of the rows' QR factorisation, filled up to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learns the whitening from all rows of ``vectors``, whose column
    ``vector`` is an array of long.

    Null and empty vectors take no part, nor do those of another length than
    most have (of the smallest such length, if several tie). Repeated rows
    count each time. Axes without variance are left out, so there may be fewer
    than ``components``. None if there is no vector at all.
    """
    entries = vectors.select(F.size("vector").alias("length"), F.posexplode("vector").alias("place", "entry"))
    per_place = entries.groupBy("length", "place").agg(F.count("*").alias("n"), F.sum("entry").alias("total"))
    per_length = per_place.groupBy("length").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals")
    )
    most = per_length.orderBy(F.desc("n"), "length").first()
    if most is None:
        return None
    dims, sums = most.length, [t.total for t in most.totals]
    mean = Whitening(most.n, sums, np.empty((dims, 0)), np.empty(0), 0.0)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, dims))
        for batch in batches:
            if batch.num_rows:
                factor = _triangle(np.vstack([factor, mean.centred(matrix(batch.column("vector")))]))
        if len(factor):
            part = TaskContext.get().partitionId() // MERGED
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "factor": [factor.tobytes()]})

    def merged(factors: pd.DataFrame) -> pd.DataFrame:
        rows = [np.frombuffer(f).reshape(dims, dims) for f in factors.sort_values("factor").factor]
        return pd.DataFrame({"factor": [_triangle(np.vstack(rows)).tobytes()]})

    blocks = vectors.where(F.size("vector") == dims).select("vector").mapInArrow(reduced, "part int, factor binary")
    left = blocks.groupBy("part").applyInPandas(merged, "factor binary").toPandas()
    r = np.frombuffer(merged(left).factor[0]).reshape(dims, dims)
    squares, axes = right_singular(r)
    kept = int((squares[:components] > NOISE * squares[0]).sum())
    return Whitening(most.n, sums, axes[:, :kept], squares[:kept] / most.n, float((r**2).sum()) / most.n)


def whiten(vectors: DataFrame, model: Whitening, into: str = "whitened") -> DataFrame:
    """Adds the whitened vector, an array of double, as column ``into``; null
    for vectors that could take no part in the fit."""
    dims = len(model.sums)

    @F.pandas_udf("array<double>")
    def apply(column: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(column)))) if len(column) else pd.Series(dtype=object)

    usable = F.coalesce(F.size("vector") == dims, F.lit(False))
    filled = F.when(usable, F.col("vector")).otherwise(F.array_repeat(F.lit(0).cast("long"), dims))
    return vectors.withColumn(into, F.when(usable, apply(filled)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance, measured on all fitted rows,
    is from the identity: the largest absolute entry of the difference."""
    k, dims = len(model.variances), len(model.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            rows = model.apply(matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, k))
            total += np.vstack([rows.T @ rows, rows.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(total.size), pa.int32()), "value": total.ravel()})

    parts = vectors.where(F.size("vector") == dims).select("vector").mapInArrow(products, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas().value.to_numpy()
    if not k:
        return 0.0
    covariance = sums.reshape(k + 1, k) / model.n
    return float(np.abs(covariance[:k] - np.outer(covariance[k], covariance[k]) - np.eye(k)).max())
