"""Whitening of embeddings: projected on principal components and scaled to unit variance.

Spark sums up the vectors and their covariance, in each task first, so only a
matrix of the vectors' length leaves it.  That matrix's largest eigenvectors come from
:mod:`landfall.llm.eigen`, and the vectors are projected on them where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.eigen import largest_eigenvectors
from landfall.llm.tables import read_corpus

COMPONENTS = 32


@dataclass(frozen=True)
class Whitening:
    rows: int
    sums: np.ndarray
    """Sum of all vectors; exact for whole numbers."""
    values: np.ndarray
    """Variance along each component, falling."""
    vectors: np.ndarray
    """Components as columns."""
    total: float
    """Variance over all dimensions."""

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.rows)


def is_usable(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    bad = F.exists(vector, lambda e: e.isNull() | F.isnan(e) | (F.abs(e.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch, one matrix for each length that occurs."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        own = column.filter(pa.array(lengths == length))
        yield own.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def sum_vectors(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors in the only column; of several lengths the commonest counts, then the greater."""
    kind = vectors.schema[0].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                size = matrix.shape[1]
                rows[size] = rows.get(size, 0) + len(matrix)
                sums[size] = sums.get(size, 0) + matrix.sum(axis=0)
        for size, total in sums.items():
            yield pa.RecordBatch.from_pydict({"size": [size] * size, "at": range(size), "n": [rows[size]] * size, "sum": total})

    found = (vectors.mapInArrow(add, f"size long, at long, n long, sum {kind}")
             .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).toPandas())
    if found.empty:
        return 0, np.zeros(0)
    size = found.sort_values(["n", "size"])["size"].iloc[-1]
    own = found[found["size"] == size].sort_values("at")
    return int(own["n"].iloc[0]), own["sum"].to_numpy()


def covariance(vectors: DataFrame, rows: int, mean: np.ndarray) -> np.ndarray:
    """Covariance matrix of the vectors in the only column, with divisor ``rows``; ``mean`` is taken off first."""
    size = len(mean)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                if matrix.shape[1] == size:
                    centred = matrix - mean
                    total += centred.T @ centred
        if total.any():
            row, column = np.indices(total.shape)
            yield pa.RecordBatch.from_pydict({"row": row.ravel(), "column": column.ravel(), "sum": total.ravel()})

    found = vectors.mapInArrow(add, "row long, column long, sum double").groupBy("row", "column").agg(F.sum("sum")).toPandas()
    total = np.zeros((size, size))
    total[found["row"], found["column"]] = found.iloc[:, 2]
    return total / max(1, rows)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fitted on all vectors in the only column, which must be usable.

    Directions without variance have no component, so there may be fewer than asked
    for; there are none if all vectors are equal or there are no vectors.
    """
    rows, sums = sum_vectors(vectors)
    if not rows:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    spread = covariance(vectors, rows, sums / rows)
    values, found = largest_eigenvectors(spread, components)
    found = found * np.where(found[np.abs(found).argmax(axis=0), np.arange(len(values))] < 0, -1.0, 1.0)
    return Whitening(rows, sums, values, found, float(np.trace(spread)))


def whiten(vector: Column, model: Whitening) -> Column:
    """An array with the vector's value on every component; null for a vector of another length than the model's."""

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        fit = [v for v in vectors if v is not None and len(v) == len(model.mean)]
        done = iter((np.array(fit).reshape(-1, len(model.mean)) - model.mean) @ model.vectors / np.sqrt(model.values))
        return pd.Series([next(done) if v is not None and len(v) == len(model.mean) else None for v in vectors], dtype=object)

    return project(vector)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 strongest components of all embeddings, one row per component.

    Entries are first rounded down to whole 64ths and raised by a million, so that their
    sums are exact.  ``deviation`` is the squared distance to the mean times n squared; it
    is null if it does not fit in 64 bits.  ``identity_error`` says how far the covariance of the results is from the
    identity matrix.  Vectors of another length than most are left out, like those with
    missing or infinite entries.
    """
    rows = read_corpus(spark, folder, "embeddings").where(is_usable(F.col("embedding")))
    whole = F.transform("embedding", lambda e: F.floor(e.cast("double") * 64) + 1_000_000)
    rows = rows.select("vec_id", whole.alias("x"))
    model = fit_whitening(rows.select("x"))
    if not len(model.values):
        rows = rows.limit(0)
    placed = rows.where(F.size("x") == len(model.sums)).withColumn("whitened", whiten(F.col("x"), model))
    identity = covariance(placed.select("whitened"), model.rows, np.zeros(len(model.values)))
    error = float(np.abs(identity - np.eye(len(identity))).max(initial=0.0))
    apart = F.zip_with("x", F.lit([int(s) for s in model.sums]), lambda x, total: (x * model.rows - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    shares = F.lit([float(v / model.total) for v in model.values])
    return (placed.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
