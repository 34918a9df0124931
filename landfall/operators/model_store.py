"""A small model store: k-means centers kept as a table.

A stored model is a set of rows (model_id, cluster_idx, center, k, max_iter,
saved_at), the same layout as the ``saved_centers`` table, so models this
package fits can be scored and refitted like models saved earlier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

STORE_SCHEMA = "model_id string, cluster_idx int, center array<double>, k int, max_iter int, saved_at timestamp"


def centers_table(spark: SparkSession, models: Mapping[str, Sequence[Sequence[float]]], k: Mapping[str, int] | int,
                  max_iter: Mapping[str, int] | int) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for mid, cs in models.items():
        kk = k[mid] if isinstance(k, Mapping) else k
        mi = max_iter[mid] if isinstance(max_iter, Mapping) else max_iter
        for i, c in enumerate(cs):
            rows.append((mid, i, [float(x) for x in c], int(kk), int(mi), now))
    return spark.createDataFrame(rows, STORE_SCHEMA)


def save_models(spark: SparkSession, models: Mapping[str, Sequence[Sequence[float]]], path: str,
                k: Mapping[str, int] | int, max_iter: Mapping[str, int] | int) -> None:
    """Write models to a new folder; fails when the folder exists."""
    centers_table(spark, models, k, max_iter).coalesce(1).write.mode("errorifexists").parquet(path)
