"""Small weighted summaries of location points, one per landing day.

A summary groups a day's points into cells and keeps of each cell the number of
points, their mean and their squared distances to it.  Summaries of any days can be put
together and clustered in place of the points, so lines are read only once.  Cells are split where
points lie furthest apart, so the error is small against the distances that a fit leaves, whether
the points are spread over the globe or crowded in one street.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import merge
from landfall.sources import scratch

CELLS = 1000  # a summary holds less than twice as many
HELD_POINTS = 200_000  # points that a task gathers before it summarises them
SUMMARIES_PER_MERGE = 64
STARTS = 20
MAX_PASSES = 1000

CELL = pa.struct([("points", pa.int64()), ("lat", pa.float64()), ("lon", pa.float64()), ("spread", pa.float64())])
CELLS_TYPE = "array<struct<points:bigint,lat:double,lon:double,spread:double>>"
PIECE = pa.schema([("day", pa.date32()), ("piece", pa.int64()), ("cells", pa.list_(CELL))])


def condense(cells: np.ndarray) -> np.ndarray:
    """Rows of (points, lat, lon, spread) merged into fewer than ``2 * CELLS`` such rows.

    A cell is split at its mean, along its longer side, as long as it holds more than its share of all
    squared distances.  Points are merged only if they are equal or there are too many places to keep.
    """
    if not len(cells):
        return cells
    weight, at = cells[:, 0], cells[:, 1:3]
    group, rows = np.zeros(len(cells), int), np.arange(len(cells))

    def totals(values: np.ndarray) -> np.ndarray:
        return np.bincount(group, values)

    count = 0
    while True:
        points = totals(weight)
        base = np.empty((len(points), 2))
        base[group] = at  # any member: measured from it, the mean of equal points is exact
        away = at - base[group]
        mean = base + np.stack([totals(weight * away[:, i]) / points for i in (0, 1)], axis=1)
        squares = np.stack([totals(weight * (at[:, i] - mean[group, i]) ** 2) for i in (0, 1)], axis=1)
        cost = squares.sum(axis=1)
        wide = cost > cost.sum() / CELLS
        if len(points) >= CELLS or len(points) == count or not wide.any():
            return np.column_stack([points, mean, cost + totals(cells[:, 3])])
        count = len(points)
        axis = squares.argmax(axis=1)[group]
        upper = wide[group] & (at[rows, axis] > mean[group, axis])
        group = np.where(upper, group + count, group)
        used = np.bincount(group) > 0
        group = (np.cumsum(used) - 1)[group]


def _unpack(cells: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([chunk.flatten() for chunk in cells.chunks]) if cells.num_chunks else pa.array([], CELL)
    return np.column_stack([flat.field(i).to_numpy(zero_copy_only=False).astype(float) for i in range(4)])


def _pack(day, piece: int, cells: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(cells[:, 0].astype("int64")), *(pa.array(cells[:, i]) for i in (1, 2, 3))]
    packed = pa.ListArray.from_arrays(pa.array([0, len(cells)], pa.int32()),
                                      pa.StructArray.from_arrays(columns, fields=list(CELL)))
    return pa.RecordBatch.from_arrays([pa.array([day], pa.date32()), pa.array([piece], pa.int64()), packed], schema=PIECE)


def _summarise_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    held, waiting = [], 0

    def summaries() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        days = table["day"].cast(pa.int32()).to_numpy()
        at = np.column_stack([table["lat"].to_numpy(), table["lon"].to_numpy()])
        for day in np.unique(days):
            here = at[days == day]
            yield _pack(int(day), piece, condense(np.column_stack([np.ones(len(here)), here, np.zeros(len(here))])))

    for batch in batches:
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= HELD_POINTS:
            yield from summaries()
            held, waiting, piece = [], 0, piece + 1
    if waiting:
        yield from summaries()


def _merge_pieces(pieces: pa.Table) -> pa.Table:
    merged = condense(_unpack(pieces["cells"]))
    return pa.Table.from_batches([_pack(pieces["day"].cast(pa.int32())[0].as_py(), pieces["piece"][0].as_py(), merged)])


def summarise_days(points: DataFrame) -> DataFrame:
    """(day, cells) for every day of ``points`` (day, lat, lon).

    Tasks summarise what they read.  Their summaries are merged a few at a time, so no task receives all
    of a day, however large it is.
    """
    kind = f"day date, piece bigint, cells {CELLS_TYPE}"
    pieces = scratch.written(points.select("day", "lat", "lon").mapInArrow(_summarise_task, kind), "day-summaries")
    most = pieces.groupBy("day").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        most = -(-most // SUMMARIES_PER_MERGE)
        pieces = (pieces.withColumn("piece", F.pmod(F.xxhash64("piece"), F.lit(most)))
                  .groupBy("day", "piece").applyInArrow(_merge_pieces, kind))
    return pieces.select("day", "cells")


def store_days(spark: SparkSession, days: DataFrame, points: DataFrame, table_path: str) -> None:
    """Summarise ``points`` and put the result in place of what the table holds of ``days`` (day).

    Other days stay as they are.  A day that no longer has points gets an empty summary.
    """
    fresh = days.distinct().join(summarise_days(points), "day", "left").select(
        "day", F.lit(merge.current_version(spark, table_path)[0] + 1).alias("version"),
        F.coalesce("cells", F.array().cast(CELLS_TYPE)).alias("cells"))
    merge.upsert(spark, fresh, table_path, "day", ["version"], ["cells"])


def fit_cells(cells: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """At most ``k`` centers of weighted cells, ascending, and the squared distances that they leave.

    The best of several starts on fewer cells is continued on all of them.  There are fewer centers only if
    there are fewer places.
    """
    draw = np.random.default_rng(0)

    def distances(of: np.ndarray, centers: np.ndarray) -> np.ndarray:
        return ((of[:, None, 1:3] - centers[None]) ** 2).sum(axis=2)

    def settle(of: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, float]:
        nearest = None
        for _ in range(MAX_PASSES):
            before, nearest = nearest, distances(of, centers).argmin(axis=1)
            if before is not None and (before == nearest).all():
                break
            centers = centers.copy()
            for i in np.unique(nearest):
                mine, base = of[nearest == i], centers[i]
                centers[i] = base + np.average(mine[:, 1:3] - base, axis=0, weights=mine[:, 0])
        return centers, float((of[:, 0] * distances(of, centers).min(axis=1) + of[:, 3]).sum())

    few = condense(cells)
    fits = []
    for _ in range(STARTS):
        centers = few[[draw.choice(len(few), p=few[:, 0] / few[:, 0].sum())], 1:3]
        while len(centers) < k:
            pull = few[:, 0] * distances(few, centers).min(axis=1)
            if not pull.any():
                break
            centers = np.vstack([centers, few[draw.choice(len(few), p=pull / pull.sum()), 1:3]])
        fits.append(settle(few, centers))
    centers, cost = settle(cells, min(fits, key=lambda fit: fit[1])[0])
    return centers[np.lexsort((centers[:, 1], centers[:, 0]))], cost


def rolling_clusters(summaries: DataFrame, days: int, k: int) -> DataFrame:
    """For every day with points, the ``k`` centers of the last ``days`` days: day, cluster, latitude, longitude, points, wssse."""

    def fit(window: pa.Table) -> pa.Table:
        cells = _unpack(window["cells"])
        centers, cost = fit_cells(cells, k)
        size = len(centers)
        return pa.table({"day": pa.array([window["day"][0].as_py()] * size, pa.date32()),
                         "cluster": pa.array(range(size), pa.int32()), "latitude": centers[:, 0], "longitude": centers[:, 1],
                         "points": pa.array([int(cells[:, 0].sum())] * size, pa.int64()), "wssse": [cost] * size})

    filled = summaries.where(F.size("cells") > 0)
    until = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    windows = filled.select(until, "cells").join(filled.select("day"), "day", "left_semi")
    return windows.groupBy("day").applyInArrow(
        fit, "day date, cluster int, latitude double, longitude double, points bigint, wssse double")
