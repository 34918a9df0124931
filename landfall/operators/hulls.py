"""Outlines of groups of points: the convex hull of each.

Every task keeps only the corners of what it has seen of a group, and the corners are
merged in two steps, so no task ever holds all points of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGES = 256
"""Groups of tasks whose corners are merged before all are."""


def _turns_left(a: tuple[float, float], b: tuple[float, float], c: tuple[float, float]) -> bool:
    """Whether the way from a over b to c, each (lat, lon), turns left on a map; exact."""
    one, other = (b[1] - a[1]) * (c[0] - a[0]), (b[0] - a[0]) * (c[1] - a[1])
    if abs(one - other) > 1e-14 * (abs(one) + abs(other)):
        return one > other
    (ay, ax), (by, bx), (cy, cx) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)


def convex_hull(points: np.ndarray) -> list[tuple[float, float]]:
    """Corners around the points (rows of lat, lon), counter-clockwise from the least; none on a straight line."""
    rows = list(map(tuple, np.unique(_outer(points) + 0.0, axis=0).tolist()))
    if len(rows) < 3:
        return rows
    corners = []
    for way in (rows, rows[::-1]):
        chain = []
        for p in way:
            while len(chain) > 1 and not _turns_left(chain[-2], chain[-1], p):
                chain.pop()
            chain.append(p)
        corners += chain[:-1]
    return corners


def _outer(points: np.ndarray) -> np.ndarray:
    """Most of the points that lie well inside the others are left out, as they can't be corners."""
    angles = np.arange(8) * np.pi / 4
    ring = points[(points @ np.stack([np.sin(angles), np.cos(angles)])).argmax(axis=0)] if len(points) > 50 else points[:0]
    inside = np.full(len(points), bool((ring != ring[:1]).any()))
    for a, b in zip(ring, np.roll(ring, -1, axis=0), strict=True):
        if (a != b).any():
            apart = points - a
            inside &= (b[1] - a[1]) * apart[:, 0] - (b[0] - a[0]) * apart[:, 1] > 1e-9 * np.abs(b - a).max()
    return points[~inside]


def outlines(points: DataFrame, group: str) -> DataFrame:
    """One row per corner of each group of ``points`` (``group``, lat, lon): ``group``, corner (from 0), latitude, longitude.

    Repeated points and their order do not matter.  A group of one position has one corner, and
    one with all positions on a line has two.  No points give an empty result.
    """
    kind = points.schema[group].dataType.simpleString()

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corners: dict = {}
        for batch in batches:
            for key, own in batch.to_pandas().groupby(group, dropna=False):
                seen = np.vstack([np.array(corners.get(key, [])).reshape(-1, 2), own[["lat", "lon"]].to_numpy()])
                corners[key] = convex_hull(seen)
        task = TaskContext.get().partitionId() % MERGES
        rows = [(key, task, *corner) for key, own in corners.items() for corner in own]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = [points_type, pa.int32(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         [group, "part", "lat", "lon"])

    def merge(own: pd.DataFrame) -> pd.DataFrame:
        found = np.array(convex_hull(own[["lat", "lon"]].to_numpy())).reshape(-1, 2)
        return pd.DataFrame({group: own[group].iloc[0], "corner": np.arange(len(found)), "lat": found[:, 0], "lon": found[:, 1]})

    points_type = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kind]
    schema = f"{group} {kind}, corner int, lat double, lon double"
    parts = points.select(group, "lat", "lon").mapInArrow(shrink, f"{group} {kind}, part int, lat double, lon double")
    merged = parts.groupBy(group, "part").applyInPandas(merge, schema).groupBy(group).applyInPandas(merge, schema)
    return merged.select(group, "corner", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
