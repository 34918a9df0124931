"""Nearest-center expressions for two-dimensional points.

Centers are small (k per model) and are passed as literals, so assignment is
a projection inside whole-stage code generation: no join and no shuffle.
Distances are squared Euclidean distances in degrees; ties go to the lower
cluster index because the (sq_dist, cluster) structs compare field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(lat: Column, lon: Column, c_lat: Column, c_lon: Column) -> Column:
    dlat = lat - c_lat
    dlon = lon - c_lon
    return dlat * dlat + dlon * dlon


def nearest_center(lat: Column, lon: Column, centers: Sequence[tuple[int, float, float]]) -> Column:
    """struct(sq_dist double, cluster int) of the nearest literal center.

    ``centers`` is a sequence of (cluster index, latitude, longitude).
    """
    if not centers:
        raise ValueError("a model needs at least one center")
    options = [
        F.struct(
            squared_distance(lat, lon, F.lit(float(c_lat)), F.lit(float(c_lon))).alias("sq_dist"),
            F.lit(int(idx)).alias("cluster"),
        )
        for idx, c_lat, c_lon in centers
    ]
    return options[0] if len(options) == 1 else F.least(*options)


def nearest_in_array(lat: Column, lon: Column, centers: Column) -> Column:
    """struct(sq_dist, cluster) of the nearest center in an array<struct<lat, lon>> column."""
    return F.array_min(
        F.transform(
            centers,
            lambda c, i: F.struct(
                squared_distance(lat, lon, c["lat"], c["lon"]).alias("sq_dist"),
                i.alias("cluster"),
            ),
        )
    )


def nearest_in_vectors(features: Column, centers: Column) -> Column:
    """struct(sq_dist, cluster) for array<double> features against array<array<double>> centers."""
    return F.array_min(
        F.transform(
            centers,
            lambda c, i: F.struct(
                F.aggregate(
                    F.zip_with(features, c, lambda x, y: (x - y) * (x - y)),
                    F.lit(0.0),
                    lambda acc, v: acc + v,
                ).alias("sq_dist"),
                i.alias("cluster"),
            ),
        )
    )
