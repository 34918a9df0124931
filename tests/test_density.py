"""Density clusters against comparing every pair of points."""

import math
import random

import numpy as np
import pytest

from landfall.operators import points
from landfall.operators.density import density_clusters
from landfall.plans import clustering
from landfall.sources import tables

PICK = random.Random(11)


def plain_clusters(points, radius, least):
    """{(lat, lon): (cluster, core)} by comparing all pairs."""
    points = np.array(points, float).reshape(-1, 2) + 0.0
    off = points[:, None] - points[None]
    near = np.sqrt(off[..., 0] * off[..., 0] + off[..., 1] * off[..., 1]) <= radius
    core = near.sum(axis=1) >= least
    cluster = np.full(len(points), -1)
    number = 0
    for start in sorted(np.flatnonzero(core), key=lambda i: tuple(points[i])):
        if cluster[start] < 0:
            todo = [start]
            cluster[start] = number
            while todo:
                fresh = np.flatnonzero(near[todo.pop()] & core & (cluster < 0))
                cluster[fresh] = number
                todo += fresh.tolist()
            number += 1
    for i in np.flatnonzero(~core):
        around = cluster[near[i] & core]
        cluster[i] = around.min() if len(around) else -1
    return {tuple(p): (int(c) if c >= 0 else None, bool(k)) for p, c, k in zip(points.tolist(), cluster, core, strict=True)}


def scattered():
    return [(PICK.uniform(40, 41), PICK.uniform(-4, -3)) for _ in range(700)]


def crowded():
    """Half of all points in one place, with rings and stray points at about the radius from it."""
    close = [(PICK.gauss(10, 0.01), PICK.gauss(20, 0.01)) for _ in range(900)]
    turns = [PICK.uniform(0, 6.3) for _ in range(300)]
    rings = [(10 + PICK.uniform(0.05, 0.12) * math.sin(t), 20 + PICK.uniform(0.05, 0.12) * math.cos(t)) for t in turns]
    return close + rings + [(PICK.uniform(9.5, 10.5), PICK.uniform(19.5, 20.5)) for _ in range(300)]


def rounded():
    """Many repeated positions, and exact ties between neighbours."""
    return [(round(PICK.uniform(-1, 1), 1) * 0.5, round(PICK.uniform(-1, 1), 1) * 0.5) for _ in range(900)] + [(-0.0, 0.0)]


@pytest.mark.parametrize("places", [scattered(), crowded(), rounded(), [], [(1.0, 2.0)], [(1.0, 2.0)] * 12],
                         ids=["scattered", "crowded", "rounded", "none", "one", "equal"])
def test_equals_comparing_all_pairs(spark, places):
    found = density_clusters(spark.createDataFrame(places, "lat double, lon double")).collect()
    wanted = plain_clusters(places, 0.05, 10)
    assert len(found) == len(wanted)
    assert {(r.lat, r.lon): (r.cluster, r.core) for r in found} == wanted


def test_every_point_line_gets_its_area(spark, sf001):
    found = clustering.density_cluster_locations(spark, sf001).toPandas().set_index(["path", "line_no"])
    places = points.points(tables.location_lines(spark, sf001)).toPandas()
    assert len(found) == len(places) and found.index.is_unique
    wanted = plain_clusters(places[["lat", "lon"]].to_numpy(), 0.05, 10)
    for row, place in zip(places.itertuples(), found.loc[list(zip(places["path"], places["line_no"]))].itertuples(), strict=True):
        cluster, core = wanted[row.lat + 0.0, row.lon + 0.0]
        assert place.core == core and (np.isnan(place.cluster) if cluster is None else place.cluster == cluster)
