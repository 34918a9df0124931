"""Outlines against trying every pair of points as an edge."""

import random
from fractions import Fraction

import numpy as np
import pytest

from landfall.operators import hulls, points
from landfall.sources import tables

PICK = random.Random(2)


def plain_corners(points):
    """Corners by brute force: all other points lie left of an edge, or on it between its ends."""
    places = sorted({(a + 0.0, b + 0.0) for a, b in points})
    if len(places) < 2:
        return places

    def side(a, b, c):
        (ay, ax), (by, bx), (cy, cx) = (map(Fraction, p) for p in (a, b, c))
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    after = {}
    for a in places:
        for b in places:
            if a != b and all(side(a, b, c) > 0 or side(a, b, c) == 0 and min(a, b) <= c <= max(a, b) for c in places):
                after[a] = b
    corners = [places[0]]
    while after[corners[-1]] != places[0]:
        corners.append(after[corners[-1]])
    return corners


def clouds():
    yield [(PICK.randint(-3, 3) / 10, PICK.randint(-3, 3) / 10) for _ in range(60)]
    yield [(PICK.gauss(0, 1), PICK.gauss(0, 1)) for _ in range(90)]
    yield [(i / 10, i / 5) for i in range(20)]
    yield [(0.1 * i, 0.3) for i in range(9)] * 9
    yield [(1.5, -2.5)] * 60
    yield [(0.0, 1.0), (-0.0, 1.0), (0.0, 2.0)]


@pytest.mark.parametrize("cloud", list(clouds()))
def test_corners_equal_brute_force(cloud):
    assert hulls.convex_hull(np.array(cloud)) == plain_corners(cloud)


def test_groups_over_many_tasks(spark):
    groups = dict(enumerate(clouds()))
    rows = [(g, a, b) for g, own in groups.items() for a, b in own]
    PICK.shuffle(rows)
    found = hulls.outlines(spark.createDataFrame(rows, "g int, lat double, lon double").repartition(7), "g").collect()
    for g, own in groups.items():
        corners = sorted((r.corner, r.latitude, r.longitude) for r in found if r.g == g)
        assert corners == [(i, *c) for i, c in enumerate(plain_corners(own))]
    assert hulls.outlines(spark.createDataFrame([], "g int, lat double, lon double"), "g").count() == 0
