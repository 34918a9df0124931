"""Stored summaries of days and files against the lines that they stand for."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.functions.locations import day_of_path
from landfall.operators import merge, point_summaries, points, sketches
from landfall.plans import clustering, records
from landfall.sources import tables

DAY = dt.date(2026, 9, 1)


def cost(at, centers):
    return ((at[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1).sum()


def continued(at, centers):
    """Plain k-means from ``centers`` until nothing changes."""
    before = None
    while True:
        nearest = ((at[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        if before is not None and (nearest == before).all():
            return centers
        before = nearest
        centers = np.array([at[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)])


def clouds():
    draw = np.random.default_rng(4)
    yield "even", draw.uniform(-80, 80, (30_000, 2))
    yield "crowded", np.vstack([draw.normal(41, 1e-5, (30_000, 2)), draw.normal(41.001, 1e-5, (10_000, 2)), [[41.0, 41.1]]])
    yield "far outliers", np.vstack([draw.normal(0, 1e-3, (30_000, 2)), draw.uniform(-90, 90, (30, 2))])
    yield "equal", np.full((1000, 2), 0.1)
    yield "two places", np.array([[0.1, 0.2]] * 999 + [[0.1, 0.2000001]])


@pytest.mark.parametrize("at", [pytest.param(at, id=name) for name, at in clouds()])
def test_summary_stands_for_its_points(at):
    parts = [point_summaries.condense(np.column_stack([np.ones(len(p)), p, np.zeros(len(p))])) for p in np.array_split(at, 7)]
    cells = np.vstack([point_summaries.condense(np.vstack(parts[:4])), point_summaries.condense(np.vstack(parts[4:]))])
    assert len(cells) < 4 * point_summaries.CELLS
    assert cells[:, 0].sum() == len(at)
    centers, wssse = point_summaries.fit_cells(cells, 2)
    assert len(centers) == min(2, len(np.unique(at, axis=0)))
    exact = cost(at, centers)
    assert wssse == pytest.approx(exact, rel=0.05, abs=1e-18)
    assert cost(at, continued(at, centers)) >= exact * 0.95 - 1e-18


def test_rolling_clusters_match_the_points_of_their_days(spark, sf01):
    found = clustering.rolling_location_clusters(spark, sf01).toPandas()
    lines = tables.location_lines(spark, sf01).withColumn("day", day_of_path("path"))
    at = points.points(lines, ("day",)).where("day IS NOT NULL").select("day", "lat", "lon").toPandas()
    assert set(found["day"]) == set(at["day"])
    for day, rows in found.groupby("day"):
        window = at[(at["day"] <= day) & (at["day"] > day - dt.timedelta(28))][["lat", "lon"]].to_numpy()
        centers = rows.sort_values("cluster")[["latitude", "longitude"]].to_numpy()
        assert centers.tolist() == sorted(centers.tolist())
        assert set(rows["points"]) == {len(window)}
        exact = cost(window, centers)
        assert rows["wssse"].iloc[0] == pytest.approx(exact, rel=0.05)
        assert cost(window, continued(window, centers)) >= 0.95 * exact


def test_changed_day_replaces_its_summary_only(spark, workdir, monkeypatch):
    monkeypatch.setattr(point_summaries, "SUMMARIES_PER_MERGE", 2)

    def store(*rows, days=()):
        table = spark.createDataFrame(rows, "day date, lat double, lon double").repartition(5)
        seen = spark.createDataFrame([(r[0],) for r in rows] + [(d,) for d in days], "day date")
        point_summaries.store_days(spark, seen, table, f"{workdir}/t")
        return {r.day: sum(c.points for c in r.cells) for r in merge.read_table(spark, f"{workdir}/t").collect()}

    next_day = DAY + dt.timedelta(1)
    assert store(*[(DAY, float(i), 0.0) for i in range(50)], (next_day, 1.0, 1.0)) == {DAY: 50, next_day: 1}
    assert store((DAY, 1.0, 1.0), (DAY, 1.0, 1.0)) == {DAY: 2, next_day: 1}
    found = point_summaries.rolling_clusters(merge.read_table(spark, f"{workdir}/t"), 28, 2).collect()
    assert sorted(map(tuple, found)) == [(DAY, 0, 1.0, 1.0, 2, 0.0), (next_day, 0, 1.0, 1.0, 3, 0.0)]
    assert store(days=[next_day]) == {DAY: 2, next_day: 0}


def test_distinct_keys_of_every_range(spark, sf01):
    found = {r[:2]: r[2:] for r in map(tuple, records.distinct_keys_for_day_ranges(spark, sf01).collect())}
    keys = records.parse_record_keys(spark, sf01).where("record_key IS NOT NULL").select(
        day_of_path("path").alias("day"), "record_key").where("day IS NOT NULL")
    by_day = {r.day: r["keys"] for r in keys.groupBy("day").agg(F.collect_list("record_key").alias("keys")).collect()}
    assert set(found) == set(itertools.combinations_with_replacement(sorted(by_day), 2))
    for first in by_day:
        lines, seen = 0, set()
        for last in sorted(d for d in by_day if d >= first):
            lines, seen = lines + len(by_day[last]), seen.union(by_day[last])
            assert found[first, last][0] == lines
            assert found[first, last][1] == pytest.approx(len(seen), rel=0.05)


def test_replaced_file_replaces_its_sketch(spark, workdir):
    def ranges(*rows):
        keys = spark.createDataFrame(rows, "path string, record_key long")
        stored = sketches.store_file_sketches(spark, keys, f"{workdir}/t")
        return sorted(tuple(r)[2:] for r in sketches.distinct_by_day_range(stored).collect())

    a, b, undated = "r/dt=2026-09-01/a", "r/dt=2026-09-03/b", "r/c"
    assert ranges((a, 1), (a, 1), (a, 2), (a, None), (b, 2), (b, 3), (undated, 9)) == [(2, 2), (3, 2), (5, 3)]
    assert ranges((a, 7)) == [(1, 1), (2, 2), (3, 3)]
    assert ranges((b, None)) == [(1, 1)]
    assert ranges((a, None)) == []
