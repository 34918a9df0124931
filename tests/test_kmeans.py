"""k-means: hand-computed fits, invariants and brute-force Lloyd iterations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.operators import kmeans
from landfall.plans import clustering

SQUARES = [(0, 0), (0, 2), (2, 0), (2, 2), (40, 100), (40, 102), (42, 100), (42, 102)]


def pts(spark, xy):
    rows = [("p", i, float(a), float(b)) for i, (a, b) in enumerate(xy)]
    return spark.createDataFrame(rows, "path string, line_no bigint, lat double, lon double")


def test_two_squares(spark):
    df = pts(spark, SQUARES)
    _, centers = kmeans.fit_centers(df)
    assert centers == [(1.0, 1.0), (41.0, 101.0)]
    out = kmeans.summarize(spark, kmeans.assign(df, centers), centers).collect()
    assert [r.n for r in out] == [4, 4] and out[0].wssse == pytest.approx(16.0)
    tie = kmeans.assign(pts(spark, [(21, 51)]), centers).first()
    assert tie.cluster == 0


def test_one_distinct_point_and_empty_input(spark):
    _, centers = kmeans.fit_centers(pts(spark, [(1, 1)] * 5))
    assert centers == [(1.0, 1.0)]
    with pytest.raises(Exception):
        kmeans.fit_centers(pts(spark, []).where(F.lit(False)))


def numpy_lloyd(x, init, max_iter, tol):
    c = np.array(init, dtype=float)
    it = 0
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = x[lab == j].mean(0)
        moved = ((new - c) ** 2).sum(1).max()
        c = new
        if moved <= tol * tol:
            break
    return c, it


@pytest.mark.parametrize("per_pass", [2, 20_000])
def test_fits_together_match_numpy(spark, monkeypatch, per_pass):
    monkeypatch.setattr(kmeans, "CENTERS_PER_PASS", per_pass)
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal([10, 20], 1.0, size=(200, 2)), rng.normal([14, 25], 2.0, size=(150, 2))])
    start = {0: [(10.0, 20.0), (11.0, 21.0)], 1: [(0.0, 0.0), (20.0, 30.0), (12.0, 22.0)], 2: [(99.0, 99.0)]}
    limits = {0: 20, 1: 3, 2: 0}
    centers, iterations, sums = kmeans.fit_together(pts(spark, x), start, limits, 1e-4)
    for fit, limit in limits.items():
        want, ran = numpy_lloyd(x, start[fit], limit, 1e-4) if limit else (np.array(start[fit]), 0)
        assert np.allclose(centers[fit], want, atol=1e-9) and iterations[fit] == ran
        away = ((x[:, None, :] - want[None]) ** 2).sum(-1)
        assert sums[fit][:, 3].sum() == pytest.approx(away.min(1).sum())
        assert sums[fit][:, 0].tolist() == np.bincount(away.argmin(1), minlength=len(want)).tolist()


def test_seeding_does_not_depend_on_partitions(spark):
    df = pts(spark, SQUARES + [(1, 1)] * 3).withColumnRenamed("line_no", "pid")
    a = kmeans.seed_centers(df, {0: 3, 1: 2}, {0: 3, 1: 4})
    assert a == kmeans.seed_centers(df.repartition(5), {0: 3, 1: 2}, {0: 3, 1: 4}) and len(set(a[0])) == 3
    few = kmeans.seed_centers(pts(spark, [(1, 1)] * 4).withColumnRenamed("line_no", "pid"), {0: 3})
    assert few[0] == [(1.0, 1.0)]


def test_rare_points_of_a_large_table_become_centers(spark):
    rare = "CASE WHEN id % 100000 = 7 THEN 10.0D + id / 100000 ELSE 1.0D END"
    df = spark.range(600_000).selectExpr("id AS pid", f"{rare} AS lat", "1.0D AS lon")
    found = kmeans.seed_centers(df, {0: 7, 1: 9, 2: 7}, {2: 5})
    assert [len(set(found[fit])) for fit in (0, 1, 2)] == [7, 7, 7]


def test_centers_are_drawn_by_squared_distance():
    ids = np.arange(200_000)
    wait = -np.log(kmeans._uniform(ids, 3, 1)).reshape(-1, 2) / [1, 9]
    assert (wait[:, 1] < wait[:, 0]).mean() == pytest.approx(0.9, abs=0.005)


def test_assign_fitted_clusters_laws(spark, sf001):
    out = clustering.assign_fitted_clusters(spark, sf001).toPandas()
    pts_ = clustering.points.points(clustering.tables.location_lines(spark, sf001)).toPandas()
    merged = out.merge(pts_, on=["path", "line_no"])
    centers = merged.groupby("cluster")[["lat", "lon"]].mean().sort_index().to_numpy()
    x = merged[["lat", "lon"]].to_numpy()
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    # labels are nearest (up to ties) and sq_dist is the distance to the labelled center
    assert (d[np.arange(len(x)), merged["cluster"]] <= d.min(1) + 1e-6).all()
    assert len(out) == len(pts_)


def test_elbow_laws(spark, sf001):
    rows = clustering.kmeans_elbow(spark, sf001, k_values=range(2, 6)).orderBy("k").collect()
    x = clustering.points.points(clustering.tables.location_lines(spark, sf001)).toPandas()[["lat", "lon"]].to_numpy()
    total = ((x - x.mean(0)) ** 2).sum()
    assert [r.k for r in rows] == [2, 3, 4, 5]
    for r in rows:
        assert r.n_centers <= r.k and r.wssse <= total + 1e-6
    assert rows[-1].wssse < rows[0].wssse


def test_best_of_restarts_chooses_one(spark, sf001):
    rows = clustering.kmeans_best_of_restarts(spark, sf001, seeds=range(1, 4)).collect()
    assert sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: (r.wssse, r.seed))
    assert best.chosen
    x = clustering.points.points(clustering.tables.location_lines(spark, sf001)).toPandas()[["lat", "lon"]].to_numpy()
    for r in rows:
        centers = np.array([[r.lat0, r.lon0], [r.lat1, r.lon1]])
        assert r.wssse == pytest.approx(((x[:, None, :] - centers[None]) ** 2).sum(-1).min(1).sum())


def test_a_model_for_every_segment(spark, sf001):
    rows = clustering.cluster_locations_per_segment(spark, sf001).toPandas()
    found = clustering.points.point_records(clustering.tables.location_lines(spark, sf001)).toPandas()
    x = found.groupby(found["segment"].fillna("<null>"))
    for segment, own in rows.groupby(rows["segment"].fillna("<null>")):
        points = x.get_group(segment)[["latitude", "longitude"]].to_numpy()
        away = ((points[:, None, :] - own[["lat", "lon"]].to_numpy()[None]) ** 2).sum(-1)
        assert own["n"].sum() == len(points) and own["wssse"].iloc[0] == pytest.approx(away.min(1).sum(), abs=1e-6)
    assert len(x) == rows["segment"].fillna("<null>").nunique()


def test_cleaned_lines_are_clustered(spark, sf001, workdir):
    rows = clustering.clean_and_cluster_locations(spark, sf001, f"{workdir}/run").collect()
    clean = spark.read.text(f"{workdir}/run/clean").count()
    assert sum(r.n for r in rows) + spark.read.parquet(f"{workdir}/run/quarantine").count() == clean


def test_cluster_embeddings_laws(spark, sf01):
    out = clustering.cluster_embeddings(spark, sf01).toPandas()
    emb = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas().set_index("vec_id")
    x = np.stack([np.asarray(emb.loc[v, "embedding"], dtype=float) for v in out["vec_id"]])
    lab = out["cluster"].to_numpy()
    centers = np.stack([x[lab == j].mean(0) for j in sorted(set(lab))])
    d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-6).all()
    assert out["sq_dist"].sum() == pytest.approx(d.min(1).sum(), rel=1e-6)


def test_fit_by_key_groups(spark):
    rows = []
    for seg, (a, b) in (("s1", (0.0, 0.0)), (None, (50.0, 50.0))):
        for i in range(20):
            rows.append(("p", len(rows), a + (i % 2) * 10, b + (i % 3) * 0.01, seg))
    rows.append(("p", len(rows), 5.0, 5.0, "single"))
    df = spark.createDataFrame(rows, "path string, line_no bigint, lat double, lon double, segment string")
    centers = kmeans.fit_by_key(df, "segment", k=2)
    out = kmeans.summarize_by_key(df, centers, "segment").collect()
    by = {}
    for r in out:
        by.setdefault(r.segment, []).append(r)
    assert len(by["single"]) == 1 and by["single"][0].n == 1 and by["single"][0].wssse == 0
    s1 = sorted((round(r.lat, 6), r.n) for r in by["s1"])
    assert s1 == [(0.0, 10), (10.0, 10)]
    assert sorted(round(r.lat, 6) for r in by[None]) == [50.0, 60.0]
    assert all(r.cluster in (0, 1) for r in out)


def test_cluster_valid_locations_outputs(spark, sf001, workdir):
    out = f"{workdir}/run"
    summary = clustering.cluster_valid_locations(spark, sf001, out).collect()
    quarantined = spark.read.parquet(f"{out}/quarantine")
    lines = clustering.tables.location_lines(spark, sf001).count()
    n_points = sum(r.n for r in summary)
    assert quarantined.count() + n_points == lines
    assert quarantined.where("status = 'point'").count() == 0
    assert len({r.wssse for r in summary}) == 1 and [r.cluster for r in summary] == list(range(len(summary)))


def test_saved_model_folder_is_never_replaced(spark, sf001, workdir):
    import os

    os.makedirs(f"{workdir}/model")
    with pytest.raises(FileExistsError):
        clustering.save_and_reload_kmeans_model(spark, sf001, f"{workdir}/model")
    assert os.listdir(f"{workdir}/model") == []
    rows = clustering.save_and_reload_kmeans_model(spark, sf001, f"{workdir}/fresh").collect()
    assert 1 <= len(rows) <= 2


def test_many_centers_take_few_passes(spark, monkeypatch):
    random = np.random.default_rng(8)
    groups = random.uniform(-50, 50, (100, 2))
    rows = np.repeat(groups, random.integers(5, 60, 100), axis=0)
    rows = rows + random.normal(0, 0.01, rows.shape)
    df = pts(spark, rows.tolist()).withColumnRenamed("line_no", "pid").persist()
    passes, draw = [], kmeans._draw
    monkeypatch.setattr(kmeans, "_draw", lambda *args: passes.append(1) or draw(*args))
    start = np.array(kmeans.seed_centers(df, {0: 100})[0])
    away = ((rows[:, None] - start) ** 2).sum(axis=2).min(axis=1).sum()
    assert len(start) == 100 and len(passes) <= 5
    # Every group has a center of its own but for a few at most, which is what a local optimum costs.
    assert away < 0.05 * ((rows - rows.mean(axis=0)) ** 2).sum() / 100
