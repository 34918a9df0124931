"""Saved-model scoring, sketches and keyed merges against brute force."""

import datetime as dt

import numpy as np
import pytest

from landfall.operators import merge, sketches
from landfall.plans import locations, records
from landfall.plans import models as saved_models


def saved(spark):
    rows = [("m1", 0, [0.0, 0.0], 2, 20, dt.datetime(2026, 1, 1)), ("m1", 1, [10.0, 10.0], 2, 20, dt.datetime(2026, 1, 1)),
            ("m2", 0, [5.0, 5.0], 1, 20, dt.datetime(2026, 2, 1))]
    return spark.createDataFrame(rows, "model_id string, cluster_idx int, center array<double>, k int, max_iter int, "
                                       "saved_at timestamp")


def test_scores_are_written_without_sorting_by_model(spark, sf001, monkeypatch):
    seen, usual = [], saved_models.setting
    monkeypatch.setattr(saved_models, "setting", lambda *given: seen.append(given[1:]) or usual(*given))
    scored = saved_models.score_locations_with_saved_model(spark, sf001)
    number = scored.select("model_id").distinct().count()
    assert seen == [("spark.sql.maxConcurrentOutputFileWriters", number + 1)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_approx_distinct_within_bound(spark, sf01):
    out = records.approx_distinct_record_keys(spark, sf01).first()
    keys = [r.record_key for r in records.parse_record_keys(spark, sf01).collect() if r.record_key is not None]
    assert out.valid_lines == len(keys)
    assert abs(out.distinct_keys_estimate - len(set(keys))) <= 0.05 * len(set(keys))


def test_heavy_hitters_exact(spark):
    values = [1] * 50 + [2] * 10 + list(range(100, 1040))
    df = spark.createDataFrame([(v,) for v in values], "record_key long").repartition(7)
    got = {r.record_key: r.est_share for r in sketches.heavy_hitters(df, "record_key", 0.01).collect()}
    n = len(values)
    assert set(got) == {k for k in set(values) if values.count(k) / n >= 0.01}
    assert got[1] == pytest.approx(50 / n)


def test_quantiles_rank_error(spark, sf01):
    out = locations.approx_coordinate_quantiles(spark, sf01).collect()
    pts = locations.extract_location_points(spark, sf01).toPandas()
    n = len(pts)
    for r in out:
        col = "lat" if r.coordinate == "latitude" else "lon"
        v = np.sort(pts[col].to_numpy())
        ranks = np.nonzero(v == r.value)[0] + 1
        assert any(abs(rank - r.p * n) <= 0.001 * n + 1 for rank in ranks), r


def test_upsert_order_independent(spark, workdir):
    def batch(rows):
        return spark.createDataFrame(rows, "k long, t long, v string")

    b1 = batch([(1, 5, "a"), (2, 1, "b"), (1, 7, "c")])
    b2 = batch([(1, 6, "d"), (3, 2, "e")])
    one = merge.upsert(spark, b1, f"{workdir}/x", "k", ["t"], ["v"]).collect()
    merge.upsert(spark, b2, f"{workdir}/x", "k", ["t"], ["v"])
    merge.upsert(spark, b2, f"{workdir}/y", "k", ["t"], ["v"])
    other = merge.upsert(spark, b1, f"{workdir}/y", "k", ["t"], ["v"])
    final_x = sorted(tuple(r) for r in merge.read_table(spark, f"{workdir}/x").collect())
    assert final_x == sorted(tuple(r) for r in other.collect()) == [(1, 7, "c"), (2, 1, "b"), (3, 2, "e")]
    assert len(one) == 2


def test_positions_are_dense(spark):
    df = spark.createDataFrame([(f"p{i:04d}",) for i in range(997)], "path string")
    got = merge.positions(df, ["path"], "pos", parts=5).orderBy("path").collect()
    assert [r.pos for r in got] == list(range(1, 998))


def test_top_keys_against_brute_force(spark, sf001):
    from collections import Counter

    keys = [r.record_key for r in records.parse_record_keys(spark, sf001).collect() if r.record_key is not None]
    want = sorted(Counter(keys).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = records.top_record_keys(spark, sf001).orderBy("rank").collect()
    assert [(r.record_key, r.lines) for r in got] == want
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert got[0].share == pytest.approx(want[0][1] / len(keys))
