"""Keyed merges: what they rewrite, and what is left when they stop."""

import os
import random

import pytest

from landfall.operators import merge
from landfall.sources import scratch

PICK = random.Random(5)


def batch(spark, rows):
    return spark.createDataFrame(rows, "k long, t long, v string")


def put(spark, rows, table, parts=8):
    return merge.upsert(spark, batch(spark, rows), table, "k", ["t"], ["v"], parts)


def content(spark, table):
    return sorted(map(tuple, merge.read_table(spark, table).collect()))


def data_files(table):
    return {os.path.join(f, n) for f, _, names in os.walk(table) for n in names if n.endswith(".parquet")}


def test_any_batches_in_any_order_give_the_newest_rows(spark, workdir):
    rows = [(PICK.randint(0, 60), PICK.randint(0, 1000), f"v{i}") for i in range(400)]
    newest = {}
    for k, t, v in rows:
        newest[k] = max(newest.get(k, (-1, "")), (t, v))
    for number, order in enumerate((rows, rows[::-1])):
        for start in range(0, 400, 100):
            put(spark, order[start:start + 100], f"{workdir}/{number}")
        assert content(spark, f"{workdir}/{number}") == sorted((k, *tv) for k, tv in newest.items())


def test_a_small_batch_rewrites_only_its_part(spark, workdir):
    put(spark, [(k, 1, "old") for k in range(1000)], f"{workdir}/t")
    before = merge.current_version(spark, f"{workdir}/t")[1]["folders"]
    files = data_files(f"{workdir}/t")
    put(spark, [(17, 2, "new")], f"{workdir}/t")
    after = merge.current_version(spark, f"{workdir}/t")[1]["folders"]
    assert len(before) == 8 and sum(before[part] != after[part] for part in before) == 1
    assert files < data_files(f"{workdir}/t")
    assert content(spark, f"{workdir}/t") == [(k, 2, "new") if k == 17 else (k, 1, "old") for k in range(1000)]


@pytest.mark.parametrize("step", ["written", "publish", "write_marker"])
@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stop_leaves_a_readable_table(spark, workdir, monkeypatch, step, when):
    table, old, new = f"{workdir}/t", [(1, 1, "a"), (2, 1, "b")], [(2, 2, "c"), (3, 2, "d")]
    put(spark, old, table)
    real = getattr(scratch, step)

    def stopped(*args):
        if when == "after":
            real(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(scratch, step, stopped)
        with pytest.raises(InterruptedError):
            put(spark, new, table)
    done = (step, when) == ("publish", "after")
    assert content(spark, table) == ([(1, 1, "a"), *new] if done else old)
    put(spark, new, table)
    assert content(spark, table) == [(1, 1, "a"), *new]


def test_an_overtaken_merge_fails(spark, workdir, monkeypatch):
    table = f"{workdir}/t"
    put(spark, [(1, 1, "a")], table)
    seen = merge.current_version(spark, table)
    put(spark, [(2, 1, "b")], table)
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(merge, "current_version", lambda *_: seen)
        put(spark, [(3, 1, "c")], table)
    assert content(spark, table) == [(1, 1, "a"), (2, 1, "b")]


def test_an_empty_batch_changes_nothing(spark, workdir):
    assert put(spark, [], f"{workdir}/t").count() == 0
    assert content(spark, f"{workdir}/t") == []
    put(spark, [(1, 1, "a")], f"{workdir}/t")
    assert put(spark, [], f"{workdir}/t").count() == 1
