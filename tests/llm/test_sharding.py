"""Balance and stability of the shard table."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import sharding

NAMES = [f"s{i}" for i in range(20)]


def test_slots_are_shared_evenly():
    for shards in (NAMES, NAMES[:1], NAMES[:7]):
        owned = Counter(sharding.fill_table(shards, 1009))
        assert set(owned) == set(shards) and max(owned.values()) - min(owned.values()) <= 1


def test_losing_a_shard_moves_little_else():
    before, after = sharding.fill_table(NAMES, 10_007), sharding.fill_table(NAMES[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != NAMES[-1])
    assert moved < 0.1 * len(before)


@pytest.mark.parametrize("shards,size", [(NAMES, 1000), (NAMES, 19), (["a", "a"], 1009), ([], 1009)])
def test_refuses_tables_that_cannot_be_filled(shards, size):
    with pytest.raises(ValueError):
        sharding.fill_table(shards, size)


def test_rows_are_all_placed_and_equal_keys_stay_together(spark, documents):
    rows = [(i % 500, "t") for i in range(1000)] + [(None, f"text {i}") for i in range(200)]
    docs = documents(rows).withColumn("Shard", F.lit("old")).withColumn("SLOT", F.lit(0))
    placed = sharding.assign_shards(docs, NAMES, size=1009).toPandas()
    assert len(placed) == 1200 and set(placed["shard"]) <= set(NAMES)
    assert (placed.dropna(subset="doc_id").groupby("doc_id")["shard"].nunique() == 1).all()
    assert placed[placed["doc_id"].isna()]["shard"].nunique() > 10
    as_text = sharding.assign_shards(docs.withColumn("doc_id", F.col("doc_id").cast("string")), NAMES, size=1009)
    assert as_text.where("doc_id = '7'").first().shard == placed.loc[placed["doc_id"] == 7, "shard"].iloc[0]
    assert sharding.assign_shards(docs.limit(0), NAMES, size=1009).count() == 0


def test_written_shards_hold_all_rows(spark, documents, workdir):
    docs = documents([(i, "t") for i in range(300)])
    sharding.write_shards(docs, f"{workdir}/shards", NAMES[:4], files_per_shard=3)
    written = spark.read.parquet(f"{workdir}/shards")
    assert written.count() == 300 and written.select("shard").distinct().count() == 4
