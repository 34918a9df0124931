"""Toxicity scoring on invented texts and on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import toxicity
from landfall.llm.training import held_out, sample_per_class


@pytest.fixture(scope="module")
def texts():
    """Texts of invented words; the toxic ones hold invented insults among them."""
    pick = random.Random(2)
    common = ["".join(pick.choices("aeioustrnl", k=pick.randint(2, 9))) for _ in range(400)]

    def text(insults):
        words = pick.choices(common, k=120)
        for at in pick.sample(range(120), insults):
            words[at] = pick.choice(["grumblewitz", "Zockelbrat", "pfuihead"])
        return " ".join(words)

    return [(i, text(3 if i % 4 == 0 else 0), i % 4 == 0) for i in range(300)]


def test_learns_what_sets_toxic_texts_apart(spark, documents, texts):
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in texts[:200]] + [(7, None), (None, 1), (9999, 1)],
                                   "doc_id long, toxic int")
    docs = documents([(i, t) for i, t, _ in texts] + [(5000, None), (5001, ""), (5002, " plain" * 50_000)])
    model = toxicity.train_toxicity_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select(
        "doc_id", toxicity.toxicity(F.col("text"), model, spark).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= toxicity.THRESHOLD) == toxic for i, _, toxic in texts[200:]]
    assert np.mean(right) >= 0.95
    assert max(scores[i] for i in (5000, 5001, 5002)) < toxicity.THRESHOLD
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {5000, 5001, 5002} <= {r.doc_id for r in kept.collect()}


def test_without_both_kinds_of_label_nothing_is_toxic(spark, documents):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents([(1, "a"), (2, None)]), labels).count() == 2
    assert toxicity.drop_toxic(documents([]), labels).count() == 0


def test_windows_cover_every_word():
    data, spans, owner = toxicity.word_windows(["", "One  two", " ".join(map(str, range(23)))])
    windows = [data[s:s + n].split() for s, n in spans.astype(int)]
    assert windows[0] == [b"one", b"two"] and owner.tolist() == [1] + [2] * (len(windows) - 1)
    assert {w for window in windows[1:] for w in window} == {str(i).encode() for i in range(23)}
    assert all(len(w) <= toxicity.WINDOW_WORDS for w in windows)


def test_sample_is_bounded_and_weighted(spark):
    rows = spark.range(4000).selectExpr("id", "CAST(id % 10 = 0 AS INT) AS label")
    found = {r.label: (r["count"], r.total) for r in sample_per_class(rows, "label", "id", 500).groupBy("label").agg(
        F.count("*").alias("count"), F.sum("weight").alias("total")).collect()}
    assert found[1] == (400, 400)
    assert 400 < found[0][0] < 600 and abs(found[0][1] - 3600) < 700


def test_held_out_precision(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = toxicity.document_toxicity(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    caught = ((found["predicted"] == 1) & (found["toxic"] == 1)).sum()
    assert caught / found["predicted"].sum() > 0.8 and caught / (found["toxic"] == 1).sum() > 0.75


def test_only_a_checksum_of_the_id_holds_out(spark):
    rows = spark.createDataFrame([(None,), (1,)], "id long").select(held_out(F.col("id")).alias("out")).collect()
    assert rows[0].out is False and rows[1].out in (True, False)
