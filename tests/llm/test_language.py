"""Language identification on held-out texts."""
import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import language
from landfall.llm.language import identify_language, train_language_model

# Invented training sentences.
ENGLISH = ["the cat sat on the mat and the dog ran", "this is what they said when we were there",
           "there was nothing that could be done with it", "she thought that the weather would hold"]
GERMAN = ["die katze sitzt auf der matte und der hund", "das ist was sie gesagt haben als wir dort waren",
          "es gab nichts was man damit machen konnte", "sie dachte dass das wetter halten würde"]


def test_predicts_unseen_texts(spark, documents):
    rows = [(i, t, "en") for i, t in enumerate(ENGLISH)] + [(10 + i, t, "de") for i, t in enumerate(GERMAN)]
    rows += [(20, None, "en"), (21, "the text has no language", None)]
    model = train_language_model(documents(rows).select(F.col("doc_id").alias("id"), "text", "lang"))
    assert model.languages == ("de", "en")
    texts = ["What was said about the weather", "WAS HAT DER HUND GESAGT", None, "", "12 345 !!", "the " * 300_000]
    found = documents([(i, t) for i, t in enumerate(texts)]).select(
        "doc_id", identify_language(F.col("text"), model, spark).alias("found")).orderBy("doc_id").collect()
    assert [r.found.lang for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.found.score <= 1 for r in found)


def test_without_labels_everything_is_unknown(spark, documents):
    docs = documents([(1, "a text", None)])
    model = train_language_model(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    assert model is None
    assert docs.select(identify_language(F.col("text"), model, spark).alias("f")).first().f.lang == "und"


def test_ngrams_do_not_cross_texts():
    alone = [next(language.ngram_buckets([t]))[0] for t in ("ab", "", "cdé")]
    buckets, owner = next(language.ngram_buckets(["ab", "", "cdé"]))
    for number, expected in enumerate(alone):
        assert sorted(buckets[owner == number]) == sorted(expected)


def test_long_texts_in_parts_have_the_same_ngrams(monkeypatch):
    text = "".join(random.Random(2).choices("abc é", k=500))
    (whole, _), = language.ngram_buckets([text])
    monkeypatch.setattr(language, "PART_CHARS", 37)
    parts = [buckets for buckets, _ in language.ngram_buckets([text])]
    assert len(parts) > 10 and sorted(np.concatenate(parts)) == sorted(whole)


def test_scores_equal_plain_naive_bayes():
    """Log-probabilities of every n-gram added up one by one."""
    numbers = np.random.default_rng(1)
    model = language.LanguageModel(("a", "b", "c"), np.log(numbers.dirichlet(np.ones(language.BUCKETS), 3).T), np.zeros(3))
    texts = ["some text", "", "ÄÖ ü", "x" * 90]
    best, score = language.score_texts(model, texts)
    for number, text in enumerate(texts):
        total = np.zeros(3)
        padded = f" {text.lower()} "
        for n in range(1, language.NGRAMS + 1):
            for at in range(len(padded) - n + 1):
                run = 0
                for step, letter in enumerate(padded[at:at + n], 1):
                    run = (run * 0x9E3779B97F4A7C15 + ord(letter) + step) % 2**64
                total += model.log_probs[(run * 0xC2B2AE3D27D4EB4F % 2**64 >> 48) % language.BUCKETS]
        odds = np.exp(total - total.max())
        assert best[number] == total.argmax() and abs(score[number] - odds.max() / odds.sum()) < 1e-6


def test_held_out_accuracy(spark, sf01):
    found = language.document_languages(spark, sf01)
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    held_out = found.where("held_out").join(truth, "doc_id").select((F.col("lang") == F.col("lang_pred")).alias("right"))
    assert held_out.agg(F.avg(F.col("right").cast("int"))).first()[0] > 0.98
