"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Runs of one to three characters are hashed into a fixed number of buckets.
Training counts the buckets per language in a sample of labelled texts of
bounded size; the result is a matrix of log-probabilities, buckets by
languages, that is broadcast.  A text's score per language is the sum of the
rows of its n-grams, worked out with numpy for many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import read_corpus
from landfall.llm.training import held_out, sample_per_class

BUCKETS = 2**16
NGRAMS = 3
TRAINING_TEXTS = 5_000
"""Texts per language that training reads, give or take their random number."""
UNKNOWN = "und"
BLOCK_CHARS = 2**20
PART_CHARS = 2**21


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probs: np.ndarray  # buckets x languages
    log_priors: np.ndarray


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every n-gram of the texts, and which text each belongs to.

    Letters count as lower case.  A space is put before and after each text,
    and n-grams do not reach into the next one.  A very long text comes in several
    parts, so that its n-grams are never all in memory.
    """
    texts = [f" {t.lower()} " for t in texts]
    joined = "".join(texts)
    for start in range(0, len(joined), PART_CHARS):
        part = joined[start:start + PART_CHARS + NGRAMS - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        owner = (np.repeat(np.arange(len(texts)), [len(t) for t in texts])[start:start + len(part)] if len(texts) > 1
                 else np.zeros(len(part), np.int64))
        found, owners, run = [], [], np.zeros(len(codes), np.uint64)
        for n in range(1, NGRAMS + 1):
            run = run[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(n)
            inside = owner[:len(run)] == owner[n - 1:]
            inside[PART_CHARS:] = False  # those begin in the next part
            found.append(((run * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48))[inside])
            owners.append(owner[:len(run)][inside])
        yield np.concatenate(found).astype(np.int64) % BUCKETS, np.concatenate(owners)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of together about a million characters; a longer one is a block of its own."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def train_language_model(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on the columns ``id``, ``text`` and ``lang``; null texts and languages are left out.

    Gives None if nothing is left.  All languages are taken as equally likely
    beforehand, so a rare one is not passed over.
    """
    usable = labelled.where("text is not null and lang is not null")
    sample = sample_per_class(usable, "lang", "id", texts_per_language)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, group in frame.groupby("lang"):
                total = np.zeros(BUCKETS, np.int64)
                for block in blocks(group["text"].tolist()):
                    for buckets, _ in ngram_buckets(block):
                        total += np.bincount(buckets, minlength=BUCKETS)
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                                                  pa.array(total[at])], ["lang", "bucket", "seen"])

    counted = (sample.select("text", "lang").mapInArrow(count_buckets, "lang string, bucket int, seen long")
               .groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).toPandas())
    if counted.empty:
        return None
    languages = tuple(sorted(counted["lang"].unique()))
    seen = np.zeros((BUCKETS, len(languages)))
    seen[counted["bucket"], np.searchsorted(languages, counted["lang"])] = counted["seen"]
    probs = (seen + 0.5) / (seen + 0.5).sum(axis=0)
    return LanguageModel(languages, np.log(probs).astype(np.float32), np.full(len(languages), -np.log(len(languages))))


def score_texts(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text, and its probability among all of them."""
    sums = []
    for block in blocks(texts):
        sums.append(sum(np.stack([np.bincount(owner, column[buckets], len(block)) for column in model.log_probs.T], axis=1)
                        for buckets, owner in ngram_buckets(block)))
    total = np.concatenate(sums) + model.log_priors
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return total.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)


def identify_language(text: Column, model: LanguageModel | None, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score``.

    Null texts, texts without any letter, and all texts if there is no model
    are ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t is not None and any(map(str.isalpha, t))]
        if known:
            best, score = score_texts(shared.value, [texts.iloc[i] for i in known])
            found.loc[known, "lang"] = np.array(shared.value.languages, object)[best]
            found.loc[known, "score"] = score
        return found

    return identify(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on the documents that are not held out."""
    docs = read_corpus(spark, folder, "documents")
    labelled = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify_language(F.col("text"), train_language_model(labelled), spark)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
