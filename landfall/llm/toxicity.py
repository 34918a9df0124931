"""Toxicity of a text by how well two zstandard dictionaries compress it.

One dictionary holds what sets toxic training texts apart, the other only
ordinary text, and both end in the same common words.  Each text is cut into
windows of a few words and every window is compressed with both.  A window
that the toxic dictionary makes clearly shorter holds toxic wording; the
largest differences of a text are turned into a probability that was
calibrated on the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.language import blocks
from landfall.llm.tables import read_corpus, written
from landfall.llm.training import held_out, sample_per_class

TRAINING_TEXTS = 5_000
"""Texts of each class that training reads, give or take their random number."""
SAMPLE_FILES = 64
"""Files that the training texts are dealt over, so that many tasks can share them."""
THRESHOLD = 0.3
WINDOW_WORDS, WINDOW_STEP = 6, 5
TOXIC_WORDS, COMMON_WORDS = 2_000, 8_000
"""Most words in the dictionaries."""
MIN_CONTEXTS = 5
MIN_RATIO = 20
"""Words are toxic from this many contexts in toxic texts on, at this many times their share in ordinary ones."""
STEM = 5
"""First letters that words are judged by."""
LEVEL = 12
TOP = 3


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray  # of the gains of the best windows, the logarithm of their number, and one


def word_windows(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The texts in lower case with single spaces, (start, length) of every window in them, and its text's number."""
    parts, spans, owners, at = [], [], [], 0
    for number, text in enumerate(texts):
        words = text.lower().encode("utf-8", "replace").split()
        if not words:
            continue
        part = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(part, np.uint8) == 32)
        first = np.arange(0, max(1, len(words) - WINDOW_WORDS + WINDOW_STEP), WINDOW_STEP)
        start, end = spaces[first], spaces[np.minimum(first + WINDOW_WORDS, len(words))] + 1
        spans.append(np.stack([start + at, end - start], axis=1))
        owners.append(np.full(len(first), number))
        parts.append(part)
        at += len(part)
    if not parts:
        return b"", np.zeros((0, 2), np.uint64), np.zeros(0, np.int64)
    return b"".join(parts), np.concatenate(spans).astype(np.uint64), np.concatenate(owners)


class WindowGains:
    """Measures texts against a pair of dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.compressors = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for content in (ordinary, toxic)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Per text: bytes saved in its best windows, and the logarithm of one more than its windows."""
        return np.concatenate([self._block(block) for block in blocks(texts)] or [np.zeros((0, TOP + 1))])

    def _block(self, texts: list[str]) -> np.ndarray:
        found = np.zeros((len(texts), TOP + 1))
        data, spans, owner = word_windows(texts)
        if len(spans):
            sizes = []
            for compressor in self.compressors:
                out = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, spans.tobytes()))
                sizes.append(np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out)))
            gain = sizes[0] - sizes[1]
            order = np.lexsort((-gain, owner))
            first = np.searchsorted(owner, np.arange(len(texts)))
            count = np.bincount(owner, minlength=len(texts))
            for rank in range(TOP):
                has = count > rank
                found[has, rank] = gain[order[first[has] + rank]]
            found[:, TOP] = np.log1p(count)
        return found


def word_contexts(sample: DataFrame) -> DataFrame:
    """In how many different contexts (word before, word after) each word stands in toxic and ordinary texts.

    Copies of a text repeat its contexts and so add nothing.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    before = F.concat(F.array(F.lit("")), "words")
    after = F.concat(F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), F.array(F.lit("")))
    placed = sample.select("toxic", words.alias("words")).select(
        "toxic", F.inline(F.arrays_zip(before.alias("before"), F.col("words").alias("word"), after.alias("after"))))
    return (placed.where("word is not null").distinct().groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))


def build_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Dictionary contents for toxic and ordinary text, the most useful words last.

    Words are judged together with others that begin alike, since most forms
    of a word are rare.
    """
    words = written(word_contexts(sample).withColumn("stem", F.substring("word", 1, STEM)), "word-contexts")
    all_toxic, all_ordinary = words.agg(F.sum("toxic"), F.sum("ordinary")).first()
    telling = (F.col("toxic") >= MIN_CONTEXTS) & (
        F.col("toxic") / all_toxic > MIN_RATIO * (F.col("ordinary") + 0.5) / all_ordinary)
    stems = written(words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
                    .where(telling).select("stem"), "toxic-stems")

    def most(kind: str, join: str, count: int) -> list[str]:
        chosen = words.join(stems, "stem", join).where(F.col(kind) > 0)
        return [r.word for r in chosen.orderBy(F.desc(kind), "word").limit(count).collect()]

    def text(words: list[str]) -> bytes:
        return "".join(f" {w}" for w in reversed(words)).encode()

    usual = most("ordinary", "left_anti", COMMON_WORDS + TOXIC_WORDS)
    common, own = text(usual[:COMMON_WORDS]) + b" ", text(most("toxic", "left_semi", TOXIC_WORDS))
    return own + common, text(usual[COMMON_WORDS:])[:len(own)] + common


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a little shrinkage, by Newton's method."""
    rows = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(rows.shape[1]), 1e-3 * counts.sum() * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        chance = logistic(rows @ weights)
        slope = rows.T @ (counts * (chance - labels)) + ridge @ weights
        weights = weights - np.linalg.solve((rows.T * (counts * chance * (1 - chance))) @ rows + ridge, slope)
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         texts_per_class: int = TRAINING_TEXTS) -> ToxicityModel | None:
    """Fit on the documents that ``labels`` (``id_col``, ``toxic`` 0 or 1) marks.

    Null labels and ids are left out, and an id that is marked both ways counts as
    toxic.  Gives None unless both kinds are there.
    """
    marks = (labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1))
             .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = sample_per_class(marks, "toxic", "id", texts_per_class)  # bounded, so it can be broadcast
    sample = written(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                     .join(F.broadcast(chosen), "id").repartition(SAMPLE_FILES), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return None
    toxic, ordinary = build_dictionaries(sample)

    @F.pandas_udf("array<double>")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = WindowGains(toxic, ordinary)
        for texts in parts:
            yield pd.Series(list(gains(texts.tolist())))

    seen = sample.select("toxic", "weight", measure("text").alias("gains")).toPandas()
    return ToxicityModel(toxic, ordinary, fit_logistic(
        np.stack(seen["gains"]), seen["toxic"].to_numpy(), seen["weight"].to_numpy()))


def toxicity(text: Column, model: ToxicityModel | None, spark: SparkSession) -> Column:
    """Probability that ``text`` is toxic; null counts as empty.  Without a model it is 0 for all."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = WindowGains(shared.value.toxic, shared.value.ordinary)
        for texts in parts:
            rows = gains([t or "" for t in texts])
            yield pd.Series(logistic(rows @ shared.value.weights[:-1] + shared.value.weights[-1]))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` whose toxicity is below the threshold; all columns stay as they are."""
    model = train_toxicity_model(docs, labels, id_col, text_col)
    return docs.where(toxicity(F.col(text_col), model, docs.sparkSession) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on the labelled documents that are not held out."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    out = held_out(F.col("doc_id"))
    model = train_toxicity_model(docs, labels.where(~out))
    return docs.select("doc_id", out.alias("held_out"), toxicity(F.col("text"), model, spark).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
