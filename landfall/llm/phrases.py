"""Phrases whose words stand together more often than apart, mined level by level.

The occurrences of single words are stored once, sorted by position.  Each level
joins the occurrences of frequent phrases with those that begin one position
later in the same piece of text, which gives the phrases that are a word
longer.  They are counted over the corpus, and only occurrences of frequent ones
go into the next level, so the stored relation shrinks fast.

A relation has a row per block of text: ``at`` holds sorted positions, ``code``
the phrase at each, as a number into ``phrases``, and ``times`` how often each of
those occurs in the block.  Positions skip one between pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.bit_filter import filter_for, may_hold
from landfall.llm.tables import read_corpus, written
from landfall.sources.settings import setting

MIN_COUNT = 30
MAX_WORDS = 4
INSIDE_PERCENT = 80
"""A phrase gives way to a longer one around it that has at least this share of its occurrences."""
PHRASES_PER_LANGUAGE = 2000
UNKNOWN = "und"

BLOCK_BYTES = 2**20
ROWS_PER_FILE = 40
ROWS_PER_BATCH = 2
"""A row of a relation takes several megabytes, so a task holds few of them at a time, however many it reads."""
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
TO_POINT = bytes(ord(".") if PIECE_END.match(bytes([c])) else c for c in range(256))
RELATION = "lang string, at binary, code binary, phrases array<string>, times array<long>"


def blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in blocks of about a million bytes that end where a piece ends; a longer piece stays whole."""
    block, size = [], 0
    for text in texts:
        start = 0
        while start <= len(text):
            end = PIECE_END.search(text, start + BLOCK_BYTES) if len(text) - start > BLOCK_BYTES else None
            part = text[start:end.end()] if end else text[start:]
            start += len(part) + (not end)
            if block and size + len(part) > BLOCK_BYTES:
                yield b"\n".join(block)
                block, size = [], 0
            block.append(part)
            size += len(part)
    if block:
        yield b"\n".join(block)


def word_occurrences(block: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """(at, code, phrases, times) of the single words in a block."""
    # Every end of a piece becomes a word of its own, which takes up a position and is then left out.
    words = pa.array(block.lower().translate(TO_POINT).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    code, known = words.indices.to_numpy(), words.dictionary.cast(pa.string())
    point = known.index("." if len(known) else None).as_py()
    at = np.flatnonzero(code != point).astype(np.int32)
    return at, code[at], known, np.bincount(code[at], minlength=len(known))


def longer_occurrences(at: np.ndarray, code: np.ndarray, phrases: pa.Array
                       ) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Join of sorted occurrences with themselves, one position on: phrases that are a word longer."""
    first = np.flatnonzero(at[1:] == at[:-1] + 1)
    used, short = np.unique(code, return_inverse=True)
    phrases = phrases.take(pa.array(used))
    last = pa.array([p.rpartition(" ")[2] for p in phrases.to_pylist()], pa.string())
    new, pairs = pd.factorize(short[first] * len(used) + short[first + 1])
    starts, ends = np.divmod(pairs, max(1, len(used)))
    longer = pc.binary_join_element_wise(phrases.take(pa.array(starts)), last.take(pa.array(ends)), " ")
    return at[first], new, longer, np.bincount(new, minlength=len(pairs))


def _row(lang: str | None, at: np.ndarray, code: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
    lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
             for values in (phrases, pa.array(times, pa.int64()))]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang], pa.string()), pa.array([at.astype("<i4").tobytes()], pa.binary()),
         pa.array([code.astype("<i4").tobytes()], pa.binary()), *lists], ["lang", "at", "code", "phrases", "times"])


def occurrences_of_words(docs: DataFrame, lang: Column, text: Column) -> DataFrame:
    """The relation of single words, stored."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0).unique():
                texts = [t.as_py() for a, t in zip(batch.column(0), batch.column(1), strict=True) if a == own]
                for block in blocks(texts):
                    yield _row(own.as_py(), *word_occurrences(block))

    rows = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), text.cast("binary").alias("text"))
    return written(rows.where("text is not null").mapInArrow(scan, RELATION), "phrases-1", ROWS_PER_FILE)


def occurrences_of_longer(relation: DataFrame, frequent: DataFrame, words: int) -> DataFrame:
    """The relation of phrases of ``words`` words, from the occurrences of ``frequent`` (lang, phrase) ones, stored.

    A filter of bounded size stands in for the list of frequent phrases; what else it
    lets through has a low count and goes at the next level.
    """
    bits = min(30, max(24, frequent.count().bit_length() + 3))
    wanted = filter_for(frequent.select(F.xxhash64("lang", "phrase").alias("hash")), bits)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                lang, at, code, phrases, hashes = (column[number] for column in batch.columns)
                at, code = (np.frombuffer(part.as_py(), "<i4") for part in (at, code))
                kept = may_hold(wanted.value, hashes.values.to_numpy())[code]
                found = longer_occurrences(at[kept], code[kept], phrases.values)
                if len(found[0]):
                    yield _row(lang.as_py(), *found)

    hashes = F.transform("phrases", lambda phrase: F.xxhash64("lang", phrase))
    rows = relation.select("lang", "at", "code", "phrases", hashes.alias("hashes"))
    with setting(relation.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH):
        return written(rows.mapInArrow(join, RELATION), f"phrases-{words}", ROWS_PER_FILE)


def count_phrases(relation: DataFrame) -> DataFrame:
    """lang, phrase, a: how often each phrase occurs."""
    return (relation.select("lang", F.inline(F.arrays_zip("phrases", "times"))).where("times > 0")
            .groupBy("lang", F.col("phrases").alias("phrase")).agg(F.sum("times").alias("a")))


def frequent_phrases(docs: DataFrame, lang: Column, text: Column, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words with ``min_count`` occurrences (lang, phrase, words, a), and n by lang."""
    relation = occurrences_of_words(docs, lang, text)
    totals = written(relation.groupBy("lang").agg(
        F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")), "word-totals")
    levels = None
    for words in range(1, max_words + 1):
        if words > 1:
            relation = occurrences_of_longer(relation, frequent, words)
        frequent = written(count_phrases(relation).where(F.col("a") >= min_count), "frequent-phrases")
        level = frequent.withColumn("words", F.lit(words))
        levels = level if levels is None else levels.unionByName(level)
    return levels, totals


def score_phrases(frequent: DataFrame, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """lang, phrase, a, l, r, score of every phrase of two words or more that no longer one stands for.

    The parts of a frequent phrase are frequent too, so ``frequent`` has their counts.
    """
    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")

    several = frequent.where("words > 1")
    cut = F.col("cut")
    cuts = several.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("first"),
                        part(cut + 1, F.col("words") - cut).alias("rest"))
    first, rest = (frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
                   for name, count in (("first", "l"), ("rest", "r")))
    scored = (parts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))

    # Every shorter phrase within a longer one, with the count of the longer one.
    starts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("start")
    longer = several.where("words > 2").select("lang", "phrase", "words", "a", starts)
    lengths = F.explode(F.sequence(F.lit(2), F.least(F.col("words") - 1, F.col("words") - F.col("start") + 1))).alias("length")
    inside = (longer.select("*", lengths).groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase"))
              .agg(F.max("a").alias("around")))
    given_way = F.col("around").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * inside_percent
    return (scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(given_way, F.lit(False)))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Letters A-Z count as lower case; a phrase never reaches over punctuation or a line
    end.  ``a`` is how often it occurs, ``l`` and ``r`` how often its two parts do, cut
    where the ``score`` of 2,000,000 a / (l + r) is lowest, and ``n`` the words of the language.  A null language
    is ``und``; null and empty texts have no words.  Repeated rows count each time, and
    an empty table gives an empty result.
    """
    frequent, totals = frequent_phrases(docs, F.col(lang_col), F.col(text_col), min_count, max_words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(frequent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return mine_phrases(read_corpus(spark, folder, "documents"))
