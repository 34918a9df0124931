"""Removal of passages that an earlier document already has.

Texts are divided into lines and sentences.  Each unit is normalised (case and
white space) and hashed, and the digests are grouped over the whole corpus.
The earliest occurrence of a unit stays.  Later ones go where together they
make a passage of some length that an earlier document has, so stock phrases are left alone, also
several in a row.

Short units, such as the lines of a list, recur by chance.  They are hashed
together with their neighbours and go only where that whole stretch occurred
before.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from landfall.llm.bit_filter import filter_for, may_hold
from landfall.llm.tables import placed, read_corpus, stored, written

MIN_WORDS = 25
"""Least words of neighbouring repeated units that are removed."""
UNIT_WORDS = 5
"""Least words of a unit that is compared on its own."""

UNIT_END = re.compile(r"(?:(?<=[.!?।؟۔])[^\w\s]{0,8}\s|(?<=[。！？])[^\w\s]{0,8}|\n)\s*")
"""A line break, or the end of a sentence with closing quotes or brackets and, where the script has it, white space."""
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")
"""Two letters of a script without spaces between words; they count as a word."""


def text_units(text: str, min_words: int | None = None) -> list[tuple[int, int, int, int, bytes]]:
    """(start, end, words, at, digest) of each line or sentence of at least ``UNIT_WORDS`` words.

    Offsets count characters, and ``at`` the words before the unit.  With
    ``min_words``, two stretches for every shorter unit follow: the shortest
    that begin and end with it and have half as many words.  Any passage of
    ``min_words`` around a short unit holds one of the two.
    """
    units, at = [], 0
    for start, end in pairwise([0, *(m.end() for m in UNIT_END.finditer(text)), len(text)]):
        if words := text[start:end].lower().split():
            plain = " ".join(words)
            count = len(words) + (0 if plain.isascii() else len(UNSPACED.findall(plain)))
            units.append((start, end, count, at, xxh3_128_digest(plain.encode("utf-8", "replace"))))
            at += count
    long = [unit for unit in units if unit[2] >= UNIT_WORDS]
    if min_words is None or len(long) == len(units):
        return long
    begins, ends = [u[3] for u in units], [u[3] + u[2] for u in units]
    half = (min_words + 1) // 2
    short = [i for i, unit in enumerate(units) if unit[2] < UNIT_WORDS]
    stretches = {(i, bisect_left(ends, begins[i] + half)) for i in short}
    stretches |= {(bisect_right(begins, ends[i] - half) - 1, i) for i in short}
    return long + [(units[i][0], units[j][1], ends[j] - begins[i], begins[i],
                    xxh3_128_digest(b"".join(u[4] for u in units[i:j + 1])))
                   for i, j in sorted(stretches) if 0 <= i and j < len(units)]


def _units_table(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()),
                                   ("at", pa.int32()), ("digest", pa.binary())]))
        for batch in batches:
            for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = [text_units(t.as_py() or "", min_words) for t in rows.column(3)]
                offsets = [0]
                for units in found:
                    offsets.append(offsets[-1] + len(units))
                columns = list(zip(*(u for units in found for u in units), strict=True)) or [()] * 5
                structs = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in
                                                      zip(columns, kind.value_type, strict=True)], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)],
                    ["file", "row", "id", "units"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = placed(docs, F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = texts.mapInArrow(divide, f"file string, row long, id {id_type}, "
                                   "units array<struct<start:int,end:int,words:int,at:int,digest:binary>>")
    return written(cut.withColumn("doc", F.monotonically_increasing_id()), "text-units")


def _joined(parts: DataFrame, apart: Column, *keys: str) -> DataFrame:
    """Parts of each ``doc`` put together where none begins ``apart`` from what the ones before ``reached``, by ``keys``."""
    by_place = Window.partitionBy("doc").orderBy("at", "words")
    reached = F.max(F.col("at") + F.col("words")).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (parts.withColumn("reached", reached).withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("begins").over(by_place)).groupBy("doc", "run", *keys)
            .agg(F.min("at").alias("at"), F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("at") + F.col("words")) - F.min("at")).alias("words"),
                 F.min_by("kept_in", F.struct("at", "words")).alias("kept_in")))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with repeated passages: file, row, id, ``removed``.

    ``docs`` must come from :func:`landfall.llm.tables.stored`.  ``removed``
    lists the passages in order, each with ``start`` and ``end`` in characters
    (end exclusive), ``words``, and ``kept_in``, the id of the document that
    keeps its first unit.  Documents rank by id, nulls last, then by where
    they are stored; a passage that a document repeats itself counts too.
    Null and empty texts have no passages.
    """
    table = _units_table(docs, id_col, text_col, min_words)
    units = table.select("doc", "id", F.inline("units"))
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "doc", "at")
    firsts = (units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    # A stretch that overlaps its own first occurrence, as in a line said over and over, is not yet a copy.
    again = (units.join(written(firsts, "repeated-units"), "digest")
             .where("doc != first.doc or at >= first.at + words")
             .select("doc", "at", "start", "end", "words", F.col("first.id").alias("kept_in"), F.col("first.doc").alias("source"),
                     (F.col("at") - F.col("first.at")).alias("shift")))
    # Units that stand as far apart as in the document that had them first span one passage, with all
    # that lies between if it was repeated too.  Units that merely follow each other do not.
    spans = _joined(again, F.col("at") > F.col("reached"), "source", "shift")
    passages = _joined(spans, F.col("at") >= F.col("reached")).where(F.col("words") >= min_words)
    removed = passages.groupBy("doc").agg(F.sort_array(F.collect_list(
        F.struct("start", "end", "words", "kept_in"))).alias("removed"))
    return table.select("doc", "file", "row", "id").join(removed, "doc").drop("doc")


@F.pandas_udf(StringType())
def cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts without the given (start, end) spans, which are in order and do not overlap."""
    found = []
    for text, gone in zip(texts, spans, strict=True):
        cuts = [0, *(edge for span in gone for edge in (span["start"], span["end"])), len(text)]
        found.append("".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
    return pd.Series(found)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that lose a passage: id, remaining ``text``, and ``removed`` as :func:`find_repeats` gives it."""
    docs = stored(docs)
    found = written(find_repeats(docs, id_col, text_col, min_words), "repeats")
    place = F.xxhash64("file", "row")
    changed = filter_for(found.select(place.alias("place")), bits=26)

    @F.pandas_udf("boolean")
    def may_change(places: pd.Series) -> pd.Series:
        return pd.Series(may_hold(changed.value, places.to_numpy(np.int64)))

    texts = placed(docs, F.col(text_col).alias("text")).where(may_change(place)).join(found, ["file", "row"])
    spans = F.transform("removed", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return texts.select("id", cut_out("text", spans).alias("text"), "removed")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of an earlier one, with the text that remains and what was removed."""
    return remove_repeats(read_corpus(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
