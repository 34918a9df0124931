"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's fingerprint has 64 bits, and texts that differ little have
fingerprints that differ in few bits.  To find all pairs within ``radius``
bits, every fingerprint goes into 2^(radius+1) - 1 tables, each of which looks
at about half the bits.  The bit masks are built so that for any choice of up
to ``radius`` bits one mask leaves them all out: two fingerprints within the
radius therefore meet in some table, always.

Equal fingerprints are one entry from the start.  A bucket that still holds
many different ones is divided by further masks of the same kind, which keep
that guarantee, until every bucket is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.llm.tables import first_row, placed, read_corpus, stored, without, written
from landfall.operators.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
BUCKET_SIZE = 1024
"""Most fingerprints compared with each other in one bucket; larger buckets are divided further."""


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 ``text``; zero if it has no words.

    Letters A-Z count as lower case, words are divided by ASCII white space,
    and every occurrence of a shingle counts.  A bit is set if it is set in
    more than half of the shingles' hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", total)
    ones = np.zeros(64, np.int64)
    for i in range(0, total, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` as a signed 64-bit column; null counts as the empty text."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((simhash(t or b"", shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return fingerprints(text.cast("binary"))


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Signed 64-bit masks of which one misses any given ``radius`` bits.

    Every bit gets a nonzero label of ``radius + 1`` binary digits, dealt out
    anew for each ``level``.  Mask v has the bits whose label shares an odd
    number of ones with v.  Fewer than ``radius + 1`` labels always leave a v
    that shares an even number with each of them.
    """
    size = 2 ** (radius + 1)
    labels = np.random.default_rng(level).permutation(64) % (size - 1) + 1
    masks = [sum(1 << bit for bit in range(64) if (int(labels[bit]) & v).bit_count() % 2) for v in range(1, size)]
    return [m - 2**64 if m >> 63 else m for m in masks]


def bucket_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, the first one that links within the bucket lead to."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    root = np.arange(len(prints))
    while True:
        least = np.where(near, root[None, :], len(prints)).min(axis=1)
        if (least == root).all():
            return prints[root]
        root = least


def link_fingerprints(prints: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within ``radius`` bits.

    Fingerprints that can be reached from each other within a bucket are
    linked to one of them, so a bucket never gives more links than it has members.
    """
    if bucket_size < 2 ** (radius + 1):
        raise ValueError("no masks can divide buckets that far: fingerprints within the radius must stay together")

    @F.pandas_udf("array<long>")
    def roots(buckets: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in buckets:
            yield pd.Series([bucket_roots(a.view(np.uint64), radius).view(np.int64) for a in arrays])

    links = None
    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    for level in count():
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)])
        rows = rows.select("fingerprint", F.explode(masks).alias("new"), "mask").select(
            "fingerprint", F.col("mask").bitwiseOR(F.col("new")).alias("mask")).withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if level:
            rows = rows.distinct()
        sizes = written(rows.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
        small = (rows.join(sizes.where(F.col("size") <= bucket_size).drop("size"), ["mask", "key"])
                 .groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members")))
        found = (small.select(F.inline(F.arrays_zip("members", roots("members").alias("roots"))).alias("a", "b"))
                 .where("a != b").distinct())
        links = found if links is None else links.union(found)
        large = sizes.where(F.col("size") > bucket_size)
        if large.isEmpty():
            return links
        rows = written(rows.join(large.drop("size"), ["mask", "key"]).select("fingerprint", "mask"), "large-buckets")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """One row per document: file, row, id, fingerprint, component_id, kept.

    ``docs`` must come from :func:`landfall.llm.tables.stored`.  Documents
    belong together if a chain of fingerprints, each within ``radius`` bits of
    the next, leads from one to the other.  Documents without words have
    fingerprint zero and are linked like any other.  ``component_id`` is the
    smallest id of the group (null if all are null), and exactly one row of a
    group is kept: that with the smallest id, or the first stored of those
    that repeat it.  An empty table gives an empty result.
    """
    marked = written(placed(docs, F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
                     "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(first_row()), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = written(distinct.join(roots, "fingerprint", "left")
                     .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    groups = written(rooted.join(rooted.groupBy("root").agg(F.min("first").alias("least")), "root")
                     .select("fingerprint", "least"), "near-groups")
    return marked.join(groups, "fingerprint").select(
        "file", "row", "id", "fingerprint", F.col("least.id").alias("component_id"),
        (F.struct("file", "row") == F.struct("least.file", "least.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay as they are."""
    docs = stored(docs)
    return without(docs, near_duplicates(docs, id_col, text_col, shingle, radius).where("not kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates(stored(read_corpus(spark, folder, "documents")))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
