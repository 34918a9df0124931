"""Packing of tokenised documents into training sequences of fixed length.

Lengths are small whole numbers, so the plan is made from how many pieces
there are of each length, which is a short list however large the corpus is.
Pieces above a third of a sequence fit at most two together; they are matched
greedily, the longest with the longest partner that still fits.  Shorter
pieces then go, longest first, where they leave the smallest gap.  Every piece
finds its place in that plan by its number among the pieces of its length.
"""

from __future__ import annotations

import bisect
import json
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm.tables import read_corpus, written

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
"""Token id that ends every document."""

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind cut text into words."""


def load_tokenizer(spec: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE vocabulary, given the text of its ``tokenizer.json``.

    Token ids are the merge ranks there, so the ids equal those of the
    ``tokenizers`` library, at several times its speed.
    """
    parsed = json.loads(spec)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in parsed["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Token ids of texts; those the fast encoder gives up on, with runs of a million spaces, go to the library."""

    def __init__(self, spec: str) -> None:
        self.spec, self.fast = spec, load_tokenizer(spec)

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)


def piece_starts(tokens: int, size: int) -> list[int]:
    """Where to cut a document: every piece is full but the first, which takes the rest."""
    return [0, *range((tokens - 1) % size + 1, tokens, size)]


def tokenise(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``id``, ``piece``, ``start``, ``length``, ``ids``, ``task``, ``nth``.

    ``vocabulary`` is the path of a ``tokenizer.json``, by default that of
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.  ``ids`` holds the
    token ids as little-endian 32-bit numbers; a null or empty text has the
    separator alone.  ``task`` and ``nth`` number the pieces of equal length,
    so the result must be written before it is used twice.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = Encoder(spec.value), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                owner, piece, start, length, nth, ids = [], [], [], [], [], []
                for row, text in enumerate(rows.column(1)):
                    tokens = np.append(encoder.ids(text.as_py() or ""), SEPARATOR)
                    tokens = tokens.astype("<u4")
                    cuts = piece_starts(len(tokens), size)
                    for number, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(tokens)], strict=True)):
                        owner.append(row)
                        piece.append(number)
                        start.append(a)
                        length.append(b - a)
                        nth.append(seen[b - a])
                        seen[b - a] += 1
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(ids, pa.binary()),
                     pa.array([task] * len(owner), pa.int32()), pa.array(nth, pa.int64())],
                    ["id", "piece", "start", "length", "ids", "task", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length int, ids binary, task int, nth long")


def plan_sequences(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length.

    Each entry (length, first, count, sequence, offset) puts the pieces number
    ``first`` to ``first + count - 1`` of a length into as many sequences,
    starting from number ``sequence``, all at the same offset.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if any(not 0 < n <= size for n in left):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    places: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences (first, count)
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count

    for length in sorted((n for n in left if 3 * n > size), reverse=True):
        while left[length]:
            partner = next((n for n in range(min(size - length, length), size // 3, -1)
                            if left.get(n, 0) > (n == length)), 0)
            count = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
            put(length, count, sequences, 0)
            if partner:
                put(partner, count, sequences, length)
            gaps[size - length - partner].append((sequences, count))
            sequences += count

    free = sorted(g for g in gaps if g)
    for length in sorted((n for n in left if 3 * n <= size), reverse=True):
        while left[length]:
            at = bisect.bisect_left(free, length)
            if at == len(free):  # no gap is large enough: open as many sequences as the rest of this length fills
                count = -(-left[length] // (size // length))
                gaps[size].append((sequences, count))
                free.append(size)
                sequences += count
            gap = free[at]
            first, count = gaps[gap].pop()
            taken = min(count, left[length])
            put(length, taken, first, size - gap)
            if taken < count:
                gaps[gap].append((first + taken, count - taken))
            if not gaps[gap]:
                free.pop(at)
            if gap > length:
                if not gaps[gap - length]:
                    bisect.insort(free, gap - length)
                gaps[gap - length].append((first, taken))
    return places


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan needs.

    ``pieces`` is a written table with the columns ``length``, ``task`` and
    ``nth`` of :func:`tokenise`; the last two are dropped, all others are
    kept.  Sequences have no gaps, and no piece is dropped.  An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    by_task = written(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    counts = {r.length: r.pieces for r in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.createDataFrame(plan_sequences(counts, size),
                                   "length int, first long, count long, sequence long, offset long")
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task")) - F.col("pieces")
    numbered = pieces.join(by_task.select("task", "length", before.alias("before")), ["task", "length"])
    number = F.col("before") + F.col("nth")
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    # The plan grows with the sequence length alone, never with the number of pieces.
    return (numbered.withColumn("number", number).join(F.broadcast(places), "length")
            .where("number >= first and number < first + count")
            .select(*kept, (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where every piece of ``docs`` goes, with a checksum of its token ids."""
    pieces = written(tokenise(docs), "pieces").withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select(F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long"),
                               "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_corpus(spark, folder, "documents"))
