"""Consistent assignment of documents to shards through a lookup table.

Every shard orders the slots of a table of prime size by a permutation of its
own, and the shards take turns claiming their next free slot.  All shards get
the same number of slots (give or take one), and when a shard is added or
removed only about its own share of the documents moves.  A document's slot is
a hash of its key, so placing it costs one look into the broadcast table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import read_corpus

TABLE_SIZE = 65_537
"""Slots of the lookup table: a prime, and the bound on the rows broadcast."""

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot of a table with ``size`` slots.

    A shard's permutation is ``start + k * step`` modulo ``size``, both taken
    from a hash of its name; a prime size makes every step visit all slots.
    """
    if not _is_prime(size):
        raise ValueError(f"the table size must be a prime, not {size}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    turns = []
    for name in sorted(shards):
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")
        turns.append([name, start % size, step % (size - 1) + 1 if size > 2 else 1])
    owner: list[str | None] = [None] * size
    free = size
    while free:
        for turn in turns[:free]:
            name, slot, step = turn
            while owner[slot] is not None:
                slot = (slot + step) % size
            owner[slot], turn[1] = name, (slot + step) % size
            free -= 1
    return owner


def _hash(rows: DataFrame, key: str) -> Column:
    """Of the key, or of all columns where it is null."""
    every = [F.col(c).cast("string") for c in rows.columns if c.lower() not in ("slot", "shard")]
    return F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key).cast("string"))).otherwise(F.xxhash64(*every))


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard``; no row is dropped or shuffled.

    Equal keys share a shard, whatever type the key column has.  Rows with a
    null key are spread by a hash of all their columns.  Columns named
    ``slot`` or ``shard`` that exist already are replaced.  An empty table
    gives an empty result.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(list(enumerate(fill_table(shards, size))), "slot int, shard string")
    hashed = _hash(rows, key)
    placed = rows.withColumn("slot", F.pmod(hashed, F.lit(size)).cast("int")).drop("shard")
    kept = [c for c in placed.columns if c.lower() != "slot"]
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id",
                 files_per_shard: int = 1) -> None:
    """Write ``rows`` to one folder per shard, each with about ``files_per_shard`` files.

    A shard's rows are dealt over its files by a second hash, so no task has
    to write a whole shard when ``files_per_shard`` is raised.
    """
    placed = assign_shards(rows, shards, key)
    part = F.pmod(F.xxhash64(_hash(rows, key), F.lit("file")), F.lit(files_per_shard))
    (placed.drop("slot").repartition(len(shards) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one of 256 shards that each belongs to."""
    return assign_shards(read_corpus(spark, folder, "documents"), SHARDS)
