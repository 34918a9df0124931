"""Keyed upserts and ordered positions.

``upsert`` merges a batch into a keyed table: per key the row with the
greatest ordering value wins, so merging batches in any order, or one batch
twice, gives the same table.  Keys absent from a batch are never removed.

A table is divided into parts by a hash of the key, and a merge writes only the parts
that its batch touches.  Each merge ends with a new numbered version: a small file
that names the folder of every part.  Readers take the greatest one, so a merge that
stops anywhere leaves the version before it in place, and nothing is ever overwritten.  Folders
of earlier versions stay, for readers that still use them, until the owner of the table removes them.

``positions`` numbers rows 1..n in a sort order without gathering them in
one task: a range-partitioned sort, per-partition counts (a handful of rows)
and offsets added back as literals.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import scratch

VERSIONS = "_versions"


def current_version(spark: SparkSession, table_path: str) -> tuple[int, dict]:
    """Number and content of the latest version: ``parts``, ``schema`` and the ``folders`` by part; (0, {}) if there is none."""
    folder = f"{table_path.rstrip('/')}/{VERSIONS}"
    if not scratch.path_exists(spark, folder):
        return 0, {}
    number = max((int(name) for name in scratch.file_names(spark, folder) if name.isdigit()), default=0)
    return number, json.loads(scratch.read_marker(spark, f"{folder}/{number}")) if number else {}


def _read_parts(spark: SparkSession, version: dict, wanted: set[int] | None = None) -> DataFrame:
    folders = [f for part, f in sorted(version["folders"].items()) if wanted is None or int(part) in wanted]
    if not folders:
        return spark.createDataFrame([], version["schema"])
    return spark.read.schema(version["schema"]).parquet(*folders)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    number, version = current_version(spark, table_path)
    if not number:
        raise FileNotFoundError(f"no table at {table_path}")
    return _read_parts(spark, version)


def upsert(spark: SparkSession, batch: DataFrame, table_path: str, key: str, order: Sequence[str],
           payload: Sequence[str], parts: int | None = None) -> DataFrame:
    """Merge ``batch`` into the table at ``table_path``; returns the merged table.

    Per ``key``, the row with the greatest (``order``...) wins.  The winner is
    a max over a struct, a partial + final aggregation, so a key on a large
    share of the rows is reduced in every map task before the shuffle.
    ``parts`` counts for the first merge only and is by default the session's number of shuffle
    partitions, which is set to suit the data.  A merge that another one has overtaken fails and
    can be repeated.
    """
    cols = [key, *order, *[c for c in payload if c not in order]]
    number, version = current_version(spark, table_path)
    parts = version.get("parts") or parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def winners(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max(F.struct(*cols[1:])).alias("_m")).select(key, "_m.*")

    fresh = scratch.written(winners(batch.select(*cols)).withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")),
                            "merge-batch")
    touched = {r["_part"] for r in fresh.select("_part").distinct().collect()}
    if number and not touched:
        return _read_parts(spark, version)
    merged = fresh.drop("_part")
    if number:
        merged = winners(_read_parts(spark, version, touched).unionByName(merged))
    folder = f"{table_path.rstrip('/')}/merge-{scratch.new_folder(spark, 'm').rsplit('-', 1)[-1]}"
    # Rebalancing gives each part its own files, and a large part several.
    (merged.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).hint("rebalance", "_part")
     .write.mode("errorifexists").partitionBy("_part").parquet(folder))
    folders = version.get("folders", {}) | {str(part): f"{folder}/_part={part}" for part in touched}
    version = {"parts": parts, "schema": merged.schema.toDDL(), "folders": folders}
    scratch.publish(spark, f"{table_path.rstrip('/')}/{VERSIONS}/{number + 1}", json.dumps(version))
    return _read_parts(spark, version)


def positions(df: DataFrame, order: Sequence[str], name: str = "position", parts: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column giving each row's place in ``order`` (ties broken arbitrarily)."""
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .persist(StorageLevel.MEMORY_AND_DISK))
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(parts):
        offsets.append(running)
        running += counts.get(pid, 0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    start = F.get(F.array(*[F.lit(o) for o in offsets]), F.col("_pid")) if offsets else F.lit(0)
    return ordered.withColumn(name, start + local + F.lit(1)).drop("_pid", "_mid")
