"""Removal of documents whose text is an exact copy, as a stateful stream.

Digests of the texts arrive as a stream.  For every digest ever seen, keyed
state on disk (RocksDB) retains the smallest document id, the place its
content is stored (file and row) and the number of copies.  The state never
expires, so a copy is found however late it arrives.  A digest that was hit
again is only a candidate: the full texts behind it are then compared.

A text that makes up a large part of the corpus is reduced to one row by each
task before the shuffle, both for the state and for the comparison of texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import first_row, placed, read_corpus, stored, without, written
from landfall.sources.scratch import new_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this every store reserves megabytes of disk ahead, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Groups of tasks whose copies of a text are merged before all others.
TASK_GROUPS = 512

DOCUMENT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""


def normalise_spaces(text: Column) -> Column:
    """Null as the empty text; each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember_digests(arrivals: DataFrame, groups_path: str, checkpoint: str) -> None:
    """Run the stream ``arrivals`` (digest, id, file, row) over all that has arrived, then stop.

    Each micro-batch appends the digests that it touched, with the row that
    stays and the copies so far, to ``groups_path``.  Both only ever move one
    way, so a batch that is written again after a failure changes nothing, and
    the job goes on from ``checkpoint`` when it is started again.
    """
    spark = arrivals.sparkSession
    known = arrivals.groupBy("digest").agg(first_row(), F.count("*").alias("copies"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (known.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(groups_path)).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def different_texts(texts: DataFrame) -> DataFrame:
    """How many different ``texts`` each digest stands for, by comparing them whole.

    Every task sends on one copy of a text.  For a text found all over the corpus those are
    still as many as there are tasks, so groups of tasks are merged first and the groups afterwards.
    """
    by_group = (texts.withColumn("tasks", F.pmod(F.spark_partition_id(), F.lit(TASK_GROUPS)))
                .groupBy("digest", "text", "tasks").count())
    # The sum keeps the optimizer from merging both steps into one.
    return (by_group.groupBy("digest", "text").agg(F.sum("count").alias("copies")).where("copies > 0")
            .groupBy("digest").agg(F.count("*").alias("texts")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: file, row, id, digest, keep_id, group_size, kept.

    ``docs`` must come from :func:`stored`.  Texts are equal when
    :func:`normalise_spaces` makes them so; null counts as empty.  Of equal
    texts exactly one row is kept: the one with the smallest id, where null
    ids come last and rows that repeat an id are told apart by where they are
    stored.  Other columns of ``docs`` play no part.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "exact-copies")
    text = normalise_spaces(F.col(text_col))
    digests = placed(docs, F.col(id_col).alias("id"), digest(text).alias("digest"))
    digests.write.parquet(f"{folder}/digests")
    seen = spark.read.schema(digests.schema).parquet(f"{folder}/digests")

    kind = seen.groupBy("digest").agg(first_row(), F.count("*").alias("copies")).schema
    spark.createDataFrame([], kind).write.parquet(f"{folder}/groups")
    remember_digests(spark.readStream.schema(seen.schema).parquet(f"{folder}/digests"),
                     f"{folder}/groups", f"{folder}/progress")
    groups = written(spark.read.schema(kind).parquet(f"{folder}/groups").groupBy("digest")
                     .agg(F.min("first").alias("first"), F.max("copies").alias("copies")), "digest-groups")
    found = seen.join(groups, "digest")

    hits = found.where("copies > 1").select("file", "row", "id", "digest")
    texts = placed(docs, F.col(text_col).alias("text")).join(hits, ["file", "row"]).withColumn(
        "text", normalise_spaces(F.col("text")))
    clashing = written(different_texts(texts).where("texts > 1").select("digest"), "digest-clashes")
    if not clashing.isEmpty():  # different texts behind one digest: group those by the texts themselves
        apart = texts.join(clashing, "digest", "left_semi")
        by_text = apart.groupBy("digest", "text").agg(first_row(), F.count("*").alias("copies"))
        found = found.join(clashing, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "text"]).select(*found.columns))
    return found.select("file", "row", "id", "digest", F.col("first.id").alias("keep_id"),
                        F.col("copies").alias("group_size"),
                        (F.struct("file", "row") == F.struct("first.file", "first.row")).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` does not keep; all columns stay as they are."""
    docs = stored(docs)
    return without(docs, find_copies(docs, id_col, text_col).where("not kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal one that stays, and how many share its text."""
    copies = find_copies(stored(read_corpus(spark, folder, "documents")))
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))
