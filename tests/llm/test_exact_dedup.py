"""Exact copies against a plain grouping of the same texts."""

import os
import re
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from landfall.llm import exact_dedup
from landfall.llm.tables import stored

TEXTS = ["a  b", "a b", "a\tb", "a b", None, "", " ", "\n", "A b", "x" * 200_000, "x" * 200_000, "a b"]


def groups(rows):
    found = defaultdict(list)
    for doc_id, text in rows:
        found[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {i: (min(ids), len(ids)) for ids in found.values() for i in ids}


def test_groups_match_plain_grouping(documents):
    rows = list(enumerate(TEXTS, start=5))
    found = exact_dedup.find_copies(stored(documents(rows))).collect()
    assert {r.id: (r.keep_id, r.group_size) for r in found} == groups(rows)
    assert all(r.kept == (r.id == r.keep_id) for r in found)


def test_different_texts_behind_one_digest_are_told_apart(documents):
    rows = [(1, "aa"), (2, "bb"), (3, "aa"), (4, "c"), (5, "bb"), (6, "dd")]
    found = exact_dedup.find_copies(stored(documents(rows)), digest=lambda text: F.length(text).cast("string")).collect()
    assert {r.id: (r.keep_id, r.group_size) for r in found} == groups(rows)
    assert {r.id for r in found if r.kept} == {1, 2, 4, 6}


def test_copies_of_a_common_text_meet_in_two_steps(spark):
    """One text is in every partition: no task of the last step gets a copy from each of them."""
    texts = spark.range(6000, numPartitions=600).select(
        F.lit("d").alias("digest"), F.when(F.col("id") == 77, "other").otherwise("common").alias("text"))
    counted = exact_dedup.different_texts(texts)
    assert [tuple(r) for r in counted.collect()] == [("d", 2)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 3


def test_repeated_rows_and_null_ids_leave_one_row_of_each_text(documents):
    docs = documents([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b"), (4, "c")])
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a", 3), ("b", None), ("c", 4)]


def test_empty_table(documents):
    assert exact_dedup.drop_copies(documents([])).count() == 0


def test_state_outlives_a_restart(spark, documents, workdir):
    """A copy that arrives in a later run is recognised by what the first run retained."""
    kind = "digest string, id long, file string, row long"

    def arrive(*rows):
        spark.createDataFrame(rows, kind).write.mode("append").parquet(f"{workdir}/in")
        exact_dedup.remember_digests(spark.readStream.schema(kind).parquet(f"{workdir}/in"), f"{workdir}/groups",
                                     f"{workdir}/progress")
        seen = spark.read.parquet(f"{workdir}/groups").groupBy("digest").agg(F.min("first.id").alias("id"),
                                                                           F.max("copies").alias("copies"))
        return {r.digest: (r.id, r.copies) for r in seen.collect()}

    assert arrive(("a", 5, "f", 0), ("b", 6, "f", 1)) == {"a": (5, 1), "b": (6, 1)}
    assert arrive(("a", 9, "g", 0), ("b", 2, "g", 1), ("c", 7, "g", 2)) == {"a": (5, 2), "b": (2, 2), "c": (7, 1)}


def test_query_matches_reference_sql(spark, sf01):
    found = exact_dedup.document_copies(spark, sf01).toPandas().sort_values("doc_id", ignore_index=True)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf01, 'documents.parquet')}'")
        expected = db.execute(exact_dedup.DOCUMENT_COPIES_SQL).df().sort_values("doc_id", ignore_index=True)
    assert found.astype(str).equals(expected[found.columns].astype(str))
