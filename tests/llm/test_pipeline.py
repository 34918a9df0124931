"""The corpus pipeline from documents to packed sequences."""

import corpus_pipeline


def test_stages_keep_columns_and_only_ever_drop_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf01), "stage")
        assert docs.columns == columns, name
        assert 0.8 * before < docs.count() <= before, name
        before = docs.count()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, sf01).toPandas()
    assert set(packed["doc_id"]) == ids
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048


def test_empty_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf01), "stage")
    assert docs.count() == 0
