"""The corpus pipeline from raw documents to packed batches."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        rows = {r.doc_id for r in out.collect()}
        assert rows and rows <= kept
        kept, docs = rows, spark.createDataFrame(out.collect(), docs.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect() if r.text}
