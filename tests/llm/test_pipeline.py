"""The corpus pipeline from documents to batches."""

import corpus_pipeline


def test_stages_keep_columns_and_only_lose_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after and after < before or stage is corpus_pipeline.unlike_documents and after <= before
    assert corpus_pipeline.run(spark, sf0001).count() > 0
