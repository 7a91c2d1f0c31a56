"""The corpus pipeline from documents to shards."""

import corpus_pipeline


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns[:len(docs.columns)] == docs.columns and "shard" in result.columns
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_pipeline_without_documents(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
