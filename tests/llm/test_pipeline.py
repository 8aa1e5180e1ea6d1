import corpus_pipeline


def test_stages_pass_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before
        before = after


def test_run_returns_packed_rows(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.columns == ["ids", "cu_seqlens", "position_ids", "doc_ids", "offsets"] and packed.count() > 0
