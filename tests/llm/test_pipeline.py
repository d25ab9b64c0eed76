import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd_docs, tmp_path):
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert docs.count() <= 2 * before
    assert docs.count() > 0


def test_pipeline_packs_what_is_left(spark, sf_dir):
    packed = corpus_pipeline.run(spark, sf_dir)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * documents < kept < documents
