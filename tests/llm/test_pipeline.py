import corpus_pipeline


def test_documents_pass_all_stages(spark, data_dir):
    path = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, path), "test_stage")
        assert docs.columns[:len(columns)] == columns, name
        assert n * 0.5 < docs.count() < n * 2, name
    assert docs.where("not restored").count() == 0


def test_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
