import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, quality_model as q


def test_held_out_accuracy(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    rows = jobs.quality_scores(spark, path).where("held_out").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    good, bad = [rows.where(F.col("quality") == v).agg(F.avg("predicted")).first()[0] for v in (1, 0)]
    assert good > 0.95 and bad < 0.15, (good, bad)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b"), (3, "x " * 99_999)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None), (9, 1)], "doc_id long, quality int")
    model = q.train(docs, labels)
    assert [r[0] for r in docs.select(q.scored(F.col("text"), model)).collect()] == pytest.approx([0.5] * 4)
    assert docs.limit(0).select(q.scored(F.col("text"), q.train(docs.limit(0), labels.limit(0)))).count() == 0
