import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, quality_rules as q

TEXTS = [None, "", " \n\t", "a b c d e a b c d e", "a b c d e f a b c d e", "x " * 3000, "one\none\n\n \nTwo | # ok\n one", "é ü\x0bñ\x85z <b>",
         "a b a b a b a", " ".join(f"w{i % 97} v{i % 89}" for i in range(9000))]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


@pytest.mark.parametrize("text", TEXTS)
def test_measures(text):
    m = q.Measures(text)
    assert tuple(getattr(m, name) for name in q.BASE) == brute(text)


def test_order_prefers_cheap_rules_that_reject(spark):
    rules = {"never": lambda m: False, "dear": lambda m: sum(range(200_000)) >= 0, "cheap": lambda m: True}
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert q.rule_order(docs, share=1.0, rules=rules) == ["cheap", "dear", "never"]


def test_verdicts_follow_labels(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    rows = jobs.document_quality(spark, path).join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    good, bad = [rows.where(F.col("quality") == v).agg(F.avg(F.col("kept").cast("int"))).first()[0] for v in (1, 0)]
    assert good > 0.9 and bad < 0.1
    assert rows.where("base_failed and kept").count() == 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string").withColumn("quality", F.lit(1))
    assert q.judged(docs).count() == 0
