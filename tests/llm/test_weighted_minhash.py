from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import weighted_minhash as wm


def generalised_jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_generalised_jaccard(spark):
    pairs = []
    for i in range(60):  # many pairs of one similarity, so their mean is close to it
        a = " ".join(f"x{i}_{k} " * (1 + k % 4) for k in range(40))
        b = " ".join(f"x{i}_{k} " * (1 + (k // 2) % 5) for k in range(12, 52))
        pairs.append((i, a, b))
    want = generalised_jaccard(*pairs[0][1:])
    df = spark.createDataFrame(pairs, "i long, a string, b string")
    a = wm.fingerprints(df, ["i"], "a").withColumnRenamed("fingerprint", "fa")
    b = wm.fingerprints(df, ["i"], "b").withColumnRenamed("fingerprint", "fb")
    got = a.join(b, "i").agg(F.avg(wm.likeness(F.col("fa"), F.col("fb")))).first()[0]
    assert got == pytest.approx(want, abs=4 * wm.standard_error(want, 60 * wm.SAMPLES))


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "b a  a"), (5, "a\tb\na "), (6, "a b"), (7, "w " * 100_000), (7, "w"), (None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(1)).withColumn("_word", F.lit(1))
    got = {r.doc_id: r.fingerprint for r in wm.fingerprints(docs, ["doc_id"]).collect()}
    assert len(got) == 8 and all(len(f) == wm.SAMPLES * wm.DIGITS for f in got.values())
    assert set(got[1]) == {"0"} and got[1] == got[2] == got[3]
    assert got[4] == got[5] != got[6]
    assert wm.fingerprints(docs.limit(0), ["doc_id"]).count() == 0
