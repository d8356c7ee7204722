import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing


def reshared(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Targets by repeated sharing of what is above the limits."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        open_ -= above
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 900}, {"a": 10, "b": 5000, "c": 3, None: 70, "d": 0, "é": 8},
                                   {"x": 1}, {"a": 0, "b": 0}, {f"s{i}": i * i for i in range(30)}])
def test_targets_equal_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    assert got == pytest.approx(reshared(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(i * 7 % 90)) + "\n", "big" if i % 3 else f"s{i % 5}") for i in range(400)]
    rows += [(500, None, "big"), (501, "", None), (502, " a  b\t", None), (503, "x y " * 3000, "s1"), (504, "x", "one"), (504, "x", "one")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row_id", F.lit(1))


def test_sources_meet_their_targets_and_documents_their_limit(docs):
    rows = mixing.words_taken(docs, block_words=32).collect()
    assert len(rows) == docs.count()
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in taken)
    again = mixing.words_taken(docs.repartition(3), block_words=32)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mixing.mixed_documents(docs.withColumn("n_chars", F.length("text")), block_words=32)
    assert mixed.columns == ["doc_id", "text", "source", "row_id", "n_chars"]
    got, texts = {}, {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + len(r.text.split())
        assert r.n_chars == len(r.text) and (r.text == texts[r.doc_id] or set(r.text.split()) <= set(texts[r.doc_id].split()))
    want = {r.doc_id: r.taken for r in mixing.words_taken(docs.where("doc_id < 504"), block_words=32).collect() if r.taken}
    assert sum(got.values()) == pytest.approx(sum(want.values()), abs=4)


def test_permutation_and_empty_table(spark, docs):
    for n in (1, 2, 97, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(7)).alias("p"))
        assert got.distinct().count() == n and got.agg(F.max("p")).first()[0] == n - 1
    assert mixing.words_taken(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
