import os
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from shoplens.llm import byte_pairs

TEXTS = ["", " ", "   ", "a", "Hello world, it's  we'll\n\n  x", "a\n\n b \t c\r\n", "<|endoftext|> 1234567 ½²", "中文文字 한국어 текст",
         "naïve ́́ café\xa0　x \x85", "\U0001f600‍\U0001f680 \x00\x01\x1c\x1d a", "x" * 3000, "ab" * 500, "=" * 777 + " 7272" * 90]


@pytest.fixture(scope="module")
def both():
    with open(byte_pairs.default_ranks(), "rb") as f:
        ours = byte_pairs.BytePairs(f.read())
    return ours, tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ours.ranks, special_tokens={})


def test_ids_equal_the_tiktoken_library(both, data_dir):
    ours, theirs = both
    rng = random.Random(1)
    made = ["".join(rng.choice("ab  \ntheé中.,T\t'17") for _ in range(rng.randrange(60))) for _ in range(3000)]
    long_words = ["".join(rng.choice(letters) for _ in range(1500)) for letters in ("ab", "etaoinshr", "0127", "=-#", "中文字")]
    docs = pq.read_table(os.path.join(data_dir, "sf0.001", "documents.parquet"), columns=["text"])["text"].to_pylist()
    texts = TEXTS + made + long_words + [d for d in docs if d]
    found = ours.encode(texts)
    for text, ids in zip(texts, found.to_pylist()):
        assert ids == theirs.encode_ordinary(text), text[:200]
    assert ours.decode(found) == [t.encode() for t in texts]


def test_forgotten_chunks_change_nothing(both, monkeypatch):
    ours, _ = both
    before = ours.encode(TEXTS).to_pylist()
    monkeypatch.setattr(byte_pairs, "MOST_CHUNKS", 0)
    assert ours.encode(TEXTS).to_pylist() == ours.encode(TEXTS[::-1]).to_pylist()[::-1] == before


def test_documents_round_trip(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS, *TEXTS])], "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = byte_pairs.encode_documents(docs).withColumn("again", byte_pairs.decoded(F.col("ids"))).collect()
    assert len(rows) == 2 * len(TEXTS) + 1
    assert all(bytes(r.decoded) == bytes(r.again) == (r.text or "").encode() and r.n_ids == len(r.ids) for r in rows)
    assert byte_pairs.encode_documents(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None,), ([],), ([65, None, 10**9],)], "ids array<int>").select(byte_pairs.decoded(F.col("ids")).alias("b")).collect()
    assert [r.b for r in odd[:2]] == [None, b""] and len(odd[2].b) == 1


def test_slices_cover_all_rows_in_order():
    assert list(byte_pairs._slices([], 5)) == []
    assert list(byte_pairs._slices([9, 1, 2, 3, 0, 7], 5)) == [(0, 1), (1, 2), (3, 2), (5, 1)]
