import os
import random

import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplens.llm import pieces

TEXTS = ["", " ", "  ", "a", "Hello world", "  a\n b  c▁d <s> \U0001f600 ", "\n\n\t x", "中文文字", "x" * 700, " " * 37 + "a",
         "naïve ́́ café", "\x00\x01", "the the  the   the    the", "▁▁", "def f(x):\n        return x  # ok\n"]


@pytest.fixture(scope="module")
def both():
    path = pieces.default_model()
    with open(path, "rb") as f:
        return pieces.PieceTransducer(f.read()), sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_equal_the_sentencepiece_library(both, data_dir):
    ours, theirs = both
    rng = random.Random(1)
    made = ["".join(rng.choice("ab  \ntheé中.,T\t") for _ in range(rng.randrange(60))) for _ in range(3000)]
    docs = pq.read_table(os.path.join(data_dir, "sf0.001", "documents.parquet"), columns=["text"])["text"].to_pylist()
    for text in TEXTS + made + [d for d in docs if d]:
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode(text), text[:200]
        assert ours.decode(ids) == text.replace(pieces.SPACE, " ")


def _message(*fields):
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3, value])
        elif isinstance(value, float):
            out += bytes([number << 3 | 5]) + pieces.struct.pack("<f", value)
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_path_is_the_likeliest(both):
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "ba": -2.9, "aba": -4.0, "▁": -1.0, "▁a": -1.5}
    model = _message((1, _message((1, b"<unk>"), (3, 2))), *[(1, _message((1, p.encode()), (2, s))) for p, s in scores.items()],
                     (2, _message((3, 1))), (3, _message((3, 1), (4, 0))))
    ours = pieces.PieceTransducer(model)

    def best(text):
        if not text:
            return 0.0
        return max((scores[text[:i]] + best(text[i:]) for i in range(1, len(text) + 1) if text[:i] in scores), default=-1e9)

    names = ["", *scores]
    for text in ("abab", "baba aba", "a b", "bbb", "abaabaab"):
        path = [names[i] for i in ours.encode(text).tolist()]
        assert "".join(path) == "▁" + text.replace(" ", "▁")
        assert sum(scores[p] for p in path) == pytest.approx(best("".join(path)))
    assert ours.encode("ac").tolist()[-1] == 0


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS])], "doc_id long, text string").withColumn("ids", F.lit("x"))
    rows = pieces.encode_documents(docs).withColumn("again", pieces.decoded(F.col("ids"))).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.again == (r.text or "").replace(pieces.SPACE, " ") for r in rows)
    assert all(r.restored == (pieces.SPACE not in (r.text or "")) and r.n_ids == len(r.ids) for r in rows)
    assert pieces.encode_documents(docs.limit(0)).count() == 0
