import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, rounds=4):
    """Codes, errors and codebooks by exact loops over Python integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(4)]
    books = [[list(v) for v in vectors[:256]] for vectors in parts]

    def nearest(book, v):
        return min((sum((a - b) ** 2 for a, b in zip(e, v)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for book, vectors in zip(books, parts):
            groups = {}
            for v in vectors:
                groups.setdefault(nearest(book, v)[1], []).append(v)
            for k, members in groups.items():
                book[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(book, v) for v in vectors] for book, vectors in zip(books, parts)]
    codes = sorted((kept[i][0], "".join(f"{f[i][1]:02x}" for f in found), sum(f[i][0] for f in found)) for i in range(len(kept)))
    return codes, hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()


def by_spark(df, **options):
    found, books = vc.encode_vectors(df, **options)
    return sorted((r.vec_id, r.code, r.error) for r in found.collect()), books.digest()


@pytest.mark.parametrize("n, scale", [(900, 1.0), (5, 1.0), (300, 9000.0)])
def test_codes_equal_plain_lloyd(spark, n, scale):
    rng = random.Random(n)
    # A third of the rows hold one common vector; components are whole float32 numbers of steps.
    rows = [(i * 3 - 50, [0.5] * 8 if i % 3 == 0 else [scale * rng.randrange(-4000, 4000) / 4096 for _ in range(8)], i % 4) for i in range(n)]
    assert by_spark(spark.createDataFrame(rows, SCHEMA).repartition(5)) == plain(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0] * 4, 1), (1, [1.0] * 4, 1), (2, None, 1), (3, [], 1), (4, [1.0, None, 2.0, 3.0], 1), (5, [1.0, math.nan, 0.0, 0.0], 1),
            (6, [math.inf, 0.0, 0.0, 0.0], None), (7, [-0.3, 0.2, 5.0, 1e-9], None), (7, [0.0] * 4, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    extra = df.withColumn("code", F.lit(1)).withColumn("error", F.lit("e"))
    codes, books = by_spark(extra)
    assert (codes, books) == plain(sorted(rows, key=lambda r: (r[0], str(r[1])))) and len(codes) == 4
    assert all(error == 0 for _, _, error in codes)
    other_width = df.union(spark.createDataFrame([(9, [1.0] * 8, 0)], SCHEMA))
    assert by_spark(other_width) == (codes, books)
    huge = spark.createDataFrame([(1, [3e38] * 4, 0), (2, [-3e38] * 4, 0)], SCHEMA)
    assert [e for _, _, e in by_spark(huge)[0]] == [0, 0]
    none, books = vc.encode_vectors(df.where("vec_id between 2 and 6"))
    assert books is None and none.columns == ["vec_id", "embedding", "label", "code", "error"] and none.count() == 0
    with pytest.raises(ValueError):
        vc.learn(spark.createDataFrame([(1, [1.0] * 6, 0)], SCHEMA))


def test_only_parts_that_change_entry_are_shuffled(spark):
    rng = random.Random(3)
    rows = [(i, [rng.random() for _ in range(8)], 0) for i in range(600)]
    spread = spark.createDataFrame(rows, SCHEMA)
    books = vc.learn(spread, rounds=1)
    blocks = [(0, (0, books.nearest(0, parts)[0], parts[:, 0] * 0, parts)) for parts in [vc._scaled(vc.pa.array([r[1][:2] for r in rows]), 2)]]
    members = spark.sparkContext.parallelize(blocks, 1).partitionBy(1, vc._whole)
    judged = vc._judged(members, books, 1)
    assert judged.filter(lambda r: r[1][0]).count() == 0
    settled = vc._settled(judged, 1)
    assert settled.getNumPartitions() == 1 and sum(len(b[1]) for _, b in settled.collect()) == 600
