from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shoplens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of digests in order, and each one's siblings (left, right) from the leaf up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 3:i - i % 3 + 3]
            paths[leaf].append(("".join(run[:i % 3]), "".join(run[i % 3 + 1:])))
        nodes, at = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    """(doc_id, leaf, subroot, root, path) of every row by plain code."""
    def leaf(row):
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == s)) for s in sources}
    trees = {s: tree([x[2] for x in leaves[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    return sorted((str(x[1] if x[0] else None), x[2], trees[s][0], root, tuple(below + above))
                  for s, above in zip(sources, tops) for x, below in zip(leaves[s], trees[s][1]))


def found(docs):
    rows = merkle.proved(docs).withColumn("again", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert all(r.again == r.root for r in rows)
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in rows)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 4, "b": 1}, {"a": 260, "é": 82, "Z": 81, None: 28, "": 9, "b": 10},
                                   {f"host{i}": 1 + i % 5 for i in range(95)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000 - 300, source, "en" if i % 3 else None, i if i % 5 else None, f"text {i}\n" if i % 4 else None)
            for source, n in sizes.items() for i in range(n)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5)) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, "a", "en", 1, "x")] * 90 + [(None, "a", None, None, None), (2, "a", "en", 1, "x" * 300_000), (1, "b", "", 0, ""), (-5, None, "é", -1, "1:a")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit(1)).withColumn("path", F.lit("p")).withColumn("tree", F.lit("t"))
    assert found(docs) == expected(rows)
    assert merkle.proved(docs.limit(0)).count() == 0
    kept = merkle.proved(docs, keep=("rank", "path_of_mine")) if "path_of_mine" in docs.columns else merkle.proved(docs, keep=("rank", "tree"))
    assert {(r.rank, r.tree) for r in kept.collect()} == {(1, "t")}
