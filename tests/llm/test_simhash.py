import numpy as np
import pytest
import re
import xxhash

from shoplens.llm import simhash


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(points, radius):
    label = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


TEXTS = [None, "", " \t\n", "one", "One two", "a b c d", "A B C D", "É é  x y z", "w " * 5000, "the same text here\n",
         "the same text here", "x y z q"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_equals_bit_by_bit_count(text):
    assert simhash.simhash(text, 3) & (1 << 64) - 1 == brute_fingerprint(text)


def test_groups_equal_all_pairs_search(spark):
    rng = np.random.default_rng(3)
    points = [int(x) for x in rng.integers(0, 1 << 63, 300)]
    for _ in range(500):  # chains of close fingerprints
        points.append(points[int(rng.integers(len(points)))] ^ (1 << int(rng.integers(63))))
    points = sorted(set(points))
    df = spark.createDataFrame([(p,) for p in points], "fp long")
    want = {p: c for p, c in brute_components(points, 2).items()}
    got = {r.node: r.component for r in simhash.hamming_components(df, 2).collect()}
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {p: c for p, c in want.items() if sizes[c] > 1}


def test_shard_links_tie_blocks_like_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    monkeypatch.setattr(simhash, "_split", lambda *a: None)
    rng = np.random.default_rng(5)
    points = np.unique(rng.integers(0, 1 << 14, 300).astype(np.uint64))
    want = brute_components([int(p) for p in points], 1)
    links = [(int(a), int(b)) for x, y in simhash.shard_links(points, 1) for a, b in zip(x, y)]
    assert all((a ^ b).bit_count() <= 1 or want[a] == want[b] for a, b in links)
    label = {int(p): int(p) for p in points}
    for _ in range(len(points)):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == want


def test_documents_with_odd_rows(spark):
    rows = [(5, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (None, "a b c d e"), (9, None), (8, " "), (7, "other words are here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as simhash", "2 as component_id")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 2), (2, 2), (2, 2), (None, 2), (9, 8), (8, 8), (7, 7)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (None, "a b c d e"), (None, None), (None, " "), (7, "other words are here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key")
    left = simhash.distinct_documents(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, (r.text or " ").strip()) for r in left.collect()), key=str) == [(2, "A b c d e"), (7, "other words are here"), (None, "")]
    assert simhash.distinct_documents(docs.limit(0)).count() == 0
