import random

import numpy as np

from shoplens.llm import passages as p


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_shared_passages_are_found_wherever_they_stand(spark):
    common, rows = words(99_999, 50), []
    for i in range(300):
        text = words(i, 120)
        if i % 3 == 0:
            at = i % 100
            text[at:at] = common
        rows.append((i, " ".join(text[:80]) + "\n" + " ".join(text[80:])))
    near = words(1000, 60)
    rows += [(1000, " ".join(near)), (1001, " ".join(near[:58] + ["other", "end"]))]
    rows += [(2000, None), (2001, ""), (2002, "short text"), (2003, "x " * 5000), (None, " ".join(common)), (0, rows[0][1]),
             (2004, " ".join(words(2004, 70_000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as at", "2 as band")
    found = p.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {i for i in range(300) if i % 3 == 0} | {1000, 1001}
    assert {r.first_id for r in found} == {0, 1000}
    assert {r.doc_id for r in found if r.first_id == 0} == {i for i in range(300) if i % 3 == 0}
    assert all(r.removable == (r.doc_id != r.first_id) for r in found)
    assert p.repeated_passages(docs.limit(0)).count() == 0


def low(n):
    """Words with a low first hash, so that runs starting with them are filed."""
    return min((words(i, n) for i in range(2000)), key=lambda w: p.Shingles().of(" ".join(w))[0])


def test_passages_that_start_with_a_common_phrase_are_all_found(spark):
    phrase = low(5)
    passage = phrase + words(5000, 15)
    rows = [(i, " ".join(phrase + words(6000 + i, 40) + passage + words(7000 + i, 40) + passage + words(8000 + i, 40))) for i in (1, 2)]
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.first_id, r.removable) for r in found} >= {
        (1, 45, 1, False), (1, 105, 1, True), (2, 45, 1, True), (2, 105, 1, True)}


def test_copies_are_linked_whatever_else_begins_like_them(spark):
    # Documents i and i + 50 are equal; all share their first 14 words.
    phrase = low(14)
    rows = [(i, " ".join(phrase + words(3000 + i % 50, 6))) for i in range(100)]
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(i, i % 50) for i in range(100)}


def test_paragraphs_as_alike_as_asked_share_a_run_of_words():
    rng, alike = random.Random(0), 0
    for _ in range(4000):
        a = [str(rng.randrange(10**6)) for _ in range(20)]
        shift = rng.randrange(3)
        b = a[shift:] + [str(rng.randrange(10**6)) for _ in range(shift)]
        for _ in range(rng.randrange(2)):
            b[rng.choice((0, 1, 9, 18, 19))] = "other"
        x, y = (p.Shingles().of(" ".join(t)).tolist() for t in (a, b))
        for similarity in (0.6, 0.8, 1.0):
            n = p.shared_shingles(similarity)
            runs = [{tuple(z[i:i + n]) for i in range(17 - n)} for z in (x, y)]
            want = len(set(x) & set(y)) >= similarity * len(set(x) | set(y))
            assert bool(runs[0] & runs[1]) == want
            alike += want
    assert alike > 1000


def test_filed_runs_leave_no_gap():
    starts, runs = p.filed_runs(p.Shingles().of(" ".join(words(1, 20_000))), 15)
    assert starts[0] < 14 and np.diff(starts).max() <= 14 and len(set(runs)) == len(starts) < 20_000 / 7


def alike(a, b):
    x, y = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (a, b))
    return len(x & y) >= 0.8 * len(x | y)


def test_paragraphs_are_found_as_by_comparing_all_pairs(spark):
    rng, paragraphs = random.Random(3), []
    for i in range(400):  # each paragraph with a copy, most of them with changed words
        text = words(20_000 + i, rng.randrange(10, 61))
        copy = list(text)
        for _ in range(rng.choice((0, 1, 1, 2))):
            copy[rng.randrange(len(copy))] = "other"
        paragraphs += [text, copy]
    rows = [(i, "\n".join([" ".join(words(50_000 + i, 30)), " ".join(t), f"end{i}"])) for i, t in enumerate(paragraphs)]
    found = {(r.doc_id, r.first_word, r.n_words, r.first_id, r.removable)
             for r in p.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = {(i + 1, 30, len(t), i, True) for i, t in enumerate(paragraphs) if i % 2 == 0 and alike(t, paragraphs[i + 1])}
    assert len(want) > 150 and len(want & found) >= 0.95 * len(want)
    assert {d for d, *_ in found} <= {d for d in range(800) if len(paragraphs[d]) >= 19} | {x for d, *_, f, _ in want for x in (d, f)}


def test_variants_unlike_the_most_copied_one_are_still_linked(spark):
    # One band with more paragraphs than a task compares: 300 fillings of one frame, each in two documents with other ends.
    frame = words(1, 12)
    contents = [(2 * i + j, 1, [7], frame + words(100 + i, 30) + [str(j)]) for i in range(300) for j in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, _, _, t in contents], "doc long, text string")
    made = docs.selectExpr("xxhash64(text) as content", "1L as copies", "array(7L) as bands")
    names = {r.content: r.doc for r in docs.selectExpr("xxhash64(text) as content", "doc").collect()}
    links = {frozenset((names[r.a], names[r.b])) for r in p.similar_paragraphs(made, docs, 0.8).collect()}
    assert links <= {frozenset((2 * i, 2 * i + 1)) for i in range(300)} and len(links) > 240


def test_a_large_band_loses_no_link(spark, monkeypatch):
    """Made-up variants of one text: each has some of its words changed, so that many are alike only by way of others."""
    monkeypatch.setattr(p, "GROUP", 40)
    rng, base, contents = random.Random(8), words(1, 60), []
    for i in range(200):
        text = list(base)
        for at in rng.sample(range(60), rng.choice((1, 2, 3, 6))):
            text[at] = f"w{rng.randrange(3)}"
        contents.append(text)
    contents += [words(2, 12) + words(900 + i // 2, 30) + [str(i % 2)] for i in range(100)]
    contents = [list(t) for t in dict.fromkeys(map(tuple, contents))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(contents)], "doc long, text string")
    made = docs.selectExpr("xxhash64(text) as content", "1L as copies", "array(7L) as bands")
    names = {r.content: r.doc for r in docs.selectExpr("xxhash64(text) as content", "doc").collect()}
    links = [(names[r.a], names[r.b]) for r in p.similar_paragraphs(made, docs, 0.8).collect()]
    assert all(alike(contents[a], contents[b]) for a, b in links)

    def parts(pairs):
        part = list(range(len(contents)))
        for a, b in pairs:
            part = [part[a] if x == part[b] else x for x in part]
        return {frozenset(i for i, x in enumerate(part) if x == y) for y in part}

    assert parts(links) == parts((a, b) for a in range(len(contents)) for b in range(a) if alike(contents[a], contents[b]))


def test_bands_are_tuned_for_recall():
    assert [p.band_count(s) for s in (1.0, 0.9, 0.8)] == [1, 3, 5]
