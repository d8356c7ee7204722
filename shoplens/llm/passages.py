"""Find paragraphs and passages that repeat across documents.

A paragraph is a line of a text. Paragraphs are filed under bands of MinHashes
of their five-word shingles, those that meet in a band are compared by the
exact Jaccard similarity of their shingles, and alike ones are clustered by
connected components. The first paragraph of a cluster stays.

A passage copied into the middle of another paragraph leaves the two
paragraphs unlike, so runs of words are compared as well. Of all runs of a
text, those are filed whose least shingle hash stands at either end. That
depends on the run's own words only, so of every filed run all copies are
found, wherever they stand. Of 14 runs that start one after the other at least
one is filed: a shared passage of 32 words has one for sure, and in a longer
one they leave no gap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.operators.joins import bounded_broadcast
from shoplens.session import materialize

SHINGLE = 5
LEAST_WORDS = 10         # a shorter paragraph is too little to tell a copy from a common phrase
PARAGRAPH = 20           # words of the paragraphs whose shared runs are filed
SIMILARITY = 0.8
SHINGLES = PARAGRAPH - SHINGLE + 1
CACHED_WORDS = 500_000
BAND_ROWS = 3            # MinHashes that make up a band
RECALL = 0.97            # share of just similar paragraphs that meet in a band
BATCH_SHINGLES = 500_000
GROUP = 500              # most paragraphs of a piece; a task compares two pieces at most
HOT_SHARE = 1000         # a key is hot if it has over a thousandth of all rows: so there are under a thousand


def shared_shingles(similarity: float) -> int:
    """Least number of shingles that two paragraphs of that similarity share.

    They stand in a row: a word changed between two shared shingles would
    change five more of them.
    """
    shared = math.ceil(2 * SHINGLES * similarity / (1 + similarity) - 1e-9)
    if not SHINGLES - SHINGLE < shared <= SHINGLES:
        raise ValueError(f"similarity must be above {(SHINGLES - SHINGLE) / (SHINGLES + SHINGLE):.2f} and at most 1, not {similarity}")
    return shared


class Shingles:
    """Hashes runs of five words; remembers the hashes of words it has seen."""

    def __init__(self):
        self.words: dict[bytes, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        """The hash of every shingle of a text; none below five words."""
        words, known = (text or "").encode("utf-8", "surrogatepass").split(), self.words
        if len(words) < SHINGLE:
            return np.empty(0, np.uint64)
        if len(known) > CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.array([known[w] for w in words], dtype=np.uint64)
        shingles = np.zeros(len(words) - SHINGLE + 1, dtype=np.uint64)
        for i in range(SHINGLE):
            shingles = (shingles ^ hashes[i:i + len(shingles)]) * np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(29)
        return shingles


def filed_runs(shingles: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, number) of the runs of that many shingles to file; equal runs have equal numbers."""
    n = len(shingles) - length + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least, reach = shingles, 1
    while reach < length:  # the least of twice as many shingles is that of two stretches
        step = min(reach, length - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    starts = np.flatnonzero((shingles[:n] == least) | (shingles[length - 1:] == least))
    runs = np.zeros(len(starts), dtype=np.uint64)
    for at in (*range(0, length - 1, SHINGLE), length - 1):  # these shingles hold all of the run's words
        runs = (runs ^ shingles[starts + at]) * np.uint64(0xFF51AFD7ED558CCD)
        runs ^= runs >> np.uint64(32)
    return starts, runs


def band_count(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Least number of bands in which two paragraphs of that similarity meet at least once, with that probability."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows) - 1e-9)


def min_hash_bands(shingles: np.ndarray, starts: np.ndarray, bands: int) -> np.ndarray:
    """One row per paragraph with its band keys; paragraph i has the shingles from starts[i] to the next start."""
    keys = np.empty((len(starts), bands), dtype=np.uint64)
    factors = np.random.default_rng(5).integers(2**63, size=(bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for band in range(bands):
        key = np.full(len(starts), band, dtype=np.uint64)
        for factor in factors[band]:
            key = (key ^ np.minimum.reduceat(shingles * factor, starts)) * np.uint64(0xFF51AFD7ED558CCD)
            key ^= key >> np.uint64(32)
        keys[:, band] = key
    return keys.view(np.int64)


def _paragraphs(docs: DataFrame, bands: int) -> DataFrame:
    """(doc, at, n_words, content, bands) of every paragraph of ten words or more."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Shingles()

        def rows(found, shingles):
            sizes = [len(s) for s in shingles]
            keys = min_hash_bands(np.concatenate(shingles), np.cumsum([0, *sizes[:-1]]), bands)
            frame = pd.DataFrame(found, columns=["doc", "at", "n_words", "content"])
            return frame.assign(bands=list(keys))

        for batch in batches:
            found, shingles, held = [], [], 0
            for doc, text in zip(batch["doc"], batch["text"]):
                at, of_text = 0, hashes.of(text)
                for line in (text or "").split("\n"):
                    line = line.encode("utf-8", "surrogatepass")
                    n = len(line.split())
                    if n >= LEAST_WORDS:
                        content = xxhash.xxh64_intdigest(line, 42)  # as Spark's xxhash64
                        found.append((doc, at, n, content - (content >> 63 << 64)))
                        shingles.append(of_text[at:at + n - SHINGLE + 1])
                        held += n
                    at += n
                if held > BATCH_SHINGLES:
                    yield rows(found, shingles)
                    found, shingles, held = [], [], 0
            if found:
                yield rows(found, shingles)

    kind = dict(docs.dtypes)["doc"]
    return docs.mapInPandas(read, f"doc {kind}, at int, n_words int, content long, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(content, shingles) of the wanted paragraphs, read again from the texts."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("content"), "line")
    lines = lines.join(bounded_broadcast(wanted), "content").groupBy("content").agg(F.min("line").alias("line"))
    words = lines.select("content", F.filter(F.split("line", r"[ \t\x0B\f\r]+"), lambda w: w != "").alias("words"))
    return words.select("content", F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("words") - SHINGLE + 1), lambda i: F.xxhash64(F.slice("words", i, SHINGLE)))).alias("shingles"))


def _alike(a: str, b: str, similarity: float) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared >= similarity * (F.size(a) + F.size(b) - shared) - 1e-9


def _links_within_groups(members: DataFrame, similarity: float) -> DataFrame:
    """Compare the paragraphs of every group with each other, but for those that are linked already.

    Where a group holds two pieces, only paragraphs of different pieces are
    compared. Jaccard distance keeps the triangle inequality, so two paragraphs
    whose distances from the pivot differ by more than alike ones may be apart
    needn't be compared.
    """
    def link(group: pd.DataFrame) -> pd.DataFrame:
        contents, piece, away = group["content"].to_numpy(), group["piece"].to_numpy(), group["away"].to_numpy()
        sizes, shingles = group["shingles"].map(len).to_numpy(), np.concatenate(group["shingles"].to_numpy())
        # The paragraphs that have a shingle stand in a row, so one look-up per shingle counts what all others share with a paragraph.
        order = np.argsort(shingles, kind="stable")
        having = np.repeat(np.arange(len(group)), sizes)[order]
        first, last = (np.searchsorted(shingles[order], shingles, side).tolist() for side in ("left", "right"))
        linked = np.where(group["alike"], -1, np.arange(len(group)))
        within = (piece == piece[0]).all()
        rows, ends = [], np.cumsum(sizes)
        for i, (size, end) in enumerate(zip(sizes, ends)):
            near = (linked[:i] != linked[i]) & (np.abs(away[:i] - away[i]) <= 1 - similarity + 1e-9)
            if not within:
                near &= piece[:i] != piece[i]
            if not near.any():
                continue
            sharing = np.concatenate([having[a:b] for a, b in zip(first[end - size:end], last[end - size:end])])
            shared = np.bincount(sharing, minlength=len(group))[:i]
            for j in np.flatnonzero(near & (shared >= similarity * (size + sizes[:i] - shared) - 1e-9)):
                if linked[j] != linked[i]:
                    rows.append((contents[i], contents[j]))
                    linked[linked == linked[i]] = linked[j]
        return pd.DataFrame(rows, columns=["a", "b"])

    return members.groupBy("pivot", "shingle", "low", "high").applyInPandas(link, "a long, b long")


def _rarest_shingles(members: DataFrame, similarity: float) -> DataFrame:
    """(pivot, content, shingle, n): of every paragraph so many of its rarest shingles that alike ones share one of them.

    ``n`` is the number of the pivot's paragraphs that have the shingle.
    """
    each = members.select("pivot", "content", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    rarity = each.groupBy("pivot", "shingle").agg(F.count("*").alias("n"))
    ordered = each.join(rarity, ["pivot", "shingle"]).groupBy("pivot", "content", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    enough = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9).cast("int") + 1
    return ordered.select("pivot", "content", F.inline(F.slice("rarest", F.lit(1), enough)))


def _groups(members: DataFrame, similarity: float) -> DataFrame:
    """Put paragraphs that may be alike into groups of at most two times 500: (pivot, shingle, low, high, piece, content).

    The paragraphs of a pivot are one group if they are few. Of more, those
    that share a rare shingle are a group, and those whose rarest shingles are
    all over the place are cut into pieces, each two of which are a group.
    """
    sizes = members.groupBy("pivot").agg(F.count("*").alias("members"))
    sized = members.join(sizes, "pivot")
    no_shingle, whole = F.lit(None).cast("long").alias("shingle"), [F.lit(0).cast("long").alias(c) for c in ("low", "high", "piece")]
    few = sized.where(F.col("members") <= GROUP).select("pivot", no_shingle, *whole, "content")
    rarest = materialize(_rarest_shingles(sized.where(F.col("members") > GROUP), similarity), "paragraph_rarest")
    rare = rarest.where(F.col("n").between(2, GROUP)).select("pivot", "shingle", *whole, "content")
    common = rarest.where(F.col("n") > GROUP).select("pivot", "content").distinct()
    pieces = common.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP).alias("pieces"))
    cut = common.join(pieces, "pivot").withColumn("piece", F.pmod(F.xxhash64("content"), "pieces"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    return few.unionByName(rare).unionByName(cut.select(
        "pivot", no_shingle, F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"), "piece", "content"))


def similar_paragraphs(contents: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(a, b) links between different paragraphs that are alike; they connect all that meet in a band and are alike.

    All paragraphs of a band are first compared with its pivot, the one that
    has the most copies, which is what most variants of a text were made from.
    Those unlike it are compared with each other and with those that are alike,
    however many they are: no task gets more than two pieces of 500 of them.
    """
    filed = contents.select("content", "copies", F.explode("bands").alias("band"))
    pivots = filed.groupBy("band").agg(F.max(F.struct("copies", "content")).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    met = materialize(filed.drop("copies").join(pivots.select("band", F.col("pivot.content").alias("pivot")), "band")
                      .where("content <> pivot").select("content", "pivot").distinct(), "paragraph_bands")
    sets = materialize(_shingle_sets(docs, met.select(F.explode(F.array("content", "pivot")).alias("content")).distinct()), "paragraph_shingles")
    pairs = met.join(sets, "content").join(sets.select(F.col("content").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    shared = F.size(F.array_intersect("shingles", "others"))
    pairs = materialize(pairs.select("content", "pivot", _alike("shingles", "others", similarity).alias("alike"),
                                     (1 - shared / (F.size("shingles") + F.size("others") - shared)).alias("away")), "paragraph_pairs")
    links = pairs.where("alike").select(F.col("content").alias("a"), F.col("pivot").alias("b"))

    unlike = pairs.where("not alike").groupBy("pivot").agg(F.min("away").alias("nearest"))
    members = pairs.join(unlike, "pivot").where(~F.col("alike") | (F.col("away") >= F.col("nearest") - (1 - similarity) - 1e-9)).drop("nearest")
    members = materialize(members.join(sets, "content"), "paragraph_members")
    groups = _groups(members, similarity).join(members, ["pivot", "content"])
    return links.unionByName(materialize(_links_within_groups(groups, similarity).distinct(), "paragraph_links"))


def join_hot(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Join rows to their groups, which count their rows in ``n``; rows of hot keys stay where they are.

    Under a thousand keys can each have over a thousandth of all rows, so
    those are broadcast, and no task gets all rows of one.
    """
    hot = groups.where(F.col("n") * HOT_SHARE > total)
    cold = groups.where(F.col("n") * HOT_SHARE <= total)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key))


def _repeated_paragraphs(docs: DataFrame, similarity: float) -> DataFrame:
    rows = materialize(_paragraphs(docs, band_count(similarity)), "paragraphs")
    contents = materialize(rows.groupBy("content").agg(
        F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"), F.count("*").alias("copies"),
        F.first("bands").alias("bands")), "paragraph_contents")
    clusters = connected_components(similar_paragraphs(contents, docs, similarity), "paragraph_clusters")
    named = contents.drop("bands").join(clusters.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    heads = named.groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first.doc <> last").drop("last")
    shared = materialize(named.select("content", "component", F.col("copies").alias("n")).join(heads, "component").drop("component"), "shared_paragraphs")
    return join_hot(rows.drop("bands"), shared, "content", rows.count()).select(
        "doc", "at", "n_words", F.col("first.doc").alias("first"),
        ((F.col("doc") != F.col("first.doc")) | (F.col("at") != F.col("first.at"))).alias("removable"))


def _repeated_runs(docs: DataFrame, similarity: float) -> DataFrame:
    length, kind = shared_shingles(similarity), dict(docs.dtypes)["doc"]
    n_words = length + SHINGLE - 1

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for batch in batches:
            found = [filed_runs(shingles.of(t), length) for t in batch["text"]]
            if found:
                yield pd.DataFrame({"doc": np.repeat(batch["doc"].to_numpy(), [len(starts) for starts, _ in found]),
                                    "at": np.concatenate([starts for starts, _ in found]),
                                    "run": np.concatenate([runs for _, runs in found]).view(np.int64)})

    rows = materialize(docs.mapInPandas(filed, f"doc {kind}, at int, run long"), "passage_runs")
    shared = materialize(rows.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"), F.count("*").alias("n"))
                         .where("first.doc <> last").drop("last"), "shared_runs")
    return join_hot(rows, shared, "run", rows.count()).select(
        "doc", "at", F.lit(n_words).alias("n_words"), F.col("first.doc").alias("first"),
        ((F.col("doc") != F.col("first.doc")) | (F.col("at") >= F.col("first.at") + n_words)).alias("removable"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, first_word, n_words, first_id, removable) of every passage that other documents have too.

    A passage is a stretch of repeated paragraphs and runs of words that
    follow or overlap each other. ``first_id`` is the least id that has any of
    it. The first place of every paragraph and run stays; all others are
    removable, so also those where a document repeats itself. Rows with a null
    id are left out; rows that repeat an id count as one document. Null, empty
    and very short texts have no passages.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    spans = _repeated_paragraphs(docs, similarity).unionByName(_repeated_runs(docs, similarity)).withColumn("end", F.col("at") + F.col("n_words"))
    before = Window.partitionBy("doc", "removable").orderBy("at", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("starts", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("passage", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("doc", "removable", "passage").agg(
        F.min("at").alias("first_word"), (F.max("end") - F.min("at")).alias("n_words"), F.min("first").alias("first_id")).select(
        F.col("doc").alias(id_column), "first_word", "n_words", "first_id", "removable")
