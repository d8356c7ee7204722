"""SimHash fingerprints and the groups they form within a few differing bits.

Pairs are searched in a vantage-point tree over the distinct fingerprints. The
top of the tree is built on a small sample and cuts the fingerprints into
shards by their Hamming distance to vantage points; a fingerprint outside a
boundary but within the search radius of it is also sent inside, so by the
triangle inequality every close pair meets in some shard. Each shard goes on
splitting the same way until blocks are small enough to compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.rows import content_key
from shoplens.session import materialize

SEED = 42
BLOCK = 1024          # fingerprints compared with each other at once
SAMPLE_SHARE = 64     # the tree is built on one fingerprint in so many ...
MAX_SAMPLE = 262_144  # ... and on so many at most
SAMPLE_PER_SHARD = 16
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, every occurrence counted; 0 without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """docs with a bigint column ``simhash``; a null text counts as an empty one."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("simhash", of(F.col(text)))


def _split(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and boundary that divide points well and leave few of them near the boundary."""
    best, found = 0.85, None
    for v in rng.choice(points, min(8, len(points)), replace=False):
        counts = np.bincount(np.bitwise_count(points ^ v), minlength=65 + radius)
        inside = np.cumsum(counts) / len(points)
        sent_in = np.concatenate([inside[radius:], np.ones(radius)])  # share that goes inside, visitors included
        larger = np.maximum(sent_in, 1 - inside) + 0.3 * (sent_in - inside)
        at = int(np.argmin(larger))
        if larger[at] < best:
            best, found = larger[at], (v, at)
    return found


def build_tree(sample: np.ndarray, radius: int, leaf: int) -> list[tuple]:
    """Inner nodes (vantage point, boundary, inside, outside); a child below 0 is shard ``-child - 1``."""
    rng, nodes, shards = np.random.default_rng(SEED), [], 0

    def grow(points: np.ndarray) -> int:
        nonlocal shards
        cut = _split(points, radius, rng) if len(points) > 2 * leaf else None
        if cut is None:
            shards += 1
            return -shards
        at = len(nodes)
        nodes.append(None)
        d = np.bitwise_count(points ^ cut[0])
        nodes[at] = (*cut, grow(points[d <= cut[1]]), grow(points[d > cut[1]]))
        return at

    grow(sample)
    return nodes


def shards_of(nodes: list[tuple], points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its points): each point in its own shard and in those whose boundary it is close to."""
    todo = [(0 if nodes else -1, points)]
    while todo:
        at, points = todo.pop()
        if len(points) == 0:
            continue
        if at < 0:
            yield -at - 1, points
            continue
        v, boundary, inside, outside = nodes[at]
        d = np.bitwise_count(points ^ v)
        todo += [(inside, points[d <= boundary + radius]), (outside, points[d > boundary])]


def _linked_block(points: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(points[:, None] ^ others[None, :]) <= radius


def shard_links(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a, b) that connect exactly the points of one shard that chains of close pairs connect."""
    rng, todo = np.random.default_rng(SEED), [np.unique(points)]
    while todo:
        points = todo.pop()
        cut = _split(points, radius, rng) if len(points) > BLOCK else None
        if cut is not None:
            d = np.bitwise_count(points ^ cut[0])
            todo += [points[d <= cut[1] + radius], points[d > cut[1]]]
            continue
        # Compared block by block: the least label in reach spreads inside a block, blocks are tied by one link a row.
        for i in range(0, len(points), BLOCK):
            block = points[i:i + BLOCK]
            close, label = _linked_block(block, block, radius), np.arange(len(block))
            while True:
                new = np.where(close, label[None, :], len(block)).min(axis=1)
                new = new[new]
                if (new == label).all():
                    break
                label = new
            far = label != np.arange(len(block))
            yield block[far], block[label[far]]
            for j in range(i + BLOCK, len(points), BLOCK):
                other = points[j:j + BLOCK]
                close = _linked_block(block, other, radius)
                # A row's first link, then links from each linked column to its first row: chains stay connected.
                rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                yield block[rows], other[close[rows].argmax(axis=1)]
                yield block[close[:, cols].argmax(axis=0)], other[cols]
                # Links beyond those two matter only where they tie groups that are not tied yet.
                yield from _missing_ties(block, other, close, rows, cols)


def _missing_ties(block: np.ndarray, other: np.ndarray, close: np.ndarray, rows: np.ndarray,
                  cols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Further links of a block pair, until the emitted ones connect all that ``close`` connects."""
    label_r, label_c = np.arange(len(block)), np.full(len(other), -1)
    pairs = [(rows, close[rows].argmax(axis=1)), (close[:, cols].argmax(axis=0), cols)]
    while True:
        # Spread the least row label over the links emitted so far.
        while True:
            before = label_r.copy(), label_c.copy()
            for r, c in pairs:
                low = np.full(len(other), len(block))
                np.minimum.at(low, c, label_r[r])
                label_c = np.where(low < len(block), np.where(label_c < 0, low, np.minimum(label_c, low)), label_c)
                np.minimum.at(label_r, r, label_c[c])
            if (before[0] == label_r).all() and (before[1] == label_c).all():
                break
        apart = close & (label_r[:, None] != label_c[None, :])
        more = np.flatnonzero(apart.any(axis=1))
        if len(more) == 0:
            return
        pairs.append((more, apart[more].argmax(axis=1)))
        yield block[more], other[pairs[-1][1]]


def hamming_components(fps: DataFrame, radius: int) -> DataFrame:
    """(node, component) of the distinct 64-bit fingerprints that are linked to others.

    ``fps`` has one bigint column of distinct values. Two fingerprints are
    linked if they differ in at most ``radius`` bits. Only a sample of at most
    one in 64 of them reaches the driver, to place the vantage points.
    """
    (column,) = fps.columns
    n = fps.count()
    wanted = min(MAX_SAMPLE, n // SAMPLE_SHARE)
    sample = (fps.where(F.pmod(F.xxhash64(column), F.lit(1 << 20)) < int((1 << 20) * wanted / max(n, 1)))
              .toPandas()[column].to_numpy(dtype="int64").view(np.uint64))
    nodes = build_tree(np.sort(sample), radius, SAMPLE_PER_SHARD)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, points in shards_of(nodes, batch[column].to_numpy(dtype="int64").view(np.uint64), radius):
                yield pd.DataFrame({"shard": shard, "point": points.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.uint64),) * 2, *shard_links(shard["point"].to_numpy(dtype="int64").view(np.uint64), radius)]
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    links = fps.mapInPandas(deal, "shard long, point long").groupBy("shard").applyInPandas(link, "a long, b long")
    return connected_components(links, "simhash_links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, simhash, component_id) for every row of docs.

    Rows whose fingerprints are linked by a chain of pairs that differ in at
    most ``max_bits`` bits share a component, named by its least id. Texts
    without a word have fingerprint 0 and are linked like any other. Repeated
    rows give repeated rows; a null id never names a component that has
    another id.
    """
    found = materialize(fingerprints(docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")),
                                     shingle_words, "_text").select("_id", "simhash"), "simhash")
    distinct = materialize(found.groupBy("simhash").agg(F.min("_id").alias("first_id")), "simhash_distinct")
    component = hamming_components(distinct.select("simhash"), max_bits).withColumnRenamed("node", "simhash")
    joined = distinct.join(component, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("simhash", "component_id")
    return found.join(named, "simhash", "left").select(F.col("_id").alias(id_column), "simhash", "component_id")


def distinct_documents(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_column: str = "doc_id") -> DataFrame:
    """docs with one row left of each near-duplicate group: the one with the least id, nulls last."""
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), content_key(docs).alias("key"))
    keyed = docs.withColumn("_order", order)
    groups = near_duplicates(keyed, shingle_words, max_bits, "_order")
    first = groups.select(F.col("component_id.key").alias("_key")).distinct()
    return keyed.withColumn("_key", F.col("_order.key")).join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)
