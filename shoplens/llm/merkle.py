"""A Merkle manifest of a table: one digest that stands for all rows, and a short proof for each of them.

Every row is a leaf of its source's tree, in the order of its id; the trees'
roots, in the order of the sources, are the leaves of the tree above them.
Three consecutive nodes (fewer at a level's end) share a parent, whose digest
is that of their joined digests.

The manifest is a content-addressed graph of records. A record holds, under a
node's digest, its descendants through up to ``GENERATIONS`` generations, so
that walking down takes few joins. Requests for leaves descend from the root:
the base-three digits of a leaf's rank choose a child in each generation, and
the children not chosen are collected. Requests with the same leading digits
walk as one until they part. The collected segments, last one first, are the
proof from leaf to root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

FANOUT = 3
GENERATIONS = 4
WIDTH = FANOUT ** GENERATIONS   # nodes of a record's last generation at most
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hexadecimal SHA-256 digest of joined texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """A row's digest: every value behind its length in bytes, so no two rows give the same text; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(nodes: Column) -> Column:
    """The next generation above an array of digests."""
    firsts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(firsts, lambda i: digest(F.array_join(F.slice(nodes, i, FANOUT), "")))


def _ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """rows with ``rank``, their place from 0 on in each tree, and ``n_leaves``, the tree's size.

    Rows are dealt by ranges of (tree, order) and written, so a large tree is
    spread over many tasks and no rank changes when a task is repeated. A row's
    rank is its place in its range, after the rows of earlier ranges.
    """
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = materialize(dealt.select("*", F.monotonically_increasing_id().alias("_at")), "ranges")
    dealt = dealt.withColumn("_range", F.shiftright("_at", 33))
    ranges = dealt.groupBy(tree, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(tree, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("n_leaves"))
    return dealt.join(ranges, [tree, "_range"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _levels(most_nodes: int) -> int:
    """Records between the leaves and the root of a tree with so many leaves."""
    levels = 0
    while most_nodes > 1:
        most_nodes, levels = -(-most_nodes // WIDTH), levels + 1
    return levels


def records(leaves: DataFrame, tree: str) -> tuple[list[DataFrame], DataFrame]:
    """The records of all trees, lowest level first, and each tree's root.

    leaves: (tree, rank, n_leaves, node). A record is (tree, block, digest,
    generations): its last generation first. Block b of a level holds the
    nodes b * WIDTH and following of the level below.
    """
    most = leaves.agg(F.max("n_leaves")).first()[0] or 0
    nodes = leaves.select(tree, "rank", F.col("n_leaves").alias("n_nodes"), "node")
    roots, levels = [nodes.where("n_nodes = 1")], []
    for _ in range(_levels(most)):
        blocks = nodes.where("n_nodes > 1").groupBy(tree, F.floor(F.col("rank") / WIDTH).alias("block")).agg(
            F.first("n_nodes").alias("n_nodes"),
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "node"))), lambda n: n["node"]).alias("_nodes"))
        # A tree's last record ends where a single node is left; all blocks below it go through every generation.
        height = reduce(lambda deeper, g: F.when(F.col("n_nodes") <= FANOUT ** g, g).otherwise(deeper), range(GENERATIONS - 1, 0, -1),
                        F.lit(GENERATIONS))
        built = F.aggregate(F.sequence(F.lit(1), height), F.array("_nodes").cast("array<array<string>>"),
                            lambda found, _: F.concat(found, F.array(_parents(F.element_at(found, -1)))).cast("array<array<string>>"))
        level = materialize(blocks.select(tree, "block", "n_nodes", built.alias("generations")), "records")
        level = level.withColumn("digest", F.element_at(F.element_at("generations", -1), 1))
        levels.append(level.drop("n_nodes"))
        nodes = level.select(tree, F.col("block").alias("rank"), F.ceil(F.col("n_nodes") / WIDTH).alias("n_nodes"), F.col("digest").alias("node"))
        roots.append(nodes.where("n_nodes = 1"))
    return levels, reduce(DataFrame.unionByName, roots).select(tree, F.col("node").alias("root"))


def _segment(rank: Column) -> Column:
    """The children a walk through a record leaves aside, lowest generation first.

    A node's place in a generation is its rank without as many of its last
    base-three digits; the digit after those is its place among its siblings.
    """
    def siblings(nodes: Column, i: Column) -> Column:
        place = F.floor(rank % WIDTH / F.pow(F.lit(FANOUT), i)).cast("int")
        digit = place % FANOUT
        return F.struct(F.array_join(F.slice(nodes, place - digit + 1, digit), "").alias("left"),
                        F.array_join(F.slice(nodes, place + 2, FANOUT - 1 - digit), "").alias("right"))

    return F.transform(F.slice("generations", F.lit(1), F.size("generations") - 1), siblings)


def paths(requests: DataFrame, levels: list[DataFrame], starts: DataFrame, tree: str) -> DataFrame:
    """requests (tree, rank, ...) with ``path``: for each generation the siblings left and right, from the leaf up.

    ``starts`` holds for each tree the root's ``digest``, the ``path`` that
    lies above it, and what else the requests shall get. The descent begins
    with one request a tree. In each record, the next digits of the ranks
    asked for part the requests, which carry the digest to look up next.
    """
    carried = [c for c in starts.columns if c not in (tree, "digest", "path")]
    walks = starts.withColumn("_prefix", F.lit(0).cast("long"))
    for depth in range(len(levels), 0, -1):
        asked = requests if depth == 1 else requests.select(tree, F.floor(F.col("rank") / WIDTH ** (depth - 1)).alias("rank")).distinct()
        # Equal digests have equal records. A low tree waits at its root until the level that holds the root's record.
        known = levels[depth - 1].select("digest", "generations").dropDuplicates(["digest"])
        here = walks.join(known, "digest", "left")
        found = asked.withColumn("_prefix", F.floor(F.col("rank") / WIDTH)).join(here, [tree, "_prefix"])
        inside = F.col("generations").isNotNull()
        path = F.when(inside, F.concat(_segment(F.col("rank")), "path")).otherwise(F.col("path")).alias("path")
        if depth == 1:
            return found.select(*requests.columns, path, *carried)
        following = F.when(inside, F.get(F.get("generations", F.lit(0)), (F.col("rank") % WIDTH).cast("int"))).otherwise(F.col("digest"))
        walks = found.select(tree, F.col("rank").alias("_prefix"), following.alias("digest"), path, *carried)
    return requests.join(starts.drop("digest"), tree)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def proved(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """(keep..., leaf, subroot, root, path) of every row of docs.

    ``columns`` are hashed; the first orders a source's leaves (nulls first,
    equal ones by digest) and the second names the source, nulls being a source
    of their own. Repeated rows are leaves like others. An empty table has no root.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(columns[1]).cast("string")), F.lit(""))
    own = [F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)]
    leaves = docs.select(source.alias("tree"), F.col(columns[0]).alias("key"), leaf_digest(*map(F.col, columns)).alias("node"), *own)
    leaves = _ranked(leaves, "tree", "key", "node").drop("key")
    levels, subroots = records(leaves, "tree")
    # The sources' roots are the leaves of one more tree, and the walk through it goes on into theirs.
    tops = _ranked(subroots.select(F.lit(0).alias("top"), "tree", F.col("root").alias("subroot")), "top", "tree")
    top_levels, root = records(tops.withColumnRenamed("subroot", "node"), "top")
    root = root.select("top", F.col("root").alias("digest"), F.array().cast(STEP).alias("path"), "root")
    tops = paths(tops.select("top", "rank", "tree", "subroot"), top_levels, root, "top")
    starts = tops.select("tree", F.col("subroot").alias("digest"), "path", "subroot", "root")
    found = paths(leaves.drop("n_leaves"), levels, starts, "tree")
    return found.select(*[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)], F.col("node").alias("leaf"), "subroot", "root", "path")
