"""Connected components of a link table, as a few rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Re-link every node and its neighbours to the least of them; components stay the same."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # Larger neighbours hang on the least one; then each node hangs on the least of its smaller neighbours.
    larger = (near.where("b > a").join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
              .distinct())
    lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
    return (larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a <> b").distinct())


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) of every node that has a link to another one.

    ``edges`` holds two columns of one ordered type, in either direction and
    with repeats; links with a null end or of a node to itself are ignored. A
    component is named by its least node. Each round re-hangs nodes on the
    least node in reach, which takes a number of rounds that grows with the
    logarithm of the longest path; rounds are written to the shared checkpoint
    folder, so no round recomputes the ones before it. An empty link table
    gives an empty result.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges = materialize(edges, name)
    state = None
    while True:
        # Done when a round changes nothing: then every node hangs on its root.
        found = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if found["n"] == 0 or (found["n"], found["h"]) == state:
            break
        state = (found["n"], found["h"])
        edges = materialize(_hang_on_least(edges), name)
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
