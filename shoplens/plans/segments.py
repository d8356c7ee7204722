"""A few groups of shoppers with similar behaviour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import action_kind
from shoplens.session import materialize

MEASURES = ["sessions", "clicks", "orders", "pays"]
DEFAULT_SEGMENTS = 5
ROUNDS = 30


def user_measures(actions: DataFrame) -> DataFrame:
    """Each user's number of sessions, clicks, orders and payments. Actions are first counted per session."""
    kinds = [F.count_if(action_kind() == kind).alias(name) for kind, name in (("click", "clicks"), ("order", "orders"), ("pay", "pays"))]
    per_session = actions.groupBy("user_id", "session_id").agg(*kinds)
    return per_session.groupBy("user_id").agg(F.count("session_id").alias("sessions"), *[F.sum(c).cast("bigint").alias(c) for c in MEASURES[1:]])


def _means(points: DataFrame, by: list[str]) -> list:
    return points.groupBy(*by).agg(F.sum("n").alias("n"), *[(F.sum(F.col(f"x_{c}") * F.col("n")) / F.sum("n")).alias(c) for c in MEASURES]).collect()


def user_segments(actions: DataFrame, k: int = DEFAULT_SEGMENTS, rounds: int = ROUNDS) -> DataFrame:
    """Every user with a ``segment`` from 0 to k - 1, found by k-means over the logarithms of the four measures.

    Users with equal measures are one point with a weight, so the rounds work
    on a table that hardly grows with the users. The first means are points
    far from each other: the one nearest to all users' mean, then each time
    the point with most weighted distance to the means so far. Only the k
    means come to the driver, and reruns agree.
    """
    users = materialize(user_measures(actions), "user_measures")
    counts = users.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("n"))
    logs = {c: F.log1p(F.col(c)) for c in MEASURES}
    stats = users.agg(*[f(logs[c]).alias(f"{c}_{f.__name__}") for c in MEASURES for f in (F.avg, F.stddev_pop)]).first()
    points = counts.select(*MEASURES, "n", *[((logs[c] - F.lit(stats[f"{c}_avg"] or 0.0)) / F.lit(stats[f"{c}_stddev_pop"] or 1.0)).alias(f"x_{c}")
                                             for c in MEASURES])
    points = materialize(points, "user_points")

    def distance(mean) -> F.Column:
        return reduce(lambda a, b: a + b, [(F.col(f"x_{c}") - F.lit(float(m))) ** 2 for c, m in zip(MEASURES, mean)])

    def nearest(means) -> F.Column:
        return F.array_min(F.array(*[F.struct(distance(m).alias("d"), F.lit(i).alias("segment")) for i, m in enumerate(means)]))

    means = []
    for _ in range(k):
        far = F.col("n") * nearest(means)["d"] if means else -distance([0.0] * len(MEASURES))
        best = points.orderBy(far.desc(), *MEASURES).select(*[f"x_{c}" for c in MEASURES]).first()
        if best is not None:
            means.append(tuple(best))
    for _ in range(rounds if means else 0):
        found = {r.segment: tuple(r[c] for c in MEASURES) for r in _means(points.withColumn("segment", nearest(means)["segment"]), ["segment"])}
        moved = [found.get(i, m) for i, m in enumerate(means)]
        if max(abs(a - b) for old, new in zip(means, moved) for a, b in zip(old, new)) < 1e-6:
            break
        means = moved
    segment = nearest(means)["segment"] if means else F.lit(None).cast("int")
    chosen = points.select(*MEASURES, segment.alias("segment"))
    return users.join(chosen, MEASURES).select("user_id", *MEASURES, "segment")
