"""Ten products for every shopper to see next, learned from what all shoppers clicked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import wall_clock
from shoplens.operators.joins import join_dimension
from shoplens.session import materialize

DEFAULT_CUTOFF = dt.datetime(2026, 5, 10)
DEFAULT_PRODUCTS = 10
# Clicks of shoppers at large that a taste's own clicks are weighed against.
PRIOR_CLICKS = 2000


def tastes(clicks: DataFrame) -> DataFrame:
    """(user_id, taste): the category each user clicks most beyond what all users do, by how far it exceeds that."""
    counts = clicks.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("all", F.sum("n").over(Window.partitionBy("user_id")))
    shares = counts.groupBy("category").agg(F.sum("n").alias("share"))
    total = counts.agg(F.sum("n").alias("total"))
    surplus = F.col("n") - F.col("all") * F.col("share") / F.col("total")
    scored = join_dimension(counts, shares, "category").crossJoin(F.broadcast(total))  # one row
    return scored.groupBy("user_id").agg(F.max_by("category", F.struct(surplus, -F.col("category"))).alias("taste"))


def ranked_products(seen: DataFrame) -> DataFrame:
    """(taste, product_id, place): all products in the order in which shoppers of a taste are likely to click them.

    seen: (taste, product_id, n), n being a user's clicks. A product's share of a taste's clicks is drawn
    towards its share of all clicks, the more so the fewer clicks a taste has.
    """
    own = seen.groupBy("taste", "product_id").agg(F.sum("n").alias("n"))
    products = own.groupBy("product_id").agg(F.sum("n").alias("everyone"))
    catalog = own.select("taste").distinct().crossJoin(products)  # categories by products, whatever the number of users
    total = own.agg(F.sum("n").alias("total"))
    score = F.coalesce("n", F.lit(0)) + PRIOR_CLICKS * F.col("everyone") / F.col("total")
    scored = catalog.join(own, ["taste", "product_id"], "left").crossJoin(F.broadcast(total)).withColumn("score", score)  # one row
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    return scored.select("taste", "product_id", F.row_number().over(order).alias("place"))


def product_recommendations(actions: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF, n: int = DEFAULT_PRODUCTS) -> DataFrame:
    """Every user's ``n`` likeliest products that the user has not clicked before ``cutoff``.

    Each taste has one ranking of all products. What a user has seen is a set
    of places in it, and the first places missing from that set are the
    recommendations, so users are never paired with products they won't get.
    """
    clicks = actions.where((F.col("click_product_id") != -1) & (wall_clock("action_time") < F.lit(cutoff).cast("timestamp_ntz"))).select(
        "user_id", F.col("click_product_id").alias("product_id"), F.coalesce("click_category_id", F.lit(-1)).alias("category"))
    users = materialize(tastes(clicks), "tastes")
    seen = clicks.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n")).join(users, "user_id")
    seen = materialize(seen, "products_seen")
    ranking = materialize(ranked_products(seen), "ranked_products")
    places = join_dimension(seen, ranking, ["taste", "product_id"]).groupBy("user_id", "taste").agg(F.collect_list("place").alias("seen"))
    # Among the first n + k places at least n are not among the k seen ones.
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("seen") + n), "seen"), 1, n)
    picks = places.select("user_id", "taste", F.posexplode(free).alias("at", "place"))
    return join_dimension(picks, ranking, ["taste", "place"]).select("user_id", (F.col("at") + 1).alias("rank"), "product_id")
