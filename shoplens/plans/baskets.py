"""Products that keep being ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import number_tokens
from shoplens.session import materialize

DEFAULT_MIN_BASKETS = 3


def products_bought_together(actions: DataFrame, min_baskets: int = DEFAULT_MIN_BASKETS) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` baskets, and how strongly one suggests the other.

    A basket is the set of products of one order. Products in fewer baskets
    than that are in no such pair and leave before pairs are formed. A large
    basket is dealt out by its products, each of which is paired with those
    that follow it, so no task forms all of its pairs.
    """
    baskets = actions.select(number_tokens("order_product_ids").alias("products")).where(F.size("products") > 0)
    baskets = materialize(baskets.withColumn("basket", F.monotonically_increasing_id()), "baskets")
    sold = baskets.select("basket", F.explode("products").alias("product"))
    singles = sold.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    singles = materialize(singles, "products_sold")
    kept = sold.join(singles, "product", "left_semi").groupBy("basket").agg(F.array_sort(F.collect_list("product")).alias("products"))
    firsts = kept.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "product_a"))
    # What each product is paired with is cut off first: a row carries its own pairs, not the whole basket.
    tails = firsts.select("product_a", F.slice("products", F.col("at") + 2, F.size("products")).alias("others")).where(F.size("others") > 0)
    pairs = tails.repartition("product_a", F.size("others")).select("product_a", F.explode("others").alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("pair_count")).where(F.col("pair_count") >= min_baskets)
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    a, b = (singles.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    found = pairs.join(a, "product_a").join(b, "product_b").crossJoin(F.broadcast(total))  # one row
    share = {c: F.col("pair_count") / F.col(n) for c, n in (("a_to_b", "n_a"), ("b_to_a", "n_b"))}
    lift = F.col("pair_count").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("product_a", "product_b", "pair_count", share["a_to_b"].alias("a_to_b"), share["b_to_a"].alias("b_to_a"), lift.alias("lift"))


# Reference SQL (DuckDB) for products_bought_together.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
with tokens as (
  select b, trim(t, ' ') t from (select row_number() over () b, unnest(string_split(order_product_ids, ',')) t
                                 from user_visit_action where order_product_ids is not null)
),
items as (select distinct b, cast(t as bigint) p from tokens where regexp_full_match(t, '[0-9]+') and try_cast(t as bigint) is not null),
singles as (select p, count(*) n from items group by p),
pairs as (select x.p a, y.p b, count(*) n from items x join items y on x.b = y.b and x.p < y.p group by 1, 2 having count(*) >= 3),
total as (select count(distinct b) n from items)
select a product_a, pairs.b product_b, pairs.n pair_count, pairs.n / sa.n a_to_b, pairs.n / sb.n b_to_a,
  cast(pairs.n as double) * total.n / (cast(sa.n as double) * sb.n) lift
from pairs join singles sa on sa.p = a join singles sb on sb.p = pairs.b cross join total
"""
