"""Which ads sell: every order credited to the last ad its user clicked beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import action_kind, ratio, wall_clock, wall_micros
from shoplens.plans.ads import DEFAULT_THRESHOLD, accepted_clicks_sql

DEFAULT_LOOK_BACK_HOURS = 24
# A user's events are put in order within slices of this length, so a user with a large share of them is spread out.
SLICE_MICROS = 600 * 1_000_000


def last_clicks(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """orders (user_id, at, ...) with ``click``, the user's latest click (at, log_offset, ad_id) up to the order's time.

    ``at`` is in microseconds. No order is compared with all clicks of its
    user: the running latest click is taken within each slice of time, and one
    row a slice tells what the latest click was when the slice began.
    """
    columns = [c for c in orders.columns if c not in ("user_id", "at")]
    events = orders.select("user_id", "at", F.struct(*columns).alias("order")).unionByName(
        clicks.select("user_id", "at", F.struct("at", "log_offset", "ad_id").alias("click")), allowMissingColumns=True)
    events = events.withColumn("slice", F.floor(F.col("at") / SLICE_MICROS))
    so_far = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.withColumn("click", F.max("click").over(so_far)).where("order is not null")
    before = F.max("last").over(Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = events.groupBy("user_id", "slice").agg(F.max("click").alias("last"), F.bool_or(F.col("order").isNotNull()).alias("wanted"))
    slices = slices.withColumn("before", before).where("wanted").select("user_id", "slice", "before")
    return inside.join(slices, ["user_id", "slice"]).select("user_id", "at", "order.*", F.coalesce("click", "before").alias("click"))


def ad_attribution(actions: DataFrame, accepted: DataFrame, look_back_hours: int = DEFAULT_LOOK_BACK_HOURS) -> DataFrame:
    """Per ad, its accepted clicks and the orders credited to it.

    An order belongs to the ad of its user's latest click in the ``look_back_hours``
    up to it; of clicks at one time, the one that came last in the log. Orders
    without such a click are credited to no ad.
    """
    orders = actions.where(action_kind() == "order").select(
        F.col("user_id").cast("string").alias("user_id"), wall_micros(wall_clock("action_time")).alias("at"))
    orders = orders.where("at is not null").groupBy("user_id", "at").agg(F.count(F.lit(1)).alias("n"))
    clicks = accepted.where("ts is not null").select("user_id", F.unix_micros("ts").alias("at"), "log_offset", "ad_id")
    recent = F.col("click.at") > F.col("at") - look_back_hours * 3_600_000_000
    credited = last_clicks(orders, clicks).where(recent).groupBy(F.col("click.ad_id").alias("ad_id")).agg(F.sum("n").alias("order_count"))
    counts = accepted.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count")).join(credited, "ad_id", "left")
    order_count = F.coalesce("order_count", F.lit(0)).cast("bigint")
    return counts.select("ad_id", "click_count", order_count.alias("order_count"), ratio(order_count, "click_count").alias("orders_per_click"))


def ad_attribution_sql(threshold: int = DEFAULT_THRESHOLD, look_back_hours: int = DEFAULT_LOOK_BACK_HOURS) -> str:
    """Reference SQL (DuckDB) for the orders credited to each ad, comparing every order with all clicks of its user."""
    return f"""
with accepted as ({accepted_clicks_sql(threshold)}),
orders as (
  select row_number() over () id, cast(user_id as varchar) user_id, cast(action_time as timestamp) t from user_visit_action
  where (click_category_id is null or click_category_id = -1) and order_category_ids is not null
),
credits as (
  select id, arg_max(ad_id, (ts, log_offset)) ad_id from orders o join accepted c
    on c.user_id = o.user_id and c.ts <= o.t and c.ts > o.t - interval {look_back_hours} hour
  group by id
),
per_ad as (select ad_id, count(*) n from credits group by ad_id)
select a.ad_id, a.n click_count, coalesce(p.n, 0) order_count, coalesce(p.n, 0) / a.n orders_per_click
from (select ad_id, count(*) n from accepted group by ad_id) a left join per_ad p using (ad_id)
"""
