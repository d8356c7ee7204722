"""What leads to what within a session: clicks to orders to payments, and searches to clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import action_category_ids, action_kind, is_click, ratio
from shoplens.plans.categories import KIND_ROWS_SQL
from shoplens.plans.cohort import TASK_BOUNDS_CTE


def purchase_funnel(cohort: DataFrame) -> DataFrame:
    """Per task and category, the sessions that clicked it, then ordered it, then paid for it.

    An order counts at or after a click on the category, a payment at or after
    such an order. So of a session's clicks on a category only the first
    matters and of its payments the last. Just the times of its orders are
    kept, at most one a second, and everything is shuffled once.
    """
    keys = ["task_id", "session_id", "category_id"]
    steps = cohort.select("task_id", "session_id", "action_time", action_kind().alias("kind"), "click_category_id",
                          "order_category_ids", "pay_category_ids").where("kind <> 'none'").select(
        "task_id", "session_id", "action_time", "kind", F.explode(action_category_ids("kind")).alias("category_id"))

    def times(kind: str) -> F.Column:
        return F.when(F.col("kind") == kind, F.col("action_time"))

    reached = steps.groupBy(*keys).agg(
        F.min(times("click")).alias("clicked"), F.collect_set(times("order")).alias("orders"), F.max(times("pay")).alias("paid")
    ).where("clicked is not null").withColumn("ordered", F.array_min(F.filter("orders", lambda t: t >= F.col("clicked"))))
    counts = reached.groupBy("task_id", "category_id").agg(
        F.count(F.lit(1)).alias("click_sessions"), F.count("ordered").alias("order_sessions"),
        F.count_if(F.col("paid") >= F.col("ordered")).alias("pay_sessions"))
    return counts.withColumn("pay_rate", ratio("pay_sessions", "click_sessions"))


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per search phrase, how many searches a click followed before the session's next search.

    Phrases ignore case and outer blanks. Searches and clicks are first
    counted per (session, second, phrase), which bounds what one session,
    however busy, puts into a window.
    """
    phrase = F.lower(F.trim("search_keyword"))
    events = actions.where(F.col("search_keyword").isNotNull() | is_click()).groupBy(
        "session_id", "action_time", phrase.alias("phrase")).agg(
        F.count("search_keyword").alias("searches"), F.count_if(is_click()).alias("clicks"))
    # Every event belongs to the session's latest search at or before it.
    so_far = Window.partitionBy("session_id").orderBy("action_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_search = F.max(F.when(F.col("phrase").isNotNull(), F.col("action_time"))).over(so_far)
    clicks = F.sum("clicks").over(Window.partitionBy("session_id", "last_search"))
    searches = events.withColumn("last_search", last_search).withColumn("led", clicks > 0).where("phrase is not null")
    return searches.groupBy("phrase").agg(
        F.sum("searches").cast("bigint").alias("search_count"),
        F.sum(F.when(F.col("led"), F.col("searches")).otherwise(0)).cast("bigint").alias("clicked_count"),
    ).withColumn("click_rate", ratio("clicked_count", "search_count"))


# Reference SQL (DuckDB) for purchase_funnel.
PURCHASE_FUNNEL_SQL = "with " + TASK_BOUNDS_CTE + "," + KIND_ROWS_SQL.format(src="cohort", keys="task_id, session_id, action_time,") + """,
c as (select task_id, session_id, category_id, min(action_time) t from cats where kind = 'click' group by 1, 2, 3),
o as (select task_id, session_id, category_id, min(action_time) t from cats join c using (task_id, session_id, category_id)
      where kind = 'order' and action_time >= c.t group by 1, 2, 3),
p as (select distinct task_id, session_id, category_id from cats join o using (task_id, session_id, category_id)
      where kind = 'pay' and action_time >= o.t)
select task_id, category_id, count(*) click_sessions, count(o.t) order_sessions, count(p.session_id) pay_sessions,
  count(p.session_id) / count(*) pay_rate
from c left join o using (task_id, session_id, category_id) left join p using (task_id, session_id, category_id)
group by 1, 2
"""

# Reference SQL (DuckDB) for search_click_through.
SEARCH_CLICK_THROUGH_SQL = """
with s as (select session_id, action_time t, lower(trim(search_keyword)) phrase from user_visit_action where search_keyword is not null),
times as (select session_id, t, lead(t) over (partition by session_id order by t) next_t from (select distinct session_id, t from s)),
led as (
  select distinct times.session_id, times.t from times join user_visit_action a on a.session_id = times.session_id
    and a.action_time >= times.t and (next_t is null or a.action_time < next_t)
  where click_category_id is not null and click_category_id <> -1
)
select phrase, count(*) search_count, count(led.t) clicked_count, count(led.t) / count(*) click_rate
from s left join led using (session_id, t) group by 1
"""
