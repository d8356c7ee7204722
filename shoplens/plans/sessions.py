"""Per-session statistics: who acted, when, how much and on how many pages.

A session is the set of rows sharing a ``session_id``. The statistics size
sessions and expose crawler-like accounts (very long sessions, many actions,
few pages). Actions are counted per (session, user) and pages once per
session, each summed within its task before anything is shuffled. So no row is
copied for a distinct count, and a session holding a large share of the log is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import action_kind

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_action_instant(c: str = "action_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a wall-clock time; null for any other text."""
    return F.when(F.col(c).rlike(_TIME), F.col(c).try_cast("timestamp_ntz"))


def session_stats(actions: DataFrame) -> DataFrame:
    """One row per session: its user, first and last action time, and action, page and kind counts.

    ``user_id`` is the smallest user id seen in the session and ``user_count``
    the number of distinct ones (more than one flags a shared or broken
    session id). Times that are not valid ``yyyy-MM-dd HH:mm:ss`` text are
    left out of the first and last time; a session without any valid time has
    null times and duration. Repeated rows count as separate actions.
    """
    rows = actions.select("session_id", "user_id", "page_id", action_kind().alias("kind"), strict_action_instant().alias("_t"))
    by_user = rows.groupBy("session_id", "user_id").agg(
        F.min("_t").alias("first_action_time"),
        F.max("_t").alias("last_action_time"),
        F.count(F.lit(1)).alias("action_count"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in ("click", "order", "pay")],
    )
    pages = rows.select("session_id", "page_id").where("page_id is not null").distinct()
    stats = by_user.unionByName(pages, allowMissingColumns=True).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count("user_id").alias("user_count"),
        F.min("first_action_time").alias("first_action_time"),
        F.max("last_action_time").alias("last_action_time"),
        F.count("page_id").alias("page_count"),
        *[F.sum(f"{k}_count").alias(f"{k}_count") for k in ("action", "click", "order", "pay")],
    )
    duration = F.timestamp_diff("SECOND", F.col("first_action_time"), F.col("last_action_time"))
    return stats.select(
        "session_id",
        "user_id",
        "user_count",
        "first_action_time",
        "last_action_time",
        duration.alias("duration_seconds"),
        "action_count",
        "page_count",
        "click_count",
        "order_count",
        "pay_count",
    )


# Reference SQL (DuckDB) for session_stats.
SESSION_STATS_SQL = r"""
with a as (
  select session_id, user_id, page_id,
    case when regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         then try_strptime(action_time, '%Y-%m-%d %H:%M:%S') end t,
    case when click_category_id is not null and click_category_id <> -1 then 'click'
         when order_category_ids is not null then 'order'
         when pay_category_ids is not null then 'pay' else 'none' end kind
  from user_visit_action
),
s as (
  select session_id, min(user_id) user_id, count(distinct user_id)::bigint user_count,
    min(t) first_action_time, max(t) last_action_time, count(*)::bigint action_count,
    count(distinct page_id)::bigint page_count,
    count(*) filter (where kind = 'click')::bigint click_count,
    count(*) filter (where kind = 'order')::bigint order_count,
    count(*) filter (where kind = 'pay')::bigint pay_count
  from a group by session_id
)
select session_id, user_id, user_count, first_action_time, last_action_time,
  (epoch(last_action_time) - epoch(first_action_time))::bigint duration_seconds,
  action_count, page_count, click_count, order_count, pay_count
from s
"""
