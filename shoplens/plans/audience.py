"""Who visits the shop: traffic by day, area and city, and how many users come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ratio
from shoplens.operators.joins import join_dimension
from shoplens.plans.sessions import strict_action_instant


# The four levels of the traffic report, and the columns that name a group of each.
TRAFFIC_LEVELS = {"city": ["day", "area", "city_id"], "area": ["day", "area"], "day": ["day"], "total": []}


def _distinct_per_level(actions: DataFrame, cities: DataFrame, who: str) -> DataFrame:
    """For every day and city, how many different ``who`` it adds to its group at each level.

    With the places of one visitor in order, the visitor counts for a group of
    any level at its first place in that group only. A visitor has at most one
    row per day and city, however many actions.
    """
    places = actions.where(F.col(who).isNotNull()).select(who, "day", "city_id").distinct()
    placed = join_dimension(places, cities, "city_id", "left")
    place = F.struct("day", "area", "city_id")
    before = F.lag(place).over(Window.partitionBy(who).orderBy("day", "area", "city_id"))
    placed = placed.withColumn("_before", before)

    def first_in(columns: list[str]) -> Column:
        same = [F.col(f"_before.{c}").eqNullSafe(F.col(c)) for c in columns]
        return F.col("_before").isNull() | ~reduce(lambda a, b: a & b, same, F.lit(True))

    return placed.groupBy("day", "area", "city_id").agg(
        *[F.count_if(first_in(columns)).alias(f"{who}_{level}") for level, columns in TRAFFIC_LEVELS.items()])


def traffic_report(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Page views, sessions and visitors per city, area and day, and over everything.

    ``level`` tells which of the four a row stands for; the columns that a
    level sums over are null. Cities missing from the city table count under
    the null area. Visitors and sessions are distinct over the whole group.
    All levels are added up from one small row per day and city.
    """
    cities = cities.select("city_id", "area")
    visits = actions.select(strict_action_instant().cast("date").alias("day"), "city_id", "session_id", "user_id")
    views = join_dimension(visits.groupBy("day", "city_id").agg(F.count(F.lit(1)).alias("views")), cities, "city_id", "left")
    for who in ("session_id", "user_id"):
        views = views.unionByName(_distinct_per_level(visits, cities, who), allowMissingColumns=True)
    day, area, city = F.col("day"), F.col("area"), F.col("city_id")
    # The bits of the grouping id, from the left: day, area and city are summed over.
    summed = F.col("_summed")
    level = F.when(summed == 0, "city").when(summed == 1, "area").when(summed == 3, "day").otherwise("total")
    sums = [f"{who}_{name}" for who in ("session_id", "user_id") for name in TRAFFIC_LEVELS]
    levels = views.groupingSets([(day, area, city), (day, area), (day,), ()], day, area, city).agg(
        F.grouping_id().alias("_summed"), F.sum("views").alias("page_views"), *[F.sum(c).alias(c) for c in sums]).withColumn("level", level)

    def of_level(who: str) -> Column:
        return F.coalesce(*[F.when(F.col("level") == name, F.col(f"{who}_{name}")) for name in TRAFFIC_LEVELS], F.lit(0))

    return levels.select("level", "day", "area", "city_id", "page_views", of_level("session_id").cast("bigint").alias("sessions"),
                         of_level("user_id").cast("bigint").alias("visitors"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each day, how many are active on each later day.

    Only distinct (user, day) pairs are shuffled, so a user's window holds at
    most one row per day of the log.
    """
    active = actions.select("user_id", strict_action_instant().cast("date").alias("day")).where("day is not null").distinct()
    since = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = since.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active on their own first day, so that day's count is the cohort's size.
    cohort = F.max(F.when(F.col("day") == F.col("first_day"), F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).select(
        "first_day", "day", "cohort_users", "active_users", ratio("active_users", "cohort_users").alias("retention"))


# Reference SQL (DuckDB) for traffic_report.
TRAFFIC_REPORT_SQL = """
with v as (
  select cast(strptime(action_time, '%Y-%m-%d %H:%M:%S') as date) "day", c.area, a.city_id, session_id, user_id
  from user_visit_action a left join city_info c on c.city_id = a.city_id
)
select 'city' "level", "day", area, city_id, count(*) page_views, count(distinct session_id) sessions, count(distinct user_id) visitors
from v group by "day", area, city_id
union all
select 'area', "day", area, null, count(*), count(distinct session_id), count(distinct user_id) from v group by "day", area
union all
select 'day', "day", null, null, count(*), count(distinct session_id), count(distinct user_id) from v group by "day"
union all
select 'total', null, null, null, count(*), count(distinct session_id), count(distinct user_id) from v
"""

# Reference SQL (DuckDB) for user_retention.
USER_RETENTION_SQL = """
with d as (select distinct user_id, cast(strptime(action_time, '%Y-%m-%d %H:%M:%S') as date) "day" from user_visit_action),
f as (select user_id, min("day") first_day from d group by 1),
sizes as (select first_day, count(*) cohort_users from f group by 1)
select first_day, d."day", cohort_users, count(*) active_users, count(*) / cohort_users retention
from d join f using (user_id) join sizes using (first_day) group by 1, 2, 3
"""
