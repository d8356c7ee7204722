"""The action log: typing and loading it, tagging kinds, id lists and dimension lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import action_kind, id_tokens
from shoplens.operators.joins import join_dimension
from shoplens.sources.sinks import replace_table
from shoplens.sources.tables import ACTION_COLUMNS, ID_LIST_COLUMNS

TYPED_ACTION_SCHEMA = (
    "date date, user_id bigint, session_id string, page_id bigint, action_time timestamp, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids array<string>, order_product_ids array<string>, "
    "pay_category_ids array<string>, pay_product_ids array<string>, city_id bigint"
)

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _utc_wall_time(text: Column, session_time_zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC wall time; null when not a valid time."""
    wall = F.when(text.rlike(_TIME), text.try_cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(session_time_zone), wall).cast("timestamp")


def _valid_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def _null_if_missing(c: str) -> Column:
    return F.when(F.col(c) != -1, F.col(c)).alias(c)


def typed_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bind the raw log to the typed schema; returns (typed rows, quarantined raw rows).

    ``date`` becomes a date and ``action_time`` a timestamp (UTC wall time);
    click ids of -1 become null; id lists become arrays of their exact,
    non-empty tokens. Rows with an invalid date or time are quarantined.
    """
    zone = actions.sparkSession.conf.get("spark.sql.session.timeZone")
    checked = actions.select(*ACTION_COLUMNS, _valid_date(F.col("date")).alias("_date"),
                             _utc_wall_time(F.col("action_time"), zone).alias("_time"))
    good = checked.where(F.col("_date").isNotNull() & F.col("_time").isNotNull())
    typed = good.select(
        F.col("_date").alias("date"),
        "user_id",
        "session_id",
        "page_id",
        F.col("_time").alias("action_time"),
        "search_keyword",
        _null_if_missing("click_category_id"),
        _null_if_missing("click_product_id"),
        *[id_tokens(c).alias(c) for c in ID_LIST_COLUMNS],
        "city_id",
    )
    rejects = checked.where(F.col("_date").isNull() | F.col("_time").isNull()).select(
        *ACTION_COLUMNS, F.when(F.col("_date").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_time")).alias("reason")
    )
    return typed, rejects


def load_visit_actions(spark: SparkSession, actions: DataFrame, table: str, location_root: str) -> DataFrame:
    """Load the raw log into the typed table ``table``, partitioned by load day, and read it back.

    The table is dropped and recreated over a fresh folder under
    ``location_root``; invalid rows go to the ``<table>_rejects`` table.
    Each day's folder holds files of about the adaptive advisory partition
    size, however many scan tasks read the raw log.
    """
    typed, rejects = typed_actions(actions)
    replace_table(spark, rejects, f"{table}_rejects", location_root)
    # Rebalancing by day gathers each day's rows into few, evenly sized files
    # instead of one small file per scan task and day; adaptive execution
    # splits a day that holds a large share of the log over several tasks.
    replace_table(spark, typed.hint("rebalance", "date"), table, location_root, partition_by=["date"])
    cols = [f.strip().split(" ", 1) for f in TYPED_ACTION_SCHEMA.split(", ")]
    return spark.table(table).select(*[F.col(n).cast(t) for n, t in cols])


def action_kinds(actions: DataFrame) -> DataFrame:
    """Each action with its single kind: click, order, pay or none."""
    return actions.select("date", "user_id", "session_id", "page_id", "action_time", action_kind().alias("kind"))


def action_id_lists(actions: DataFrame) -> DataFrame:
    """One row per token of the four id lists, with its list name and 1-based position."""
    lists = F.array(*[F.struct(F.lit(c).alias("list_name"), id_tokens(c).alias("tokens")) for c in ID_LIST_COLUMNS])
    per_list = actions.select("session_id", "action_time", F.inline(lists)).where(F.col("tokens").isNotNull())
    return per_list.select(
        "session_id", "action_time", "list_name", F.posexplode("tokens").alias("pos", "token")
    ).select("session_id", "action_time", "list_name", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def actions_with_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of actions and users: every action column plus age, profession and gender."""
    u = users.select("user_id", "age", "professional", "gender")
    return actions.join(u, "user_id").select(*ACTION_COLUMNS, "age", "professional", "gender")


def actions_with_cities(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Actions of known cities with the city name and area."""
    return join_dimension(actions, cities.select("city_id", "city_name", "area"), "city_id").select(
        *ACTION_COLUMNS, "city_name", "area"
    )


# Reference SQL (DuckDB) for action_kinds.
ACTION_KINDS_SQL = """
select date, user_id, session_id, page_id, action_time,
  case when click_category_id is not null and click_category_id <> -1 then 'click'
       when order_category_ids is not null then 'order'
       when pay_category_ids is not null then 'pay' else 'none' end kind
from user_visit_action
"""

# Reference SQL (DuckDB) for action_id_lists.
ACTION_ID_LISTS_SQL = """
with l as (
  select session_id, action_time, 'order_category_ids' list_name, list_filter(string_split(order_category_ids, ','), lambda x: x <> '') toks from user_visit_action where order_category_ids is not null
  union all
  select session_id, action_time, 'order_product_ids', list_filter(string_split(order_product_ids, ','), lambda x: x <> '') from user_visit_action where order_product_ids is not null
  union all
  select session_id, action_time, 'pay_category_ids', list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') from user_visit_action where pay_category_ids is not null
  union all
  select session_id, action_time, 'pay_product_ids', list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') from user_visit_action where pay_product_ids is not null
)
select session_id, action_time, list_name, cast(generate_subscripts(toks, 1) as int) pos, unnest(toks) token from l
"""

# Reference SQL (DuckDB) for actions_with_users.
ACTIONS_WITH_USERS_SQL = f"""
select {", ".join("v." + c for c in ACTION_COLUMNS)}, u.age, u.professional, u.gender
from user_visit_action v join user_info u on u.user_id = v.user_id
"""

# Reference SQL (DuckDB) for actions_with_cities.
ACTIONS_WITH_CITIES_SQL = f"""
select {", ".join("v." + c for c in ACTION_COLUMNS)}, c.city_name, c.area
from user_visit_action v join city_info c on c.city_id = v.city_id
"""

# Reference SQL (DuckDB) for visit_action_load.
VISIT_ACTION_LOAD_SQL = """
select cast(date as date) date, user_id, session_id, page_id,
  cast(strptime(action_time, '%Y-%m-%d %H:%M:%S') as timestamp) action_time, search_keyword,
  case when click_category_id <> -1 then click_category_id end click_category_id,
  case when click_product_id <> -1 then click_product_id end click_product_id,
  list_filter(string_split(order_category_ids, ','), lambda x: x <> '') order_category_ids,
  list_filter(string_split(order_product_ids, ','), lambda x: x <> '') order_product_ids,
  list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') pay_category_ids,
  list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') pay_product_ids,
  city_id
from user_visit_action
where try_strptime(date, '%Y-%m-%d') is not null and regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  and try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null
  and regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
"""

# Reference SQL (DuckDB) for the quarantined action rows.
VISIT_ACTION_REJECTS_SQL = """
select *, case when not regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') or try_strptime(date, '%Y-%m-%d') is null
               then 'bad_date' else 'bad_time' end reason
from user_visit_action
where not (regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') and try_strptime(date, '%Y-%m-%d') is not null
           and regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
           and try_strptime(action_time, '%Y-%m-%d %H:%M:%S') is not null)
"""
