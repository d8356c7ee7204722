"""Ad clicks: parsing the click log, the click-fraud blacklist and click statistics.

These are the batch forms of the streaming jobs in ``shoplens.streaming``. A
micro-batch is identified by ``batch_id`` = the 2-second slot of the line's
arrival time, so a replay of the log computes exactly what the stream computes
batch by batch.

The blacklist feeds back into its own input, but the loop needs no recursion:
a user's clicks are never filtered before the user's first ban, so the batch
in which a user first reaches the threshold follows from running counts over
all of that user's clicks. Counts are pre-aggregated per (user, day, ad,
batch) before any window, so a hot user or ad costs at most one row per batch
in the window that finds the crossing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ceil_div, epoch_millis_day, floor_multiple, minute_label, minute_start, pairs_to_json
from shoplens.operators.joins import bounded_broadcast, semi_join_null_safe
from shoplens.operators.ranking import top_k_per_group
from shoplens.session import materialize

BATCH_MICROS = 2_000_000
BATCH_MILLIS = BATCH_MICROS // 1000
DEFAULT_THRESHOLD = 100_000
DEFAULT_WINDOW_MS = 2 * 60 * 1000
DEFAULT_SLIDE_MS = 4 * 1000
DEFAULT_LATENESS_MS = 60 * 60 * 1000

# The blacklist given before the stream starts is a small, fixed list.
MAX_LISTED_USERS = 1_000_000
# Users banned by the stream: broadcast when no more than this many.
MAX_BROADCAST_BANS = 1_000_000

CLICK_COLUMNS = ["log_offset", "arrival_time", "ts", "area", "city", "user_id", "ad_id", "day", "batch_id"]

# Largest epoch-milliseconds value a timestamp can hold (microseconds fit a bigint).
_MAX_MILLIS = 9_223_372_036_854_775


def _fields(value: Column) -> Column:
    """Comma fields of a line with trailing empty fields dropped (``1,a,b,c,`` has four)."""
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def batch_of(arrival_time: Column | str) -> Column:
    """The 2-second micro-batch of an arrival time: floor(epoch microseconds / 2,000,000)."""
    micros = F.unix_micros(F.col(arrival_time) if isinstance(arrival_time, str) else arrival_time)
    return (floor_multiple(micros, BATCH_MICROS) / BATCH_MICROS).cast("bigint")


def _checked_lines(ads_log: DataFrame) -> DataFrame:
    f = _fields(F.col("value"))
    ts_text = F.get(f, 0)
    ms = ts_text.try_cast("bigint")
    good_ts = ts_text.rlike(r"^-?[0-9]+\z") & ms.isNotNull()
    reason = F.when(F.size(f) < 5, F.lit("short")).when(~good_ts, F.lit("bad_ts"))
    return ads_log.select("log_offset", "arrival_time", "value", f.alias("_f"), ms.alias("_ms"), reason.alias("reason"))


def parse_ad_log(ads_log: DataFrame, keep_millis: bool = False) -> DataFrame:
    """Good lines as typed clicks: ts, area, city, user and ad text, event day and micro-batch.

    A good line has at least five comma fields (after trailing empty fields are
    dropped) and an epoch-milliseconds first field; later fields are ignored and
    quotes mean nothing. Redelivered lines stay separate rows. A first field
    beyond what a timestamp can hold gives a null ts and day; ``keep_millis``
    adds the number itself as column ``millis``.
    """
    ms = F.when(F.col("_ms").between(-_MAX_MILLIS, _MAX_MILLIS), F.col("_ms"))
    return _checked_lines(ads_log).where(F.col("reason").isNull()).select(
        "log_offset",
        "arrival_time",
        F.timestamp_millis(ms).alias("ts"),
        F.get("_f", 1).alias("area"),
        F.get("_f", 2).alias("city"),
        F.get("_f", 3).alias("user_id"),
        F.get("_f", 4).alias("ad_id"),
        epoch_millis_day(ms).alias("day"),
        batch_of("arrival_time").alias("batch_id"),
        *([F.col("_ms").alias("millis")] if keep_millis else []),
    )


def ad_log_rejects(ads_log: DataFrame) -> DataFrame:
    """Lines that do not parse, with reason ``short`` (under five fields) or ``bad_ts``."""
    return _checked_lines(ads_log).where(F.col("reason").isNotNull()).select(
        "log_offset", "arrival_time", "value", "reason"
    )


def ad_log_rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Quarantined lines per (arrival day, reason): the health of the click topic over time."""
    return rejects.groupBy(F.to_date("arrival_time").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def click_lines(clicks: DataFrame) -> DataFrame:
    """Clicks parsed with ``keep_millis`` rendered back as ``ts,area,city,user_id,ad_id`` lines."""
    value = F.concat_ws(",", F.col("millis").cast("string"), "area", "city", "user_id", "ad_id")
    return clicks.select("log_offset", value.alias("value"))


def listed_users(blacklist: DataFrame) -> DataFrame:
    """User ids banned before the stream starts, as exact text."""
    return blacklist.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def clicks_per_batch(clicks: DataFrame) -> DataFrame:
    """Clicks counted per (user, day, ad, batch): ``n``. Each task counts its own first, so a hot user stays spread out."""
    return clicks.groupBy("user_id", "day", "ad_id", "batch_id").agg(F.count(F.lit(1)).alias("n"))


def first_bans(per_batch: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """(user_id, ban_batch): users with ``threshold`` clicks on one ad in one event day, and the first batch they miss.

    The batch that reaches the threshold still passes whole, so the ban starts
    with the next. A missing day or ad counts as one of its own. Only groups
    whose total reaches the threshold are put in order.
    """
    keys = ["user_id", "day", "ad_id"]
    hot = per_batch.groupBy(*keys).agg(F.sum("n").alias("total")).where(F.col("total") >= threshold)
    running = F.sum("n").over(Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    crossings = semi_join_null_safe(per_batch, hot, keys).withColumn("running", running).where(F.col("running") >= threshold)
    return crossings.groupBy("user_id").agg((F.min("batch_id") + 1).alias("ban_batch"))


def ban_batches(clicks: DataFrame, listed: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users the stream bans, none of them listed beforehand, with the first batch whose clicks are dropped."""
    candidates = clicks.join(bounded_broadcast(listed, MAX_LISTED_USERS), "user_id", "left_anti")
    return first_bans(clicks_per_batch(candidates), threshold)


def click_blacklist(clicks: DataFrame, blacklist: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Every banned user: listed ones with a null ``ban_batch``, plus those the stream bans."""
    listed = listed_users(blacklist)
    banned = ban_batches(clicks, listed, threshold)
    return listed.select("user_id", F.lit(None).cast("bigint").alias("ban_batch")).unionByName(banned)


def _with_gate_status(clicks: DataFrame, blacklist: DataFrame, threshold: int) -> DataFrame:
    listed = listed_users(blacklist)
    # The bans are computed once and written to the shared checkpoint folder,
    # which cuts the lineage; being few, they are then broadcast to the clicks
    # instead of shuffling the clicks by user.
    bans = bounded_broadcast(materialize(ban_batches(clicks, listed, threshold), "ban_batches"), MAX_BROADCAST_BANS)
    flagged = clicks.join(
        bounded_broadcast(listed.withColumn("_listed", F.lit(True)), MAX_LISTED_USERS), "user_id", "left"
    ).join(bans, "user_id", "left")
    reason = F.when(F.col("_listed"), F.lit("listed")).when(F.col("batch_id") >= F.col("ban_batch"), F.lit("banned"))
    return flagged.withColumn("reason", reason)


def accepted_clicks(clicks: DataFrame, blacklist: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Clicks that pass the blacklist as it stood before their micro-batch."""
    return _with_gate_status(clicks, blacklist, threshold).where(F.col("reason").isNull()).select(*CLICK_COLUMNS)


def blocked_clicks(clicks: DataFrame, blacklist: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Clicks the blacklist drops, with reason ``listed`` (listed beforehand) or ``banned``."""
    return _with_gate_status(clicks, blacklist, threshold).where(F.col("reason").isNotNull()).select(
        *CLICK_COLUMNS, "reason"
    )


def user_ad_daily_clicks(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (event day, user, ad): the counter behind the blacklist."""
    return accepted.groupBy("day", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_ad_clicks(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (event day, area, city, ad); late lines count under their own day."""
    return accepted.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def area_ad_daily_clicks(daily: DataFrame) -> DataFrame:
    """Daily totals summed over cities per (event day, area, ad)."""
    return daily.groupBy("day", "area", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def area_top_ads(area_daily: DataFrame, n: int = 3) -> DataFrame:
    """Per (event day, area), the n ads with most clicks (ties by ad id text), ranked 1..n."""
    order = [F.col("click_count").desc(), F.col("ad_id").asc()]
    ranked = top_k_per_group(area_daily, ["day", "area"], order, n, rank_col="rank")
    return ranked.select("day", "area", "ad_id", "click_count", F.col("rank").cast("int"))


def area_top_ads_json(top_ads: DataFrame) -> DataFrame:
    """Per (event day, area), the top ads as ``[{"ad":count},...]`` in rank order."""
    pairs = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    return top_ads.groupBy("day", "area").agg(pairs_to_json(pairs, "ad_id", "click_count").alias("top_ads_json"))


def ad_minute_clicks(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (ad, UTC event minute) over the whole stream."""
    return accepted.groupBy("ad_id", minute_start("ts").alias("minute")).agg(F.count(F.lit(1)).alias("click_count"))


def trend_as_of_millis(clicks: DataFrame, slide_ms: int = DEFAULT_SLIDE_MS) -> Column:
    """End of the last micro-batch, rounded up to the slide, as epoch milliseconds (a scalar subquery)."""
    last_end = (F.max("batch_id") + 1) * F.lit(BATCH_MILLIS)
    return clicks.select(ceil_div(last_end, slide_ms) * F.lit(slide_ms)).scalar()


def ad_click_trend(accepted: DataFrame, as_of_ms: Column, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Accepted clicks per (ad, minute) whose event time lies in ``(as_of - window, as_of]``."""
    ms = F.unix_millis("ts")
    in_window = (ms > as_of_ms - F.lit(window_ms)) & (ms <= as_of_ms)
    return ad_minute_clicks(accepted.where(in_window))


def ad_click_trend_json(trend: DataFrame) -> DataFrame:
    """Per ad, the window's minutes as ``[{"HH:mm":count},...]`` ordered by the full minute."""
    pairs = F.array_sort(F.collect_list(F.struct("minute", minute_label("minute").alias("label"), "click_count")))
    return trend.groupBy("ad_id").agg(pairs_to_json(pairs, "label", "click_count").alias("trend_json"))


def ad_window_counts(accepted: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                     slide_ms: int = DEFAULT_SLIDE_MS) -> DataFrame:
    """Accepted clicks per ad in every sliding window ``(end - window, end]``, end a multiple of the slide.

    Clicks are first counted per (ad, pane), a pane being one slide
    ``(k*slide - slide, k*slide]``; each non-empty pane then feeds the
    ``window / slide`` windows that contain it. Only pane counts are copied,
    never raw clicks.
    """
    if window_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    panes = accepted.groupBy("ad_id", ceil_div(F.unix_millis("ts"), slide_ms).alias("pane")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return windows_from_panes(panes, window_ms, slide_ms)


def windows_from_panes(panes: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                       slide_ms: int = DEFAULT_SLIDE_MS) -> DataFrame:
    """Sliding-window counts from per-(ad, pane) counts ``n``; pane k covers ``(k*slide - slide, k*slide]``."""
    last = F.col("pane") + (window_ms // slide_ms - 1)
    spread = panes.select("ad_id", "n", F.explode(F.sequence("pane", last)).alias("w"))
    return _with_window_times(spread.groupBy("ad_id", "w").agg(F.sum("n").alias("click_count")), window_ms, slide_ms)


def windows_holding(changed: DataFrame, panes: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                    slide_ms: int = DEFAULT_SLIDE_MS) -> DataFrame:
    """Counts of the sliding windows that hold a ``changed`` pane (ad_id, pane), from the counts ``n`` of all panes in them.

    No pane is copied to its windows: with an ad's panes in order, a window's
    count is the difference of two running sums. An ad has at most one pane a
    slide, however many clicks.
    """
    per_window = window_ms // slide_ms
    # Each window is made by the last changed pane in it.
    before_next = F.lead("pane").over(Window.partitionBy("ad_id").orderBy("pane")) - 1
    touched = changed.where("pane is not null").select(
        "ad_id", "pane", F.least(F.col("pane") + (per_window - 1), before_next).alias("last")).where("last >= pane").select(
        "ad_id", F.explode(F.sequence("pane", "last")).alias("w"), F.lit(None).cast("bigint").alias("n"))

    def clicks_until(offset: int) -> Column:
        in_order = Window.partitionBy("ad_id").orderBy("w").rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("n").over(in_order), F.lit(0))

    counts = panes.select("ad_id", F.col("pane").alias("w"), "n").unionByName(touched).withColumn(
        "click_count", clicks_until(0) - clicks_until(-per_window)).where("n is null")
    return _with_window_times(counts, window_ms, slide_ms)


def _with_window_times(counts: DataFrame, window_ms: int, slide_ms: int) -> DataFrame:
    end = F.timestamp_millis(F.col("w") * F.lit(slide_ms))
    return counts.select(
        (end - F.expr(f"INTERVAL {window_ms} MILLISECONDS")).alias("window_start"),
        end.alias("window_end"),
        "ad_id",
        F.col("click_count").cast("bigint").alias("click_count"),
    )


def seen_time() -> Column:
    """A click's event time, or its arrival where the click claims a later one: how far it may move a watermark on.

    A click dated far ahead still counts, but closes no day for the others.
    """
    return F.least("ts", "arrival_time")


_PARSE_CTE = r"""
lines as (
  select log_offset, arrival_time, value,
    string_split(regexp_replace(value, ',+$', ''), ',') f
  from ads_log
),
good as (
  select log_offset, arrival_time, f, cast(f[1] as bigint) ms from lines
  where len(f) >= 5 and regexp_full_match(f[1], '-?[0-9]+') and try_cast(f[1] as bigint) is not null
),
clicks as (
  select log_offset, arrival_time, epoch_ms(ms) as ts, f[2] as area, f[3] as city, f[4] as user_id, f[5] as ad_id,
    cast(epoch_ms(ms) as date) as "day", epoch_us(arrival_time) // 2000000 as batch_id, ms
  from good
)
"""

# Reference SQL (DuckDB) for ad_log_parse.
AD_LOG_PARSE_SQL = "with " + _PARSE_CTE + """
select log_offset, arrival_time, ts, area, city, user_id, ad_id, day, batch_id from clicks
"""

# Reference SQL (DuckDB) for ad_log_rejects.
AD_LOG_REJECTS_SQL = "with " + _PARSE_CTE + """
select log_offset, arrival_time, value,
  case when len(f) < 5 then 'short' else 'bad_ts' end reason
from lines where log_offset not in (select log_offset from good)
"""

# Reference SQL (DuckDB) for ad_click_rejects_by_reason.
AD_CLICK_REJECTS_BY_REASON_SQL = f"""
select cast(arrival_time as date) "day", reason, count(*)::bigint line_count
from ({AD_LOG_REJECTS_SQL}) group by all
"""

# Reference SQL (DuckDB) for ad_click_lines.
AD_CLICK_LINES_SQL = "with " + _PARSE_CTE + """
select log_offset, concat_ws(',', cast(ms as varchar), area, city, user_id, ad_id) value from clicks
"""


def _gate_ctes(threshold: int) -> str:
    return "with " + _PARSE_CTE + f""",
listed as (select distinct user_id from ad_blacklist where user_id is not null),
cand as (select * from clicks where user_id not in (select user_id from listed)),
pb as (select user_id, day, ad_id, batch_id, count(*) n from cand group by all),
run as (
  select *, sum(n) over (partition by user_id, day, ad_id order by batch_id
                         rows between unbounded preceding and current row) running
  from pb
),
bans as (select user_id, min(batch_id) + 1 ban_batch from run where running >= {threshold} group by user_id),
accepted as (
  select c.* from cand c left join bans b on b.user_id = c.user_id
  where b.ban_batch is null or c.batch_id < b.ban_batch
)
"""


def click_blacklist_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for the blacklist at a given threshold."""
    return _gate_ctes(threshold) + """
select user_id, cast(null as bigint) ban_batch from listed
union all
select user_id, ban_batch::bigint from bans
"""


def accepted_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for the accepted clicks at a given threshold."""
    return _gate_ctes(threshold) + """
select log_offset, arrival_time, ts, area, city, user_id, ad_id, day, batch_id from accepted
"""


def blocked_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for the blocked clicks at a given threshold."""
    return _gate_ctes(threshold) + """
select log_offset, arrival_time, ts, area, city, user_id, ad_id, day, batch_id,
  case when user_id in (select user_id from listed) then 'listed' else 'banned' end reason
from clicks where log_offset not in (select log_offset from accepted)
"""


def user_ad_daily_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for accepted clicks per day, user and ad."""
    return _gate_ctes(threshold) + "select day, user_id, ad_id, count(*)::bigint click_count from accepted group by all"


def daily_ad_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for accepted clicks per day, area, city and ad."""
    return _gate_ctes(threshold) + "select day, area, city, ad_id, count(*)::bigint click_count from accepted group by all"


def area_ad_daily_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for accepted clicks per day, area and ad."""
    return _gate_ctes(threshold) + "select day, area, ad_id, count(*)::bigint click_count from accepted group by all"


def area_top_ads_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for the top three ads per day and area."""
    return _gate_ctes(threshold) + """,
a as (select day, area, ad_id, count(*)::bigint click_count from accepted group by all)
select day, area, ad_id, click_count, rn::int rank from (
  select *, row_number() over (partition by day, area order by click_count desc, ad_id asc) rn from a
) where rn <= 3
"""


def area_top_ads_json_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for the per-day, per-area top ads JSON."""
    return f"""
select day, area, '[' || string_agg('{{' || to_json(ad_id) || ':' || click_count || '}}', ',' order by rank) || ']' top_ads_json
from ({area_top_ads_sql(threshold)}) group by day, area
"""


def ad_minute_clicks_sql(threshold: int = DEFAULT_THRESHOLD) -> str:
    """Reference SQL (DuckDB) for accepted clicks per ad and minute."""
    return _gate_ctes(threshold) + """
select ad_id, date_trunc('minute', ts) as "minute", count(*)::bigint click_count from accepted group by all
"""


def ad_click_trend_sql(threshold: int = DEFAULT_THRESHOLD, window_ms: int = DEFAULT_WINDOW_MS,
                       slide_ms: int = DEFAULT_SLIDE_MS) -> str:
    """Reference SQL (DuckDB) for the trailing-window trend."""
    return _gate_ctes(threshold) + f""",
as_of as (select cast(ceil(((max(batch_id) + 1) * 2000) / {slide_ms}) as bigint) * {slide_ms} t from clicks)
select ad_id, date_trunc('minute', ts) as "minute", count(*)::bigint click_count
from accepted, as_of where ms > as_of.t - {window_ms} and ms <= as_of.t
group by all
"""


def ad_click_trend_json_sql(threshold: int = DEFAULT_THRESHOLD, window_ms: int = DEFAULT_WINDOW_MS,
                            slide_ms: int = DEFAULT_SLIDE_MS) -> str:
    """Reference SQL (DuckDB) for the trend JSON per ad."""
    return f"""
select ad_id, '[' || string_agg('{{"' || strftime(minute, '%H:%M') || '":' || click_count || '}}', ',' order by minute) || ']' trend_json
from ({ad_click_trend_sql(threshold, window_ms, slide_ms)}) group by ad_id
"""


def ad_window_counts_sql(threshold: int = DEFAULT_THRESHOLD, window_ms: int = DEFAULT_WINDOW_MS,
                         slide_ms: int = DEFAULT_SLIDE_MS) -> str:
    """Reference SQL (DuckDB) for the sliding window counts, enumerating every window of each click."""
    n = window_ms // slide_ms
    return _gate_ctes(threshold) + f""",
w as (
  select ad_id, cast(ceil(ms / {slide_ms}) as bigint) + k w
  from accepted, range(0, {n}) r(k)
)
select epoch_ms(w * {slide_ms} - {window_ms}) window_start, epoch_ms(w * {slide_ms}) window_end, ad_id,
  count(*)::bigint click_count
from w group by all
"""
