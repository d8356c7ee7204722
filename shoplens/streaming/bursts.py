"""Bursts of clicks by one user on one ad, kept up to date in a stream.

A burst is a run of clicks without a pause longer than the limit. It grows
with later clicks, and a late one can join two bursts. After each micro-batch
the stored bursts of the users and ads it touched are joined with its clicks;
a burst that was swallowed by an earlier one stays in the store with no
clicks. Redelivered lines count once, so the clicks counted so far are kept
too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.joins import semi_join_null_safe
from shoplens.plans import ads
from shoplens.sources.sinks import KeyedStore

DEFAULT_PAUSE_SECONDS = 300
DEFAULT_MIN_CLICKS = 10
CLICK = ["user_id", "ad_id", "ts", "area", "city"]
PAIR = ["user_id", "ad_id"]


def joined_bursts(parts: DataFrame, pause_seconds: int = DEFAULT_PAUSE_SECONDS) -> DataFrame:
    """Bursts from parts of them: (user_id, ad_id, burst_start, burst_end, click_count) rows no further apart than the pause."""
    order = Window.partitionBy(*PAIR).orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("burst_start") - F.unix_micros(reached) > pause_seconds * 1_000_000
    numbered = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_burst", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*PAIR, "_burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
        F.sum("click_count").cast("bigint").alias("click_count")).drop("_burst")


class ClickBursts:
    """The table of bursts of one click stream, under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, pause_seconds: int = DEFAULT_PAUSE_SECONDS):
        self.spark = spark
        self.folder = folder
        self.pause_seconds = pause_seconds
        self.seen = KeyedStore(spark, f"{folder}/clicks", CLICK, ["day"])
        self.bursts = KeyedStore(spark, f"{folder}/bursts", [*PAIR, "burst_start"])

    def add(self, clicks: DataFrame, version: int) -> None:
        """Take in the clicks of micro-batch ``version``; doing so again changes nothing."""
        new = clicks.where("ts is not null").select(*CLICK, "day").distinct()
        known = self.seen.raw()
        if known is not None:
            known = semi_join_null_safe(known, F.broadcast(new.select("day").distinct()), ["day"])
            known = known.where(F.col(KeyedStore.VERSION) < version).select(*[F.col(c).alias(f"_{c}") for c in CLICK])
            new = new.join(known, [new[c].eqNullSafe(known[f"_{c}"]) for c in CLICK], "left_anti")
        new = new.persist()
        # Clicks within one slot as long as the pause are in one burst, so each task adds them up before they meet.
        slot = F.floor(F.unix_micros("ts") / (self.pause_seconds * 1_000_000))
        parts = new.groupBy(*PAIR, slot.alias("_slot")).agg(
            F.min("ts").alias("burst_start"), F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("click_count")).drop("_slot")
        stored = self.bursts.latest(before=version)
        if stored is None:
            changed = joined_bursts(parts, self.pause_seconds)
        else:
            stored = semi_join_null_safe(stored.where("click_count > 0"), new.select(*PAIR).distinct(), PAIR).persist()
            bursts = joined_bursts(parts.unionByName(stored), self.pause_seconds)
            # Every earlier start is written again: with its burst's new size, or with none if an earlier burst took it in.
            gone = stored.select(*PAIR, "burst_start", F.col("burst_start").alias("burst_end"), F.lit(0).cast("bigint").alias("click_count"))
            changed = bursts.unionByName(gone).groupBy(*PAIR, "burst_start").agg(
                F.max("burst_end").alias("burst_end"), F.max("click_count").alias("click_count"))
        self.bursts.upsert(changed, version)
        self.seen.upsert(new, version)
        new.unpersist()
        if stored is not None:
            stored.unpersist()

    def start(self, log: DataFrame, trigger: dict) -> StreamingQuery:
        """Keep the table up to date with a stream of (log_offset, arrival_time, value)."""
        return (ads.parse_ad_log(log).writeStream.foreachBatch(self.add)
                .option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**trigger).start())

    def found(self, min_clicks: int = DEFAULT_MIN_CLICKS) -> DataFrame:
        """The bursts of at least ``min_clicks`` clicks."""
        rows = self.bursts.latest()
        return rows.where(F.col("click_count") >= min_clicks).select(*PAIR, "burst_start", "burst_end", "click_count")


# Reference SQL (DuckDB) for ad_click_bursts.
AD_CLICK_BURSTS_SQL = f"""
with parsed as ({ads.AD_LOG_PARSE_SQL}),
clicks as (select distinct user_id, ad_id, ts, area, city from parsed where ts is not null),
marked as (select *, coalesce(ts > lag(ts) over w + interval 5 minute, true)::int starts from clicks window w as (partition by user_id, ad_id order by ts)),
numbered as (select *, sum(starts) over (partition by user_id, ad_id order by ts range unbounded preceding) burst from marked)
select user_id, ad_id, min(ts) burst_start, max(ts) burst_end, count(*) click_count
from numbered group by user_id, ad_id, burst having count(*) >= 10
"""
