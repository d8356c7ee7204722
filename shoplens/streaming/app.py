"""The real-time ad-click application on Structured Streaming.

Two stages, each a set of checkpointed streaming queries that resume after a
stop from their offsets and state, losing and repeating nothing:

1. **Gate** (``start_gate``): parse the click log in arrival order, route bad
   lines to a quarantine table, and judge good clicks by the shared blacklist
   as it stands before each micro-batch. Users who reach the threshold are
   added to that list, which every other stream and job reads too. Judged
   clicks (accepted, or blocked with a reason) go to a table, each once.
2. **Statistics** (``start_statistics``): read the accepted clicks as a stream
   and count each micro-batch. Its counts are added to the stored totals of the
   same keys and upserted into keyed stores (absolute values, newest version
   wins), the (day, area) groups whose totals changed are re-ranked from the
   stored totals, and the trailing-window trend snapshot is recomputed from
   per-pane counts and replaced. Only the totals of closed days are kept in the
   streaming state store, which their watermark keeps small.

In production both stages run continuously (``trigger(processingTime=...)``);
for a replay they run with ``availableNow`` one after the other, over a log
that ``cut_by_arrival`` has cut into files by arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import ceil_div, minute_start
from shoplens.plans import ads
from shoplens.operators.joins import semi_join_null_safe
from shoplens.sources.sinks import KeyedStore, SharedBlacklist, write_in_order
from shoplens.sources.tables import ADS_LOG_SCHEMA
from shoplens.streaming.gate import ClickGate

# Most click lines one micro-batch takes. A backlog is worked off in several
# capped micro-batches, which the gate's results do not depend on.
DEFAULT_MAX_LINES_PER_TRIGGER = 2_000_000
DEFAULT_MAX_HOURS_PER_TRIGGER = 24
# Micro-batches that a replay of a finished log has at most. Each of them looks
# up what earlier ones have stored, so their number must not grow with the log.
REPLAY_TRIGGERS = 8
# State stores of the totals of open days: a row per day, area, city and ad, however many clicks.
MAX_CLOSED_DAYS_PARTITIONS = 12


def arrival_cuts(log: DataFrame, max_lines: int = DEFAULT_MAX_LINES_PER_TRIGGER,
                 max_hours: int = DEFAULT_MAX_HOURS_PER_TRIGGER) -> list[tuple[int, int]]:
    """Spans of minutes (first, one past the last) that cut a log by arrival time, each to be one micro-batch.

    A span ends before it would hold more than ``max_lines`` lines or last
    longer than ``max_hours``; a single minute is never cut. What comes to the
    driver is one count a minute, however many lines there are.
    """
    minute = F.floor(F.unix_seconds("arrival_time") / 60)
    spans, lines = [], 0
    for m, n in log.groupBy(minute.alias("minute")).count().where("minute is not null").orderBy("minute").collect():
        if not spans or lines + n > max_lines or m - spans[-1][0] >= max_hours * 60:
            spans.append([m, m + 1])
            lines = 0
        spans[-1][1] = m + 1
        lines += n
    return [tuple(s) for s in spans]


def cut_by_arrival(log: DataFrame, folder: str, max_lines: int = DEFAULT_MAX_LINES_PER_TRIGGER,
                   max_hours: int = DEFAULT_MAX_HOURS_PER_TRIGGER) -> int:
    """Write a finished log into a new folder as a stream would have brought it: one file for each span of arrivals.

    The log is read once for all spans. The files' ages give their order, so a
    replay that takes any number of files at a time sees the log in arrival
    order. Returns the number of files.
    """
    cuts = arrival_cuts(log, max_lines, max_hours)
    if cuts:
        minute = F.floor(F.unix_seconds("arrival_time") / 60)
        begun = F.filter(F.lit([first for first, _ in cuts]), lambda first: first <= minute)
        write_in_order(log.where("arrival_time is not null"), F.size(begun) - 1, len(cuts), folder, "arrival_time", "log_offset")
    return len(cuts)


def files_per_trigger(files: int, least: int = 1) -> int:
    """How many files a micro-batch of a replay takes, so that a longer log has larger micro-batches and not more of them."""
    return max(least, -(-files // REPLAY_TRIGGERS))


def ads_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Replay click-log Parquet files of a folder as a stream, oldest files first.

    ``max_files_per_trigger`` and ``max_bytes_per_trigger`` cap one
    micro-batch (whole files at a time) when replaying a backlog of many files.
    """
    reader = spark.readStream.schema(ADS_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def kafka_ads_log_stream(spark: SparkSession, servers: str, topic: str,
                         max_lines_per_trigger: int = DEFAULT_MAX_LINES_PER_TRIGGER) -> DataFrame:
    """The click topic as a stream of (log_offset, arrival_time, value); needs the Kafka connector.

    Starts at the latest offset when no checkpoint exists yet, and takes at
    most ``max_lines_per_trigger`` lines per micro-batch.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "latest")
           .option("maxOffsetsPerTrigger", max_lines_per_trigger).load())
    return raw.select(F.col("offset").alias("log_offset"), F.col("timestamp").alias("arrival_time"),
                      F.col("value").cast("string").alias("value"))


EVERY_BATCH = {"processingTime": "2 seconds"}


@dataclass
class AdStreamFolders:
    """Where the application keeps its tables and checkpoints (a shared folder)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


class AdStreamApp:
    """The click-fraud gate and the dashboards' statistics over one click stream."""

    def __init__(self, spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                 window_ms: int = ads.DEFAULT_WINDOW_MS, slide_ms: int = ads.DEFAULT_SLIDE_MS,
                 lateness_ms: int = ads.DEFAULT_LATENESS_MS, blacklist: SharedBlacklist | None = None):
        """``blacklist`` is the list shared with other streams; without it the application keeps one of its own."""
        if window_ms % slide_ms:
            raise ValueError("the window length must be a multiple of the slide")
        self.spark = spark
        self.folders = AdStreamFolders(root)
        self.threshold = threshold
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.lateness_ms = lateness_ms
        f = self.folders
        self.blacklist = blacklist or SharedBlacklist(spark, f.table("blacklist"))
        self.gate = ClickGate(spark, f.table("gate"), self.blacklist, threshold)
        self.daily_store = KeyedStore(spark, f.table("daily_ad_clicks"), ["day", "area", "city", "ad_id"], ["day"])
        self.user_daily_store = KeyedStore(spark, f.table("user_ad_daily_clicks"), ["day", "user_id", "ad_id"],
                                           ["day"])
        self.top_ads_store = KeyedStore(spark, f.table("area_top_ads"), ["day", "area", "rank"], ["day"])
        self.pane_store = KeyedStore(spark, f.table("ad_panes"), ["ad_id", "minute", "pane"], ["day"])
        self.trend_store = KeyedStore(spark, f.table("ad_click_trend"), ["snapshot", "ad_id", "minute"])
        self.window_store = KeyedStore(spark, f.table("ad_window_counts"), ["ad_id", "window_end"], ["day"])

    # ---- stage 1 ------------------------------------------------------------

    def start_parser(self, log: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the parser alone: good lines to the table of typed clicks, bad lines to the quarantine table."""
        clicks = self._append(ads.parse_ad_log(log), "ad_clicks", trigger)
        return [clicks, self._append(ads.ad_log_rejects(log), "ad_log_rejects", trigger)]

    def start_gate(self, log: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the gate over a stream of (log_offset, arrival_time, value)."""
        return [(
            ads.parse_ad_log(log).writeStream.foreachBatch(self.gate.judge)
            .option("checkpointLocation", self.folders.checkpoint("gate"))
            .trigger(**trigger or EVERY_BATCH).start()
        )]

    def _append(self, rows: DataFrame, name: str, trigger: dict | None) -> StreamingQuery:
        """Write a stream's rows to a table through Spark's exactly-once file sink."""
        return (rows.writeStream.format("parquet").option("path", self.folders.table(name))
                .option("checkpointLocation", self.folders.checkpoint(name)).trigger(**trigger or EVERY_BATCH).start())

    def clicks(self) -> DataFrame:
        """The typed clicks of all good lines."""
        return self.spark.read.parquet(self.folders.table("ad_clicks"))

    def rejects(self) -> DataFrame:
        """The quarantined lines."""
        return self.spark.read.parquet(self.folders.table("ad_log_rejects"))

    def accepted_clicks(self) -> DataFrame:
        return self.gate.output().where(F.col("kind") == "accepted").select(*ads.CLICK_COLUMNS)

    def blocked_clicks(self) -> DataFrame:
        return self.gate.output().where(F.col("kind") == "blocked").select(*ads.CLICK_COLUMNS, "reason")

    def stream_bans(self) -> DataFrame:
        """Users on the shared list whom a stream has banned."""
        return self.blacklist.users().where("ban_batch is not null")

    # ---- stage 2 ------------------------------------------------------------

    def start_statistics(self, trigger: dict | None = None, only: list[str] | None = None,
                         max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
        """Start the running totals, the top ads per area, the trend and its windows, and the totals of closed days.

        ``only`` names the queries to start; ``max_files_per_trigger`` caps
        how much of the judged clicks one micro-batch takes.
        """
        f = self.folders
        judged = self.gate.output_stream(max_files_per_trigger)
        accepted = judged.where(F.col("kind") == "accepted").select(*ads.CLICK_COLUMNS)

        def start(clicks: DataFrame, name: str, count: Callable[[DataFrame], DataFrame], store: KeyedStore,
                  publish: Callable[[DataFrame, int], None]) -> StreamingQuery:
            """Count the clicks of each micro-batch, add what the store has of the same keys, and publish the totals."""
            return (clicks.writeStream.foreachBatch(lambda batch, version: publish(store.with_stored(count(batch), version), version))
                    .option("checkpointLocation", f.checkpoint(name)).trigger(**trigger or EVERY_BATCH).start())

        def daily() -> StreamingQuery:
            return start(accepted, "daily_ad_clicks", ads.daily_ad_clicks, self.daily_store, self._publish_daily)

        def user_daily() -> StreamingQuery:
            store = self.user_daily_store
            return start(accepted, "user_ad_daily_clicks", ads.user_ad_daily_clicks, store, store.upsert)

        def count_panes(clicks: DataFrame) -> DataFrame:
            # The pane's UTC day only partitions the stored panes, so a trend reads just the days of its window.
            # Blocked clicks count for nothing but move the trend's window on.
            return clicks.groupBy(
                "ad_id", minute_start("ts").alias("minute"), ceil_div(F.unix_millis("ts"), self.slide_ms).alias("pane"),
                F.to_date(minute_start("ts")).alias("day"),
            ).agg(F.count_if(F.col("kind") == "accepted").alias("click_count"), F.max("batch_id").alias("last_batch"))

        def panes() -> StreamingQuery:
            return start(judged, "ad_panes", count_panes, self.pane_store, self._publish_trend)

        def closed_days() -> StreamingQuery:
            totals = (
                accepted.withColumn("seen", ads.seen_time()).withWatermark("seen", f"{self.lateness_ms} milliseconds")
                .groupBy(F.window("seen", "1 day"), "day", "area", "city", "ad_id")
                .agg(F.count(F.lit(1)).alias("click_count"))
                .select("day", "area", "city", "ad_id", "click_count")
            )
            # A stream keeps the number of partitions it starts with, each a state store written anew by every micro-batch.
            conf, name = self.spark.conf, "spark.sql.shuffle.partitions"
            partitions = conf.get(name)
            conf.set(name, str(min(int(partitions), MAX_CLOSED_DAYS_PARTITIONS)))
            try:
                return self._append(totals, "daily_ad_clicks_watermarked", trigger)
            finally:
                conf.set(name, partitions)

        starters = {"daily_ad_clicks": daily, "user_ad_daily_clicks": user_daily, "ad_panes": panes,
                    "daily_ad_clicks_watermarked": closed_days}
        return [starters[name]() for name in only or starters]

    def _publish_daily(self, changed: DataFrame, version: int) -> None:
        """Upsert changed daily totals, then re-rank every (day, area) whose totals changed."""
        self.daily_store.upsert(changed, version)
        changed = self.daily_store.changes(version)
        if changed is None:
            return
        # Matching the stored rows to the touched groups before taking the newest
        # version reads only the touched days' folders (the store is partitioned by day).
        touched = F.broadcast(changed.select("day", "area").distinct())
        stored = semi_join_null_safe(self.daily_store.raw(), touched, ["day", "area"])
        totals = self.daily_store.latest(stored)
        self.top_ads_store.upsert(ads.area_top_ads(ads.area_ad_daily_clicks(totals)), version)

    def _publish_trend(self, changed: DataFrame, version: int) -> None:
        """Upsert changed pane counts and the windows holding them, then replace the trend snapshot.

        The snapshot's window ends with the last micro-batch that any click came in, accepted or blocked.
        """
        last = changed.agg(F.max("last_batch")).first()[0]
        self.pane_store.upsert(changed.where(F.col("click_count") > 0).drop("last_batch"), version)
        clicked = self.pane_store.changes(version)
        if clicked is not None:
            self._publish_windows(clicked, version)
        if last is None:
            return
        as_of = -(-((last + 1) * ads.BATCH_MILLIS) // self.slide_ms) * self.slide_ms
        # One row per (snapshot, ad, minute), and a marker row that stands for the snapshot even when it is empty.
        rows = self.spark.createDataFrame(
            [(version, as_of, None, None, None)],
            "snapshot long, as_of_ms long, ad_id string, minute timestamp, click_count long",
        )
        panes = self.pane_store.raw()
        if panes is not None:  # there is an accepted click
            rows = rows.unionByName(self._clicks_in_window(panes, as_of).select(
                F.lit(version).alias("snapshot"), F.lit(as_of).alias("as_of_ms"), "ad_id", "minute", "click_count"))
        self.trend_store.upsert(rows, version)

    def _clicks_in_window(self, panes: DataFrame, as_of: int) -> DataFrame:
        """Clicks per (ad, minute) in the window that ends at ``as_of``, from the newest version of its panes."""
        first_pane, last_pane = (as_of - self.window_ms) // self.slide_ms + 1, as_of // self.slide_ms
        first_day = F.to_date(F.timestamp_millis(F.lit((first_pane - 1) * self.slide_ms)))
        last_day = F.to_date(F.timestamp_millis(F.lit(last_pane * self.slide_ms)))
        inside = panes.where(F.col("day").between(first_day, last_day) & F.col("pane").between(first_pane, last_pane))
        return self.pane_store.latest(inside).groupBy("ad_id", "minute").agg(
            F.sum("click_count").cast("bigint").alias("click_count"))

    def _publish_windows(self, changed: DataFrame, version: int) -> None:
        """Recount every sliding window that holds a changed pane, from the stored panes, and upsert its count.

        Counts only grow, so each stored value is the window's absolute count as
        of this micro-batch. Panes are grouped in blocks of one window's length:
        every pane a touched window holds lies in the changed pane's block or a
        neighbouring one, so the stored panes are matched to the changed ones by
        an equi-join on (ad, block), and only those blocks' days are read.
        """
        per_window = self.window_ms // self.slide_ms
        block = F.floor(F.col("pane") / F.lit(per_window))
        blocks = changed.select("ad_id", F.explode(F.array(block - 1, block, block + 1)).alias("block")).distinct()
        block_ms = per_window * self.slide_ms
        # A block holds panes ((block * n - 1) * slide, (block * n + n - 1) * slide]; read every day it spans.
        first_day = F.to_date(F.timestamp_millis(F.col("block") * F.lit(block_ms) - F.lit(self.slide_ms)))
        last_day = F.to_date(F.timestamp_millis(F.col("block") * F.lit(block_ms) + F.lit(block_ms - self.slide_ms)))
        days = [r[0] for r in blocks.select(F.explode(F.sequence(first_day, last_day))).distinct().collect()]
        if not days:
            return
        stored = self.pane_store.raw().where(F.col("day").isin(days)).withColumn("block", block).join(
            blocks, ["ad_id", "block"], "left_semi")
        panes = self.pane_store.latest(stored).groupBy("ad_id", "pane").agg(F.sum("click_count").alias("n"))
        counts = ads.windows_holding(changed, panes, self.window_ms, self.slide_ms)
        self.window_store.upsert(counts.withColumn("day", F.to_date("window_end")), version)

    def trend(self) -> DataFrame:
        """The latest trend snapshot: clicks per (ad, minute) in the trailing window."""
        raw = self.trend_store.raw()
        newest = raw.join(raw.agg(F.max("snapshot").alias("snapshot")), "snapshot")
        # A retried micro-batch stores its snapshot again; the store's keys make one of the two.
        return self.trend_store.latest(newest).where(F.col("minute").isNotNull()).select("ad_id", "minute", "click_count")

    def window_counts(self) -> DataFrame:
        """Accepted clicks per ad in every sliding window, as emitted to the window store."""
        return self.window_store.latest().select("window_start", "window_end", "ad_id", "click_count")

    def daily_totals(self) -> DataFrame:
        return self.daily_store.latest().select("day", "area", "city", "ad_id", "click_count")

    def user_daily_totals(self) -> DataFrame:
        return self.user_daily_store.latest().select("day", "user_id", "ad_id", "click_count")

    def top_ads(self) -> DataFrame:
        """The ranked ads of every (day, area); a group only ever gains ads, so each rank has a newest row."""
        return self.top_ads_store.latest().select("day", "area", "ad_id", "click_count", "rank")

    def watermarked_daily(self) -> DataFrame:
        """Totals of the closed days; clicks dated after their arrival are stored apart and added here."""
        stored = self.spark.read.parquet(self.folders.table("daily_ad_clicks_watermarked"))
        return stored.groupBy("day", "area", "city", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))


def replay(app: AdStreamApp, log: DataFrame, statistics: list[str] | None = None, max_files_per_trigger: int | None = 8) -> None:
    """Run both stages over everything the log stream has now, one stage after the other.

    ``statistics`` names the queries of the second stage to run, all by default.
    """
    now = {"availableNow": True}
    for q in app.start_gate(log, trigger=now):
        q.awaitTermination()
    for q in app.start_statistics(now, statistics, max_files_per_trigger) if statistics != [] else []:
        q.awaitTermination()
