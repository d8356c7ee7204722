"""Reports that follow the action log one load day at a time, without reading earlier days again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import number_tokens
from shoplens.plans.sessions import strict_action_instant
from shoplens.sources.sinks import KeyedStore, write_in_order
from shoplens.sources.tables import ACTION_SCHEMA

# 2 to the power of this is the number of a summary's buckets: 64 KB for any number of visitors, and a standard error of 0.4%.
SUMMARY_BITS = 16
DEFAULT_WINDOW_MINUTES = 30
MAX_ROWS_PER_FILE = 2_000_000


def cut_by_load_day(actions: DataFrame, folder: str, max_rows: int = MAX_ROWS_PER_FILE) -> int:
    """Write the action log into a new folder as it was loaded, oldest load day first.

    Every load day has the same number of files, which is returned: so many
    that the largest day has about ``max_rows`` rows in each. 0 if there is no day.
    """
    days = actions.where("date is not null").groupBy("date").count().orderBy("date").collect()
    if not days:
        return 0
    files = -(-max(n for _, n in days) // max_rows)
    day = F.array_position(F.lit([date for date, _ in days]), F.col("date")) - 1
    file = F.pmod(F.xxhash64("user_id", "session_id", "action_time"), F.lit(files))
    write_in_order(actions.where("date is not null"), (day * files + file).cast("int"), len(days) * files, folder)
    return files


def load_day_stream(spark: SparkSession, folder: str, files_per_day: int = 1) -> DataFrame:
    """The files of ``cut_by_load_day`` as a stream, each load day one micro-batch."""
    return spark.readStream.schema(ACTION_SCHEMA).option("maxFilesPerTrigger", files_per_day).parquet(folder)


class VisitorSummaries:
    """One mergeable summary of the visitors of each active day, from which any span of days is answered."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = KeyedStore(spark, f"{folder}/days", ["day"])

    def add(self, actions: DataFrame, version: int) -> None:
        """Take in a load day; late rows go to the summary of the day they happened on."""
        new = actions.select(strict_action_instant().cast("date").alias("day"), "user_id").where("day is not null").groupBy("day").agg(
            F.hll_sketch_agg("user_id", SUMMARY_BITS).alias("visitors"))
        stored = self.store.latest(before=version)
        if stored is not None:
            old = stored.join(F.broadcast(new.select("day")), "day", "left_semi")
            new = new.unionByName(old).groupBy("day").agg(F.hll_union_agg("visitors").alias("visitors"))
        self.store.upsert(new, version)

    def start(self, log: DataFrame, trigger: dict) -> StreamingQuery:
        return log.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**trigger).start()

    def spans(self) -> DataFrame:
        """(first_day, last_day, visitors) for each pair of active days.

        Summaries of 1, 2, 4, ... consecutive active days are merged from two
        of half the length. Merging a day twice changes nothing, so any span
        is the union of two of those that overlap.
        """
        days = self.store.latest().select("day", "visitors", F.row_number().over(Window.orderBy("day")).alias("at")).persist()
        n, length, blocks = days.count(), 1, days.select("at", F.lit(1).alias("length"), "visitors")
        level = blocks
        while 2 * length <= n:
            later = level.select((F.col("at") - length).alias("at"), F.col("visitors").alias("_later"))
            level = level.join(later, "at").select("at", F.lit(2 * length).alias("length"), F.hll_union("visitors", "_later").alias("visitors"))
            blocks, length = blocks.unionByName(level), 2 * length
        ends = days.select(F.col("day").alias("last_day"), F.col("at").alias("last"))
        spans = days.select(F.col("day").alias("first_day"), F.col("at").alias("first"), F.explode(F.sequence("at", F.lit(n))).alias("last")).join(ends, "last")
        size = F.col("last") - F.col("first") + 1
        spans = spans.withColumn("length", F.pow(F.lit(2), F.floor(F.log2(size.cast("double") + 0.5))).cast("int"))
        front = blocks.select(F.col("at").alias("first"), "length", F.col("visitors").alias("_front"))
        back = blocks.select((F.col("at") + F.col("length") - 1).alias("last"), "length", F.col("visitors").alias("_back"))
        return spans.join(front, ["first", "length"]).join(back, ["last", "length"]).select(
            "first_day", "last_day", F.hll_sketch_estimate(F.hll_union("_front", "_back")).alias("visitors"))


class OrdersAfterClicks:
    """Product clicks that an order of the same product soon followed, found while the log comes in.

    Rows may be loaded up to a day after the day they happened on. So once a
    load day is through, what comes later happened on that day or after, and
    only clicks and orders that such rows can still match are kept.
    """

    KEYS = ["user_id", "product_id", "click_time"]

    def __init__(self, spark: SparkSession, folder: str, window_minutes: int = DEFAULT_WINDOW_MINUTES):
        self.spark = spark
        self.folder = folder
        self.window = F.make_dt_interval(mins=F.lit(window_minutes))
        self.results = KeyedStore(spark, f"{folder}/results", self.KEYS)

    def _waiting(self, version: int) -> str:
        return f"{self.folder}/waiting/{version}"

    def _events(self, actions: DataFrame) -> DataFrame:
        """(user_id, product_id, at, ordered) of each product click and each ordered product, once."""
        at, loaded = strict_action_instant(), F.col("date").try_cast("date")
        rows = actions.where(F.datediff(loaded, at.cast("date")) <= 1)
        clicked = F.when(F.col("click_product_id") != -1, F.array("click_product_id"))
        products = F.array(*[F.struct(ids.alias("ids"), F.lit(ordered).alias("ordered"))
                             for ids, ordered in ((clicked, False), (number_tokens("order_product_ids"), True))])
        return rows.select("user_id", at.alias("at"), F.inline(products)).select(
            "user_id", F.explode("ids").alias("product_id"), "at", "ordered").distinct()

    def _next_order(self) -> Column:
        """The first order of the row's product at its own time or later."""
        later = Window.partitionBy("user_id", "product_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
        return F.min(F.when(F.col("ordered"), F.col("at"))).over(later)

    def add(self, actions: DataFrame, version: int) -> None:
        """Take in load day number ``version``, which may be repeated after a failure."""
        events = self._events(actions)
        if version:
            events = events.unionByName(self.spark.read.parquet(self._waiting(version - 1))).distinct()
        events = events.persist()
        found = events.withColumn("order_time", self._next_order()).where(~F.col("ordered") & (F.col("order_time") <= F.col("at") + self.window))
        found = found.select("user_id", "product_id", F.col("at").alias("click_time"), "order_time")
        stored = self.results.latest(before=version)
        if stored is not None:
            # An order that came with an earlier load day may be forgotten by now, but not that it was the first.
            known = stored.withColumnRenamed("order_time", "_known")
            found = found.join(known, self.KEYS, "left").withColumn("order_time", F.least("order_time", "_known")).drop("_known")
        self.results.upsert(found, version)
        day = actions.agg(F.max(F.col("date").try_cast("date"))).first()[0]
        start = F.lit(day).cast("timestamp_ntz")
        kept = events.where(F.col("at") >= F.when(F.col("ordered"), start).otherwise(start - self.window)) if day else events
        # A repeated load day writes the same rows again, which count once.
        kept.write.mode("append").parquet(self._waiting(version))
        events.unpersist()

    def start(self, log: DataFrame, trigger: dict) -> StreamingQuery:
        return log.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.folder}/checkpoint").trigger(**trigger).start()

    def found(self) -> DataFrame:
        """Each click that was followed by an order, with the time of the first one."""
        times = [(F.concat(F.col(c).cast("string"), F.lit("Z")).cast("timestamp")).alias(c) for c in ("click_time", "order_time")]
        return self.results.latest().select("user_id", "product_id", *times)


# Reference SQL (DuckDB) for the exact number of visitors of each span.
VISITORS_BY_SPAN_SQL = """
with active as (select distinct cast(try_cast(action_time as timestamp) as date) d, user_id from user_visit_action
                where try_cast(action_time as timestamp) is not null),
days as (select distinct d from active)
select a.d first_day, b.d last_day, count(distinct user_id) visitors
from days a join days b on a.d <= b.d join active on active.d between a.d and b.d group by 1, 2
"""

# Reference SQL (DuckDB) for orders_after_clicks.
ORDERS_AFTER_CLICKS_SQL = """
with rows as (select *, try_cast(action_time as timestamp) t from user_visit_action
              where try_cast(date as date) - cast(try_cast(action_time as timestamp) as date) <= 1),
clicks as (select distinct user_id, click_product_id p, t from rows where click_product_id <> -1),
tokens as (select user_id, t, trim(unnest(string_split(order_product_ids, ',')), ' ') p from rows where order_product_ids is not null),
orders as (select distinct user_id, t, try_cast(p as bigint) p from tokens where regexp_full_match(p, '[0-9]+'))
select c.user_id, c.p product_id, c.t click_time, min(o.t) order_time
from clicks c join orders o on o.user_id = c.user_id and o.p = c.p and o.t >= c.t and o.t <= c.t + interval 30 minute
group by 1, 2, 3
"""
