"""The blacklist gate: judge every micro-batch of clicks by the shared blacklist and extend the list.

Spark's micro-batches can hold many of the log's 2-second batches. Each adds its
clicks per (user, day, ad) to a table of counts, first summed within each task,
so no task ever holds all clicks of a hot user. Only groups that have reached
the threshold are counted by 2-second batch, behind what they had before, to
tell in which batch that was. That batch still passes whole and the ban starts
with the next, so the outcome is the same however the log is cut into
micro-batches, as long as it arrives in order.

A micro-batch that is repeated after a failure changes nothing: its users are
on the list already, and its counts and its clicks are each moved to their
place as one folder, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.joins import bounded_broadcast, semi_join_null_safe
from shoplens.plans import ads
from shoplens.sources.sinks import AddedCounts, SharedBlacklist, age_in_order, data_files, fresh_folder, is_published, publish_folder

# Clicks as they leave the gate: ``accepted``, or ``blocked`` with a reason (``listed`` or ``banned``).
GATE_SCHEMA = (
    "kind string, reason string, log_offset bigint, arrival_time timestamp, ts timestamp, area string, "
    "city string, user_id string, ad_id string, day date, batch_id bigint"
)
COUNT_KEYS = ["day", "user_id", "ad_id"]


class ClickGate:
    """Passes micro-batches of clicks through the shared blacklist into a table of judged clicks."""

    def __init__(self, spark: SparkSession, folder: str, blacklist: SharedBlacklist, threshold: int = ads.DEFAULT_THRESHOLD):
        self.spark = spark
        self.folder = folder
        self.blacklist = blacklist
        self.threshold = threshold
        self.counts = AddedCounts(spark, f"{folder}-counts", "user_id string, ad_id string", "day date")

    def judge(self, clicks: DataFrame, version: int) -> None:
        """Judge the clicks of micro-batch ``version`` by the list as it stands, ban who reaches the threshold, publish both."""
        target = f"{self.folder}/{version:012d}"
        if is_published(self.spark, target):
            return
        clicks = clicks.persist()
        known = bounded_broadcast(self.blacklist.users().select("user_id"), ads.MAX_LISTED_USERS)
        candidates = clicks.join(known, "user_id", "left_anti")
        self.counts.add(candidates.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n")), version)
        # Those on the list keep the counts that brought them there.
        reached = self.counts.reaching(self.threshold, version).join(known, "user_id", "left_anti").persist()
        if not reached.isEmpty():
            per_batch = ads.clicks_per_batch(semi_join_null_safe(candidates, reached, COUNT_KEYS))
            earlier = reached.where("earlier > 0").select(*COUNT_KEYS, F.lit(-(2**62)).alias("batch_id"), F.col("earlier").alias("n"))
            self.blacklist.add(ads.first_bans(per_batch.unionByName(earlier), self.threshold))
        staged = fresh_folder(f"{self.folder}-staged", "clicks")
        # Files that follow each other in time let a stream of them take part of a micro-batch without running ahead.
        self._judged(clicks).repartitionByRange("batch_id").write.parquet(staged)
        age_in_order(self.spark, data_files(self.spark, f"{staged}/*.parquet"))
        publish_folder(self.spark, staged, target)
        reached.unpersist()
        clicks.unpersist()

    def _judged(self, clicks: DataFrame) -> DataFrame:
        bans = bounded_broadcast(self.blacklist.users().withColumn("_known", F.lit(True)), ads.MAX_LISTED_USERS)
        reason = F.when(F.col("_known") & F.col("ban_batch").isNull(), "listed").when(F.col("batch_id") >= F.col("ban_batch"), "banned")
        return clicks.join(bans, "user_id", "left").select(
            F.when(reason.isNull(), "accepted").otherwise("blocked").alias("kind"), reason.alias("reason"), *ads.CLICK_COLUMNS)

    def output(self) -> DataFrame:
        """All judged clicks so far."""
        return self.spark.read.schema(GATE_SCHEMA).option("recursiveFileLookup", "true").parquet(self.folder)

    def output_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The judged clicks as a stream, in the order in which their micro-batches were published."""
        reader = self.spark.readStream.schema(GATE_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)
