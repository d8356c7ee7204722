"""Result sinks: catalog tables, JDBC tables and text lines.

Table writes never delete or overwrite existing folders: each write goes to a
fresh folder and the catalog table is re-pointed at it (drop and recreate of an
external table, which leaves older folders in place for readers still using
them). JDBC writes use Spark's own writer, which manages its connections and
writes from the executors in batches.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import bounded_broadcast, semi_join_null_safe


def _quoted(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def fresh_folder(location_root: str, name: str) -> str:
    """A new folder path under ``location_root`` for one write of ``name``."""
    return f"{location_root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def replace_table(spark: SparkSession, df: DataFrame, table: str, location_root: str,
                  partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Drop and recreate ``table`` as an external table over a fresh folder, then write df into it.

    Returns the folder written. The schema is replaced along with the rows.
    """
    path = fresh_folder(location_root, table.replace(".", "_"))
    writer = df.write.format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(table)}")
    writer.saveAsTable(table)
    return path


@dataclass
class ResultStore:
    """Where batch results go: catalog tables under a folder, or a JDBC database.

    ``truncate_insert`` empties an existing result table and inserts the rows,
    keeping its definition; ``replace`` replaces the table, schema included.
    With ``jdbc_url`` unset both write catalog tables over fresh folders.
    """

    spark: SparkSession
    location_root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000

    def truncate_insert(self, df: DataFrame, table: str) -> None:
        if self.jdbc_url:
            props = {"truncate": "true", "batchsize": str(self.batch_size), **self.jdbc_properties}
            df.write.jdbc(self.jdbc_url, table, mode="overwrite", properties=props)
        else:
            replace_table(self.spark, df, table, self._root())

    def replace(self, df: DataFrame, table: str) -> None:
        if self.jdbc_url:
            props = {"batchsize": str(self.batch_size), **self.jdbc_properties}
            df.write.jdbc(self.jdbc_url, table, mode="overwrite", properties=props)
        else:
            replace_table(self.spark, df, table, self._root())

    def read(self, table: str) -> DataFrame:
        if self.jdbc_url:
            return self.spark.read.jdbc(self.jdbc_url, table, properties=self.jdbc_properties)
        return self.spark.table(table)

    def _root(self) -> str:
        if not self.location_root:
            raise ValueError("a location_root is needed to write catalog tables")
        return self.location_root


def write_lines(df: DataFrame, value_col: str, folder: str) -> None:
    """Publish one text line per row into a new text folder (a topic stand-in for replay and tests)."""
    df.select(F.col(value_col).alias("value")).write.mode("errorifexists").text(folder)


def write_lines_to_kafka(df: DataFrame, value_col: str, servers: str, topic: str) -> None:
    """Publish one message per row to a Kafka topic; needs the Kafka connector on the classpath."""
    (df.select(F.col(value_col).cast("string").alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


class KeyedStore:
    """A keyed table of absolute values; the newest version of each key wins.

    Writers append rows tagged with a version (a streaming batch id). A retried
    batch appends the same rows again under the same version, which readers
    collapse, so writes are idempotent and nothing is ever deleted or
    overwritten. ``partition_by`` lets readers prune by a key such as the day.

    Every ``compact_every`` versions, the newest row of every key is written to
    a fresh folder, named in a small table of starting points. Readers begin at
    the last one and see only the changes made since, so the cost of a read
    follows the number of keys and not the age of the stream.
    """

    VERSION = "_version"

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], partition_by: list[str] | None = None,
                 compact_every: int = 50):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.partition_by = partition_by or []
        self.compact_every = compact_every

    def _start(self) -> tuple[int, str | None]:
        """The last starting point: the first version that is not in it, and its folder."""
        points = self._read(f"{self.folder}/starts")
        last = points and points.orderBy(F.desc("version"), "path").first()
        return (last.version, last.path) if last else (0, None)

    def _read(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(folder)
        except AnalysisException:  # nothing has been written there yet
            return None

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(folder)

    def upsert(self, df: DataFrame, version: int) -> None:
        start, _ = self._start()
        if version - start >= self.compact_every:
            rows = self.latest(before=version, keep_version=True)
            if rows is not None:
                path = fresh_folder(self.folder, "whole")
                self._write(rows, path)
                self.spark.createDataFrame([(version, path)], "version long, path string").write.mode("append").parquet(f"{self.folder}/starts")
                start = version
        self._write(df.withColumn(self.VERSION, F.lit(version).cast("bigint")), f"{self.folder}/changes/since-{start}")

    def with_stored(self, new: DataFrame, version: int, count: str = "click_count") -> DataFrame:
        """``new`` (one row a key) with what was stored of its keys before ``version`` added to its ``count``.

        For counts that never fall, so the highest stored one is the newest.
        Only partitions that new rows belong to are read, and only the stored
        rows of new keys are shuffled if those keys are few, as with late rows.
        """
        stored = self.raw()
        if stored is None:
            return new
        stored = stored.where(F.col(self.VERSION) < version)
        for c in self.partition_by:
            place = F.col(c).cast("string")
            places = [r[0] for r in new.select(place).distinct().collect()]
            stored = stored.where(place.isin([v for v in places if v is not None]) | (place.isNull() & F.lit(None in places)))
        by = list(dict.fromkeys([*self.keys, *self.partition_by]))
        # A partition whose rows are all null doesn't tell its type.
        stored = stored.select(*[F.col(c).cast(new.schema[c].dataType).alias(c) for c in by], F.col(count).alias("_stored"))
        met = new.select(*by)
        if self.partition_by:  # keys of partitions that are new have nothing stored
            met = semi_join_null_safe(met, F.broadcast(stored.select(*self.partition_by).distinct()), self.partition_by)
        stored = semi_join_null_safe(stored, bounded_broadcast(met), by)
        total = F.max(count) + F.coalesce(F.max("_stored"), F.lit(0))
        others = [F.max(c).alias(c) for c in new.columns if c not in (*by, count)]
        return new.unionByName(stored, allowMissingColumns=True).groupBy(*by).agg(total.alias(count), *others).select(*new.columns)

    def changes(self, version: int) -> DataFrame | None:
        """The rows that a version has stored."""
        rows = self.raw()
        return None if rows is None else rows.where(F.col(self.VERSION) == version).drop(self.VERSION).distinct()

    def raw(self) -> DataFrame | None:
        """The rows at the last starting point and all changes since."""
        start, path = self._start()
        parts = [rows for rows in (path and self._read(path), self._read(f"{self.folder}/changes/since-{start}")) if rows is not None]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def latest(self, raw: DataFrame | None = None, before: int | None = None, keep_version: bool = False) -> DataFrame | None:
        """The newest row of every key, or the newest older than version ``before``.

        ``raw`` may pre-filter the stored rows, e.g. by partition.
        """
        rows = self.raw() if raw is None else raw
        if rows is None:
            return None
        if before is not None:
            rows = rows.where(F.col(self.VERSION) < before)
        w = Window.partitionBy(*self.keys).orderBy(F.col(self.VERSION).desc())
        newest = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
        return newest if keep_version else newest.drop(self.VERSION)


class AddedCounts:
    """Counts of keys that every micro-batch adds to, once, without looking up what is stored.

    Each version is a folder that is moved to its place when it is finished.
    Every ``compact_every`` versions, the sums so far become the first version
    of a new folder, so reading takes time by the keys and not by the age of
    the stream. ``partition`` is the key by which rows lie in folders.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: str, partition: str, compact_every: int = 50):
        self.spark = spark
        self.folder = folder
        self.schema = f"{keys}, n bigint, version bigint, {partition}"
        self.partition = partition.split()[0]
        self.compact_every = compact_every

    def _start(self) -> int:
        """The version with which the newest folder began; one without a finished version doesn't count."""
        found = data_files(self.spark, f"{self.folder}/since-*/version=*")
        return int(found[-1].split("/since-")[-1].split("/")[0]) if found else 0

    def _publish(self, counts: DataFrame, start: int, version: int) -> None:
        target = f"{self.folder}/since-{start:012d}/version={version}"
        if not is_published(self.spark, target):
            staged = fresh_folder(f"{self.folder}-staged", "counts")
            counts.write.partitionBy(self.partition).parquet(staged)
            publish_folder(self.spark, staged, target)

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/since-{self._start():012d}")

    def _keys(self, rows: DataFrame) -> list[str]:
        return [c for c in rows.columns if c not in ("n", "version")]

    def add(self, counts: DataFrame, version: int) -> None:
        """Add ``n`` to the count of each key; a version that has been added before is left as it is."""
        start = self._start()
        if version - start >= self.compact_every:
            rows = self._read()
            self._publish(rows.groupBy(*self._keys(rows)).agg(F.sum("n").alias("n")), version, version - 1)
            start = version
        self._publish(counts, start, version)

    def reaching(self, least: int, version: int) -> DataFrame:
        """The keys of a version whose count is ``least`` or more by now, with their counts in ``earlier`` versions.

        A sum of k counts can only be so high if one of them is at least a k-th
        of it, so only keys with such a count are summed.
        """
        rows = self._read()
        parts = rows.select("version", self.partition).distinct().collect()
        touched = {p[1] for p in parts if p[0] == version}
        place = F.col(self.partition)
        rows = rows.where(F.when(place.isNull(), F.lit(None in touched)).otherwise(place.isin([p for p in touched if p is not None])))
        most = len({p[0] for p in parts if p[1] in touched})
        keys = self._keys(rows)
        # They are few as a rule, and then the stored counts needn't be shuffled to find theirs.
        high = bounded_broadcast(rows.where(F.col("n") >= -(-least // max(most, 1))).select(*keys).distinct())
        new = F.col("version") == version
        sums = semi_join_null_safe(rows, high, keys).groupBy(*keys).agg(
            F.sum("n").alias("n"), F.sum(F.when(new, 0).otherwise(F.col("n"))).alias("earlier"), F.bool_or(new).alias("new"))
        return sums.where(F.col("new") & (F.col("n") >= least)).drop("n", "new")


def publish_folder(spark: SparkSession, staged: str, target: str) -> bool:
    """Move a finished folder to its place in one step; False, leaving both alone, if the place is taken."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(path(target)):
        return False
    files.mkdirs(path(target).getParent())
    return files.rename(path(staged), path(target))


def is_published(spark: SparkSession, target: str) -> bool:
    """Whether a folder has been moved to its place."""
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def age_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Date files a millisecond apart from now on, so that a stream, which takes the oldest first, reads them in this order."""
    path, now = spark._jvm.org.apache.hadoop.fs.Path, int(time.time() * 1000)
    for i, file in enumerate(paths):
        path(file).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).setTimes(path(file), now + i, -1)


def data_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files or folders that a pattern of paths names, by path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def write_in_order(rows: DataFrame, part: Column, parts: int, folder: str, *order: str) -> None:
    """Write rows into a new folder, one file for each part from 0 on, for a stream to read in the order of the parts.

    All parts are written in one pass over the rows, side by side. A part
    without rows gets an empty file, so that every part is one file.
    """
    spark, staged = rows.sparkSession, f"{folder}-staged"
    # Dealt by range, as by hash several parts would often meet in one task.
    dealt = rows.withColumn("part", part).repartitionByRange(parts, "part").sortWithinPartitions("part", *order)
    # Small row groups let many tasks read one file.
    dealt.write.option("parquet.block.size", 2 << 20).partitionBy("part").parquet(staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = {int(f.split("/part=")[-1].split("/")[0]): f for f in data_files(spark, f"{staged}/part=*/*.parquet")}
    for empty in set(range(parts)) - files.keys():
        rows.limit(0).write.parquet(f"{staged}/empty={empty}")
        files[empty] = data_files(spark, f"{staged}/empty={empty}/*.parquet")[0]
    placed = [f"{folder}/{i:06d}.parquet" for i in range(parts)]
    store = path(folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    store.mkdirs(path(folder))
    for i, target in enumerate(placed):
        store.rename(path(files[i]), path(target))
    age_in_order(spark, placed)


class SharedBlacklist:
    """Users banned from ads, in a table that any number of streams read and extend. It only grows.

    A row names a user and, for users a stream has banned, the first 2-second
    batch whose clicks are dropped; users listed by hand have none and are
    blocked as soon as the next micro-batch reads the list.
    """

    SCHEMA = "user_id string, ban_batch bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def users(self) -> DataFrame:
        """One row per banned user; a listing by hand counts before a stream's ban, and an earlier ban before a later one."""
        try:
            rows = self.spark.read.schema(self.SCHEMA).parquet(self.folder)
        except AnalysisException:  # nobody is banned yet
            rows = self.spark.createDataFrame([], self.SCHEMA)
        by_hand = F.bool_or(F.col("ban_batch").isNull())
        return rows.groupBy("user_id").agg(F.when(~by_hand, F.min("ban_batch")).alias("ban_batch"))

    def add(self, users: DataFrame) -> None:
        """Add users (user_id and, for a stream's bans, ban_batch) that the list does not have yet."""
        batch = F.col("ban_batch") if "ban_batch" in users.columns else F.lit(None)
        known = self.users()
        if "ban_batch" not in users.columns:
            known = known.where("ban_batch is null")  # someone a stream has banned can still be listed by hand
        new = users.where("user_id is not null").select("user_id", batch.cast("bigint").alias("ban_batch")).distinct().join(
            known, "user_id", "left_anti")
        # Few users are new at a time, and an empty result writes no rows.
        new.coalesce(1).write.mode("append").parquet(self.folder)
