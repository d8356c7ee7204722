"""Sinks write, read back and rewrite without changing results or touching earlier folders."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import ads
from shoplens.sources.sinks import AddedCounts, KeyedStore, replace_table, write_in_order, write_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replace_table_round_trip_and_second_write(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    first = replace_table(spark, df, "round_trip", root)
    assert _rows(spark.table("round_trip")) == _rows(df)
    second = replace_table(spark, df, "round_trip", root)
    assert second != first and os.path.isdir(first)
    assert _rows(spark.table("round_trip")) == _rows(df)


def test_keyed_store_newest_version_wins_and_retries_change_nothing(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["k"])
    store.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    store.upsert(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    store.upsert(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert _rows(store.latest().select("k", "n")) == [("a", 5), ("b", 1)]


def test_keyed_store_starts_anew_now_and_then(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "t"), ["k"], ["d"], compact_every=3)
    for version in range(8):
        rows = spark.createDataFrame([("a", version, "x"), (f"k{version}", version, None)], "k string, n long, d string")
        store.upsert(rows, version)
        if version in (3, 6):  # a repeated micro-batch
            store.upsert(rows, version)
        assert _rows(store.latest().select("k", "n")) == sorted([("a", version)] + [(f"k{v}", v) for v in range(version + 1)])
        if version:
            assert store.latest(before=version).where("k = 'a'").first().n == version - 1
    # Reading starts at the last whole copy: older changes are not in the rows any more.
    assert store.raw().where("k = 'a'").count() == 4
    assert len(os.listdir(tmp_path / "t" / "whole")) == 2


def test_added_counts_find_keys_that_reach_a_sum(spark, tmp_path):
    counts, total = AddedCounts(spark, str(tmp_path / "t"), "k string", "d date", compact_every=3), {}
    for version in range(8):
        rows = {"a": 2, None: 1, f"k{version}": 5} if version != 4 else {"b": 1}
        for _ in range(2):  # a repeated micro-batch adds nothing
            counts.add(spark.createDataFrame([(k, None, n) for k, n in rows.items()], "k string, d date, n long"), version)
        earlier, total = total, {k: total.get(k, 0) + rows.get(k, 0) for k in total | rows}
        for least in (1, 4, 5, 9):
            expected = sorted([(k, earlier.get(k, 0)) for k in rows if total[k] >= least], key=str)
            assert _rows(counts.reaching(least, version).select("k", "earlier")) == expected
    # The sums of versions 0 to 5 are one version of the newest folder.
    assert sorted(os.listdir(tmp_path / "t" / "since-000000000006")) == ["version=5", "version=6", "version=7"]


def test_click_lines_published_to_text_parse_back(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    clicks = jobs.ad_log_parse(spark, tables)
    folder = tempfile.mkdtemp(prefix="lines-") + "/topic"
    write_lines(jobs.ad_click_lines(spark, tables), "value", folder)
    published = spark.read.text(folder)
    assert published.count() == clicks.count()
    again = ads.parse_ad_log(published.selectExpr("0L as log_offset", "current_timestamp() as arrival_time", "value"))
    cols = ["ts", "area", "city", "user_id", "ad_id"]
    assert _rows(again.select(*cols)) == _rows(clicks.select(*cols))


def test_a_file_of_a_replayed_log_can_be_read_by_many_tasks(spark, tmp_path):
    rows = spark.range(600_000).selectExpr("id", "sha2(cast(id as string), 256) as text")
    write_in_order(rows, (F.col("id") % 2).cast("int"), 2, str(tmp_path / "log"), "id")
    files = sorted((tmp_path / "log").glob("*.parquet"))
    assert [pq.ParquetFile(f).metadata.num_rows for f in files] == [300_000, 300_000]
    assert min(pq.ParquetFile(f).num_row_groups for f in files) > 4


def test_few_keys_that_may_reach_a_sum_are_looked_up_without_a_shuffle_of_all_counts(spark, tmp_path):
    counts = AddedCounts(spark, str(tmp_path / "t"), "k string", "d date")
    counts.add(spark.range(1000).selectExpr("cast(id as string) as k", "date'2026-05-04' as d", "if(id = 7, 50L, 1L) as n"), 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reached = counts.reaching(50, 0)
        assert "BroadcastHashJoin" in reached._jdf.queryExecution().executedPlan().toString() and _rows(reached.select("k", "earlier")) == [("7", 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_counts_are_added_to_what_is_stored_of_the_same_keys(spark, tmp_path):
    store, total = KeyedStore(spark, str(tmp_path / "t"), ["d", "k"], ["d"], compact_every=2), {}
    batches = [{(None, "a"): 1}, {(None, "a"): 2, ("2026-05-04", None): 3}, {("2026-05-04", None): 1, ("2026-05-05", "b"): 4}, {("2026-05-04", "b"): 5}]
    for version, counts in enumerate(batches):
        rows = spark.createDataFrame([(*key, n) for key, n in counts.items()], "d string, k string, click_count long").withColumn("d", F.to_date("d"))
        for _ in range(2):  # a repeated micro-batch adds nothing
            store.upsert(store.with_stored(rows, version), version)
        total |= {key: total.get(key, 0) + n for key, n in counts.items()}
        assert _rows(store.changes(version).selectExpr("string(d)", "k", "click_count")) == sorted([(*key, total[key]) for key in counts], key=str)
        assert _rows(store.latest().selectExpr("string(d)", "k", "click_count")) == sorted([(*key, n) for key, n in total.items()], key=str)
