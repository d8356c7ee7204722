"""The streaming application, replayed in several micro-batches with a restart, equals the batch jobs."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shoplens.plans import ads
from shoplens.sources.sinks import SharedBlacklist
from shoplens.streaming.app import AdStreamApp, ads_log_stream, arrival_cuts, cut_by_arrival, files_per_trigger, replay

THRESHOLD = 3


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_log_parts(data_dir):
    """The odd click log cut into four files by arrival time, oldest first."""
    table = pq.read_table(os.path.join(data_dir, "odd", "ads_log.parquet")).sort_by("arrival_time")
    folder = tempfile.mkdtemp(prefix="shoplens-log-")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    # Cuts fall at row counts, so a 2-second batch may span two files; the gate keeps its outcome.
    return folder, [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(4)]


def _write_part(folder, i, part):
    path = os.path.join(folder, f"part-{i}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_stream_replay_with_restart_equals_batch(spark, data_dir, odd_log_parts):
    folder, parts = odd_log_parts
    odd = os.path.join(data_dir, "odd")
    listed = spark.read.parquet(os.path.join(odd, "ad_blacklist.parquet"))
    app = AdStreamApp(spark, tempfile.mkdtemp(prefix="shoplens-app-"), threshold=THRESHOLD,
                      window_ms=60 * 60 * 1000, slide_ms=4000)
    app.blacklist.add(listed)

    for i in (0, 1):
        _write_part(folder, i, parts[i])
    replay(app, ads_log_stream(spark, folder, max_files_per_trigger=1))
    # Restart: a new stream over the same folder and checkpoints picks up only the new files.
    for i in (2, 3):
        _write_part(folder, i, parts[i])
    replay(app, ads_log_stream(spark, folder, max_files_per_trigger=1))

    log = spark.read.parquet(os.path.join(odd, "ads_log.parquet"))
    clicks = ads.parse_ad_log(log)
    accepted = ads.accepted_clicks(clicks, listed, THRESHOLD)

    assert _multiset(app.accepted_clicks()) == _multiset(accepted)
    assert _multiset(app.blocked_clicks()) == _multiset(ads.blocked_clicks(clicks, listed, THRESHOLD))
    batch_bans = ads.click_blacklist(clicks, listed, THRESHOLD).where("ban_batch is not null")
    assert _multiset(app.stream_bans()) == _multiset(batch_bans)
    daily = ads.daily_ad_clicks(accepted)
    assert _multiset(app.daily_totals()) == _multiset(daily)
    assert _multiset(app.user_daily_totals()) == _multiset(ads.user_ad_daily_clicks(accepted))
    assert _multiset(app.top_ads()) == _multiset(ads.area_top_ads(ads.area_ad_daily_clicks(daily)))
    as_of = ads.trend_as_of_millis(clicks, 4000)
    trend = ads.ad_click_trend(accepted, as_of, 60 * 60 * 1000)
    assert _multiset(app.trend()) == _multiset(trend)
    windows, batch_windows = app.window_counts(), ads.ad_window_counts(accepted, 60 * 60 * 1000, 4000)
    assert windows.exceptAll(batch_windows).count() == 0 and batch_windows.exceptAll(windows).count() == 0
    for q in app.start_parser(ads_log_stream(spark, folder, max_files_per_trigger=1), {"availableNow": True}):
        q.awaitTermination()
    assert _multiset(app.rejects()) == _multiset(ads.ad_log_rejects(log)) and _multiset(app.clicks()) == _multiset(clicks)
    assert app.watermarked_daily().count() > 0


def test_trend_survives_a_retry_and_moves_on_with_blocked_clicks(spark):
    app = AdStreamApp(spark, tempfile.mkdtemp(prefix="shoplens-app-"), window_ms=8000, slide_ms=4000)
    schema = "ad_id string, minute timestamp, pane long, day date, click_count long, last_batch long"
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def batch(clicks, pane, last_batch):
        return spark.createDataFrame([("7", start, pane, start.date(), clicks, last_batch)], schema)

    app._publish_trend(batch(0, 1, 1), 0)
    assert app.trend().collect() == []
    for _ in range(2):
        app._publish_trend(batch(5, 1, 1), 1)
    assert [(r.ad_id, r.click_count) for r in app.trend().collect()] == [("7", 5)]
    # Only blocked clicks arrive, much later: the window has left the five behind.
    app._publish_trend(batch(0, 50, 99), 2)
    assert app.trend().collect() == []


def test_users_listed_while_the_stream_runs_are_blocked_from_then_on(spark, data_dir, odd_log_parts):
    _, parts = odd_log_parts
    odd = os.path.join(data_dir, "odd")
    log_folder = tempfile.mkdtemp(prefix="shoplens-log-")
    listed = spark.read.parquet(os.path.join(odd, "ad_blacklist.parquet"))
    log = spark.read.parquet(os.path.join(odd, "ads_log.parquet"))
    clicks = ads.parse_ad_log(log)
    accepted = ads.accepted_clicks(clicks, listed, THRESHOLD)

    # A user with accepted clicks in both halves of the log, never banned, is listed half way.
    later_offsets = {o for p in parts[2:] for o in p.column("log_offset").to_pylist()}
    by_user = {}
    for r in accepted.select("user_id", "log_offset").collect():
        by_user.setdefault(r.user_id, []).append(r.log_offset)
    user = sorted(u for u, offs in by_user.items()
                  if any(o in later_offsets for o in offs) and any(o not in later_offsets for o in offs))[0]
    late_clicks = {o for o in by_user[user] if o in later_offsets}

    app = AdStreamApp(spark, tempfile.mkdtemp(prefix="shoplens-app-"), threshold=THRESHOLD)
    app.blacklist.add(listed)
    for i in (0, 1):
        _write_part(log_folder, i, parts[i])
    replay(app, ads_log_stream(spark, log_folder, max_files_per_trigger=1), statistics=[])
    app.blacklist.add(spark.createDataFrame([(user,)], "user_id string"))
    for i in (2, 3):
        _write_part(log_folder, i, parts[i])
    replay(app, ads_log_stream(spark, log_folder, max_files_per_trigger=1), statistics=[])

    got = {r.log_offset for r in app.accepted_clicks().select("log_offset").collect()}
    want = {r.log_offset for r in accepted.select("log_offset").collect()} - late_clicks
    assert late_clicks and got == want
    newly_listed = app.blocked_clicks().where(f"user_id = '{user}'").select("log_offset", "reason").collect()
    assert {r.log_offset for r in newly_listed} == late_clicks and {r.reason for r in newly_listed} == {"listed"}


def test_a_log_is_cut_by_arrival_into_one_file_for_each_micro_batch(spark, data_dir, tmp_path):
    log = spark.read.parquet(os.path.join(data_dir, "odd", "ads_log.parquet"))
    cuts = arrival_cuts(log, max_lines=900, max_hours=12)
    counts = [log.where(f"unix_seconds(arrival_time) >= {a * 60} and unix_seconds(arrival_time) < {b * 60}").count() for a, b in cuts]
    assert sum(counts) == log.count() and max(counts) <= 900 and all(b - a <= 12 * 60 for a, b in cuts)
    folder = str(tmp_path / "log")
    assert cut_by_arrival(log, folder, max_hours=48) == 4
    assert spark.read.parquet(folder).exceptAll(log).isEmpty() and spark.read.parquet(folder).count() == log.count()
    seen = []
    query = (ads_log_stream(spark, folder, max_files_per_trigger=1).writeStream
             .foreachBatch(lambda rows, _: seen.append(rows.selectExpr("min(arrival_time)", "max(arrival_time)").first()))
             .option("checkpointLocation", str(tmp_path / "seen")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 4 and all(a[1] < b[0] for a, b in zip(seen, seen[1:]))


def test_a_log_of_many_files_is_replayed_in_order_in_few_micro_batches(spark, data_dir, tmp_path):
    log = spark.read.parquet(os.path.join(data_dir, "odd", "ads_log.parquet"))
    folder, seen = str(tmp_path / "log"), []
    files = cut_by_arrival(log, folder, max_lines=900)
    assert files > 14 and [files_per_trigger(n) for n in (1, 7, 8, 9, 800)] == [1, 1, 1, 2, 100]
    query = (ads_log_stream(spark, folder, max_files_per_trigger=files_per_trigger(files)).writeStream
             .foreachBatch(lambda rows, _: seen.append(rows.selectExpr("min(arrival_time)", "max(arrival_time)", "count(*)").first()))
             .option("checkpointLocation", str(tmp_path / "seen")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert 1 < len(seen) <= 8 and sum(s[2] for s in seen) == log.count()
    assert all(a[1] < b[0] for a, b in zip(seen, seen[1:]))


def test_a_stream_started_later_reads_the_bans_of_an_earlier_one(spark, tmp_path):
    """Made-up clicks: one user clicks one ad three times in a batch, and again later."""
    shared = SharedBlacklist(spark, str(tmp_path / "blacklist"))
    clicks = [(i, "7", "1", batch) for i, batch in enumerate([5, 5, 5, 6, 9])] + [(9, "8", "1", 9)]
    rows = spark.createDataFrame(clicks, "log_offset long, user_id string, ad_id string, batch_id long").selectExpr(
        "log_offset", "timestamp_seconds(2 * batch_id) arrival_time", "cast(null as timestamp) ts", "'N' area", "'A' city", "user_id", "ad_id",
        "cast(null as date) day", "batch_id")
    first = AdStreamApp(spark, str(tmp_path / "first"), threshold=3, blacklist=shared)
    first.gate.judge(rows.where("batch_id = 5"), 0)
    first.gate.judge(rows.where("batch_id = 5"), 0)
    assert first.accepted_clicks().count() == 3
    assert _multiset(spark.read.parquet(shared.folder)) == [("7", 6)]
    second = AdStreamApp(spark, str(tmp_path / "second"), threshold=100, blacklist=shared)
    second.gate.judge(rows.where("batch_id > 5"), 0)
    assert _multiset(second.blocked_clicks().select("log_offset", "reason")) == [(3, "banned"), (4, "banned")]
    assert [r.user_id for r in second.accepted_clicks().collect()] == ["8"]
