"""Ad jobs at thresholds and windows where bans and trends actually occur on the test tables."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import ads
from shoplens.streaming.app import AdStreamApp
from shoplens.streaming.gate import GATE_SCHEMA

from oracle import assert_matches_sql

THRESHOLD_JOBS = [
    ("click_blacklist", ads.click_blacklist_sql),
    ("accepted_clicks", ads.accepted_clicks_sql),
    ("blocked_clicks", ads.blocked_clicks_sql),
    ("user_ad_daily_clicks", ads.user_ad_daily_clicks_sql),
    ("daily_ad_clicks", ads.daily_ad_clicks_sql),
    ("area_top_ads", ads.area_top_ads_sql),
    ("area_top_ads_json", ads.area_top_ads_json_sql),
]


@pytest.mark.parametrize("threshold", [3, 40])
@pytest.mark.parametrize("name,sql", THRESHOLD_JOBS)
def test_threshold_jobs_match_sql(spark, data_dir, name, sql, threshold):
    tables = os.path.join(data_dir, "sf0.01")
    n = assert_matches_sql(getattr(jobs, name)(spark, tables, threshold=threshold), tables, sql(threshold))
    assert n > 0


def test_low_threshold_bans_users(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    banned = jobs.click_blacklist(spark, tables, threshold=40).where("ban_batch is not null").count()
    assert banned > 0


@pytest.mark.parametrize("window_ms,slide_ms", [(60 * 60 * 1000, 4000), (10 * 60 * 1000, 60 * 1000)])
def test_trend_windows_match_sql(spark, data_dir, window_ms, slide_ms):
    tables = os.path.join(data_dir, "sf0.01")
    trend = jobs.ad_click_trend(spark, tables, threshold=40, window_ms=window_ms, slide_ms=slide_ms)
    assert assert_matches_sql(trend, tables, ads.ad_click_trend_sql(40, window_ms, slide_ms)) > 0
    as_json = jobs.ad_click_trend_json(spark, tables, threshold=40, window_ms=window_ms, slide_ms=slide_ms)
    assert_matches_sql(as_json, tables, ads.ad_click_trend_json_sql(40, window_ms, slide_ms))


def test_window_counts_match_sql_with_other_slide(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    counts = jobs.ad_window_counts(spark, tables, threshold=3, window_ms=10 * 60 * 1000, slide_ms=60 * 1000)
    assert_matches_sql(counts, tables, ads.ad_window_counts_sql(3, 10 * 60 * 1000, 60 * 1000))


def test_accepted_and_blocked_partition_the_good_lines(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    good = jobs.ad_log_parse(spark, tables)
    accepted = jobs.accepted_clicks(spark, tables, threshold=3)
    blocked = jobs.blocked_clicks(spark, tables, threshold=3)
    assert accepted.count() + blocked.count() == good.count()
    assert accepted.select("log_offset").intersect(blocked.select("log_offset")).count() == 0
    daily_total = jobs.daily_ad_clicks(spark, tables, threshold=3).groupBy().sum("click_count").first()[0]
    assert daily_total == accepted.count()


def test_parse_and_rejects_cover_the_log_once(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    log = spark.read.parquet(os.path.join(tables, "ads_log.parquet"))
    parsed = jobs.ad_log_parse(spark, tables).select("log_offset")
    rejected = jobs.ad_log_rejects(spark, tables).select("log_offset")
    assert parsed.count() + rejected.count() == log.count()
    assert parsed.union(rejected).distinct().count() == log.count()


def test_click_lines_parse_back_to_the_same_clicks(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    clicks = jobs.ad_log_parse(spark, tables)
    lines = jobs.ad_click_lines(spark, tables).join(clicks.select("log_offset", "arrival_time"), "log_offset")
    again = ads.parse_ad_log(lines)
    cols = ["log_offset", "ts", "area", "city", "user_id", "ad_id"]
    assert again.select(*cols).exceptAll(clicks.select(*cols)).count() == 0
    assert clicks.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_a_click_dated_far_ahead_closes_no_day(spark, tmp_path):
    """Made-up clicks: the second is dated 2100; the last comes two days late."""
    clicks = [("2026-05-04 10:00:00", "2026-05-04 10:00:01", 0), ("2100-01-01 00:00:00", "2026-05-04 10:00:02", 1),
              ("2026-05-04 10:00:04", "2026-05-04 10:00:05", 2), ("2026-05-06 10:00:00", "2026-05-06 10:00:01", 3),
              ("2026-05-04 10:00:00", "2026-05-06 10:00:05", 4)]
    values = ",".join(f"(timestamp'{t}', timestamp'{a}', {b}L)" for t, a, b in clicks)
    rows = spark.sql(f"""select batch_id log_offset, arrival_time, ts, 'North' area, 'A' city, 'u' user_id, '7' ad_id,
                         to_date(ts) day, batch_id from values {values} as t(ts, arrival_time, batch_id)""")
    # The stream stores days as they close: the first two here, the others when later clicks arrive.
    app = AdStreamApp(spark, str(tmp_path), lateness_ms=3_600_000)
    gated = rows.select(*[rows[c] if c in rows.columns else F.lit("accepted" if c == "kind" else None).cast(t).alias(c)
                          for c, t in (f.split(" ") for f in GATE_SCHEMA.split(", "))])
    for arrived in ("0, 1", "2, 3", "4"):
        gated.where(f"batch_id in ({arrived})").coalesce(1).write.mode("append").parquet(app.folders.table("gate"))
        for q in app.start_statistics(trigger={"availableNow": True}, only=["daily_ad_clicks_watermarked"]):
            q.awaitTermination()
    assert {str(r.day): r.click_count for r in app.watermarked_daily().collect()} == {"2026-05-04": 2, "2100-01-01": 1}
