"""Small hand-made cases whose expected results are worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions import format_percent, merge_count_maps
from shoplens.operators.ranking import leading_share_remark
from shoplens.plans import ads
from shoplens.sources.tables import ACTION_SCHEMA, BLACKLIST_SCHEMA, CITY_SCHEMA, TASK_SCHEMA, USER_SCHEMA

# (action_time, user_id, session_id, page_id, search_keyword, click_category_id, click_product_id,
#  order_category_ids, pay_category_ids, city_id); rows numbered 1..13 in order.
ACTIONS = [
    ("2019-03-20 10:00:00", 1, "s1", 1, None, 1, 10, None, None, 1),
    ("2019-03-20 10:00:01", 1, "s1", 2, None, 1, 10, None, None, 1),
    ("2019-03-20 10:00:02", 1, "s1", 9, "i7", -1, -1, None, None, 1),
    ("2019-03-20 10:00:03", 1, "s1", 3, None, -1, -1, "1,2", None, 1),
    ("2019-03-24 23:59:57", 2, "s2", 1, None, 2, 10, None, None, 2),
    ("2019-03-24 23:59:58", 2, "s2", 1, None, 1, 10, None, None, 3),
    ("2019-03-24 23:59:58", 2, "s2", 2, None, 2, 11, "3", None, 1),
    ("2019-03-24 23:59:59", 2, "s2", 3, None, -1, -1, None, "2,4", 2),
    ("2019-03-25 00:00:00", 2, "s2", 4, None, 2, 12, None, None, 2),
    ("2019-03-21 09:00:00", 3, "s3", 1, None, 3, 13, None, None, 3),
    ("2019-03-21 09:00:00", 9, "s4", 1, None, 3, 10, None, None, 4),
    ("2019-03-22 08:00:00", 1, "s5", 3, None, -1, -1, "2,2,", "1", 4),
    ("2019-03-22 08:00:01", 1, "s5", 5, None, 2, 10, None, None, 99),
]

CONDITION = json.dumps({
    "startDate": "2019-03-20", "endDate": "2019-03-24", "startAge": "20", "endAge": "50", "professionals": "",
    "city": "", "gender": "", "keywords": "", "categoryIds": "", "targetPageFlow": "1,2,3,4",
})


@pytest.fixture(scope="module")
def shop(spark):
    rows = [(t[:10], u, s, p, t, kw, cc, cp, oc, None, pc, None, city)
            for t, u, s, p, kw, cc, cp, oc, pc, city in ACTIONS]
    actions = spark.createDataFrame(rows, ACTION_SCHEMA)
    users = spark.createDataFrame([(1, "u1", "U1", 20, None, None), (2, "u2", "U2", 50, None, None),
                                   (3, "u3", "U3", 51, None, None)], USER_SCHEMA)
    cities = spark.createDataFrame([(1, "A", "North"), (2, "B", "North"), (3, "C", "North"), (4, "D", "South")],
                                   CITY_SCHEMA)
    tasks = spark.createDataFrame([("t1", CONDITION)], TASK_SCHEMA)
    return actions, users, cities, tasks


def test_top_k_with_more_tied_candidates_than_k(spark):
    df = spark.createDataFrame([("a", str(i), 5) for i in range(12)], "g string, ad_id string, n long")
    from shoplens.operators.ranking import top_k_per_group
    cut = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("ad_id")], 3)
    assert sorted(r.ad_id for r in cut.collect()) == ["0", "1", "10"]
    kept = top_k_per_group(df, ["g"], [F.desc("n")], 3, ties=True)
    assert kept.count() == 12


# The stream case: (micro-batch, line). 1553040000000 is 2019-03-20 00:00:00 UTC.
STREAM = [
    (0, "1553040000000,North,A,100,1"),
    (0, "1553040001000,North,A,100,1"),
    (0, "1553040002000,North,B,101,2"),
    (1, "1553040060000,North,A,100,1"),
    (1, "1553040061000,North,B,100,1"),
    (1, "1553040062000,North,A,101,3"),
    (1, "1553040063000,North,A,102,4"),
    (2, "1553040120000,North,A,100,2"),
    (2, "1553040121000,South,D,101,2"),
    (3, "1553126400000,North,A,100,1"),
    (3, "1553126401000,North,B,101,2"),
]
ARRIVAL_BASE = dt.datetime(2019, 3, 21, 0, 0, 0)


def stream_log(spark):
    rows = [(i, ARRIVAL_BASE + dt.timedelta(seconds=2 * b, milliseconds=10 * i), line)
            for i, (b, line) in enumerate(STREAM)]
    return spark.createDataFrame(rows, "log_offset long, arrival_time timestamp, value string")


@pytest.fixture(scope="module")
def stream_clicks(spark):
    clicks = ads.parse_ad_log(stream_log(spark))
    empty_list = spark.createDataFrame([], BLACKLIST_SCHEMA)
    first = clicks.agg(F.min("batch_id")).first()[0]
    return clicks, empty_list, first


def test_stream_case_blacklist(stream_clicks):
    clicks, listed, first = stream_clicks
    got = [(r.user_id, r.ban_batch - first) for r in ads.click_blacklist(clicks, listed, threshold=3).collect()]
    assert got == [("100", 2)]


def test_stream_case_accepted_per_batch(stream_clicks):
    clicks, listed, first = stream_clicks
    accepted = ads.accepted_clicks(clicks, listed, threshold=3)
    per_batch = {r.batch_id - first: r["count"] for r in accepted.groupBy("batch_id").count().collect()}
    assert per_batch == {0: 3, 1: 4, 2: 1, 3: 1}


def test_stream_case_daily_totals_and_top_ads(stream_clicks):
    clicks, listed, _ = stream_clicks
    daily = ads.daily_ad_clicks(ads.accepted_clicks(clicks, listed, threshold=3))
    got = sorted((str(r.day), r.area, r.city, r.ad_id, r.click_count) for r in daily.collect())
    assert got == [
        ("2019-03-20", "North", "A", "1", 3), ("2019-03-20", "North", "A", "3", 1),
        ("2019-03-20", "North", "A", "4", 1), ("2019-03-20", "North", "B", "1", 1),
        ("2019-03-20", "North", "B", "2", 1), ("2019-03-20", "South", "D", "2", 1),
        ("2019-03-21", "North", "B", "2", 1),
    ]
    as_json = ads.area_top_ads_json(ads.area_top_ads(ads.area_ad_daily_clicks(daily)))
    got_json = sorted((str(r.day), r.area, r.top_ads_json) for r in as_json.collect())
    assert got_json == [
        ("2019-03-20", "North", '[{"1":4},{"2":1},{"3":1}]'),
        ("2019-03-20", "South", '[{"2":1}]'),
        ("2019-03-21", "North", '[{"2":1}]'),
    ]


def test_stream_case_trend_json(stream_clicks):
    clicks, listed, _ = stream_clicks
    accepted = ads.accepted_clicks(clicks, listed, threshold=3)
    trend = ads.ad_click_trend(accepted, F.lit(1553040121000), window_ms=2 * 60 * 1000)
    got = sorted(tuple(r) for r in ads.ad_click_trend_json(trend).collect())
    assert got == [("1", '[{"00:01":2}]'), ("2", '[{"00:00":1},{"00:02":1}]'),
                   ("3", '[{"00:01":1}]'), ("4", '[{"00:01":1}]')]


def test_percent_text_rounds_half_to_even(spark):
    row = spark.range(1).select(format_percent(F.lit(0.26735555)).alias("a"),
                                format_percent(F.lit(1.0) / 32).alias("b")).first()
    assert (row.a, row.b) == ("26.74%", "3.12%")


def test_remark_remainder_comes_from_integer_counts(spark):
    counts = spark.createDataFrame([("g", "A", 4), ("g", "B", 1)], "g string, city string, n long")
    row = leading_share_remark(counts, ["g"], "city", "n").first()
    assert (row.n, row.remark) == (5, "A:80.00%,B:20.00%,其他:0.00%")


def test_merge_count_maps(spark):
    df = spark.sql("select map('a', 1L, 'b', 2L, 'c', 3L) x, map('a', 10L, 'b', 20L, 'd', 30L) y")
    assert df.select(merge_count_maps("x", "y").alias("m")).first().m == {"a": 11, "b": 22, "c": 3, "d": 30}


def test_bad_and_extra_fields(spark):
    # Made-up log lines: a non-numeric timestamp, a short line and a line with a sixth field.
    log = spark.createDataFrame([(1, dt.datetime(2019, 3, 20), "x,a,b,c,d"), (2, dt.datetime(2019, 3, 20), "1,a,b"),
                                 (3, dt.datetime(2019, 3, 20), "1,a,b,c,d,e"), (4, dt.datetime(2019, 3, 20), "1,a,b,c,")],
                                "log_offset long, arrival_time timestamp, value string")
    assert [(r.log_offset, r.ad_id) for r in ads.parse_ad_log(log).collect()] == [(3, "d")]
    assert sorted((r.log_offset, r.reason) for r in ads.ad_log_rejects(log).collect()) == [
        (1, "bad_ts"), (2, "short"), (4, "short")]
