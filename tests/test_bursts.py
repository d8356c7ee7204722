"""Bursts of clicks in a stream: late clicks join bursts, repeated lines and micro-batches change nothing."""

import random

from shoplens.streaming.bursts import ClickBursts


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "user_id string, ad_id string, second long, city string").selectExpr(
        "user_id", "ad_id", "timestamp_seconds(second) ts", "'N' area", "city", "date(timestamp_seconds(second)) day")


def _found(bursts, least=1):
    return sorted((r.user_id, r.ad_id, int(r.burst_start.timestamp()), int(r.burst_end.timestamp()), r.click_count) for r in bursts.found(least).collect())


def test_a_late_click_joins_two_bursts(spark, tmp_path):
    bursts = ClickBursts(spark, str(tmp_path), pause_seconds=300)
    first = _clicks(spark, [("u", "1", s, "A") for s in (1000, 1300, 1800, 1900)] + [("u", "2", 1500, "A"), ("u", "1", None, "A")])
    bursts.add(first, 0)
    assert _found(bursts) == [("u", "1", 1000, 1300, 2), ("u", "1", 1800, 1900, 2), ("u", "2", 1500, 1500, 1)]
    for _ in range(2):
        bursts.add(_clicks(spark, [("u", "1", 1550, "A"), ("u", "1", 1300, "A"), ("u", "1", 1300, "B")]), 1)
    assert _found(bursts, 2) == [("u", "1", 1000, 1900, 6)]


def test_any_order_of_arrival_gives_the_same_bursts(spark, tmp_path):
    rng = random.Random(2)
    clicks = [(rng.choice("uuv"), rng.choice("12"), rng.randrange(0, 40_000), rng.choice("AB")) for _ in range(250)]
    want = []
    for user, ad in {c[:2] for c in clicks}:
        for second in sorted(s for u, a, s, _ in set(clicks) if (u, a) == (user, ad)):
            if want and want[-1][:2] == [user, ad] and second - want[-1][3] <= 300:
                want[-1][3:] = [second, want[-1][4] + 1]
            else:
                want.append([user, ad, second, second, 1])
    bursts = ClickBursts(spark, str(tmp_path), pause_seconds=300)
    for version in range(4):
        bursts.add(_clicks(spark, clicks[version::4]), version)
    assert _found(bursts) == sorted(map(tuple, want))
