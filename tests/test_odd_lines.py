import datetime as dt

from shoplens.plans import ads


def test_odd_timestamps_of_click_lines(spark):
    # Lines made up for the test: numbers beyond a timestamp's range, and a line break behind the number.
    lines = ["-9223372036854775808,North,Fairhaven,1,2", "99999999999999999,a,b,1,2", "1777852800000\n,a,b,1,2", "1777852800000,a,b,1,2"]
    log = spark.createDataFrame([(i, dt.datetime(2026, 5, 4), v) for i, v in enumerate(lines)], "log_offset long, arrival_time timestamp, value string")
    assert {r.log_offset: r.ts is None for r in ads.parse_ad_log(log).collect()} == {0: True, 1: True, 3: False}
    assert {r.log_offset: r.reason for r in ads.ad_log_rejects(log).collect()} == {2: "bad_ts"}
    rendered = {r.log_offset: r.value for r in ads.click_lines(ads.parse_ad_log(log, keep_millis=True)).collect()}
    assert rendered == {i: lines[i] for i in (0, 1, 3)}
