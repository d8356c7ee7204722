"""Physical plans: what the batch jobs must and must not contain to run well on large inputs."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import ads

# Jobs that run whole applications or write tables are checked elsewhere.
APPLICATIONS = {"offline_report", "ad_stream_app", "visit_action_load"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_scans_read_only_the_columns_they_need(spark, odd):
    text = plan_text(jobs.page_visit_counts(spark, odd))
    assert "ReadSchema: struct<page_id:bigint>" in text


def test_click_filter_reaches_the_scan(spark, odd):
    pushed = [line for line in plan_text(jobs.area_product_clicks(spark, odd)).splitlines()
              if line.startswith("PushedFilters:")]
    assert any("GreaterThan(click_category_id,-1)" in line for line in pushed), pushed


def test_city_dimension_is_broadcast(spark, odd):
    text = plan_text(jobs.area_product_clicks(spark, odd))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_sessions_are_shuffled_once_for_both_next_page_branches(spark, odd):
    df = jobs.session_page_jumps(spark, odd)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert "ReusedExchange" in final


def test_windows_of_changed_panes_are_counted_without_copying_panes(spark):
    panes = spark.createDataFrame([("a", k, k % 5 + 1) for k in (1, 2, 4, 9, 30, 31)] + [("b", 2, 7)], "ad_id string, pane long, n long")
    changed = spark.createDataFrame([("a", 2), ("a", 2), ("a", 4), ("a", 31), ("a", None)], "ad_id string, pane long")
    found = ads.windows_holding(changed, panes, 12_000, 4000)
    ends = [w for w in range(40) if any(w - 3 < k <= w for k in (2, 4, 31))]
    expected = ads.windows_from_panes(panes, 12_000, 4000).where(F.col("ad_id") == "a").where(
        (F.unix_millis("window_end") / 4000).isin(ends))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    # Only the windows themselves are made by copying.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


def nodes(df, kind: str) -> list[str]:
    """The detail lines of a plan's nodes of one kind, each followed by its columns and keys."""
    return [part for part in plan_text(df).split("\n\n") if re.match(rf"\s*\(\d+\) {kind}\b", part)]


def test_purchase_funnel_shuffles_the_steps_once(spark, odd):
    dealt = [n for n in nodes(jobs.purchase_funnel(spark, odd), "Exchange") if "session_id" in n.split("Arguments:")[-1]]
    assert len(dealt) == 1


def test_traffic_report_copies_no_visits_for_its_levels(spark, odd):
    copied = nodes(jobs.traffic_report(spark, odd), "Expand")
    assert len(copied) == 1 and "views" in copied[0]


def test_session_stats_copy_no_actions_for_distinct_counts(spark, odd):
    assert nodes(jobs.session_stats(spark, odd), "Expand") == []
