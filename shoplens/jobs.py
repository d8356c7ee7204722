"""Runnable jobs: each takes a session and a tables folder and returns the result DataFrame.

A tables folder holds one ``<name>.parquet`` per input table (see
``shoplens.sources.tables``). Jobs that write tables put them under the
session's shared checkpoint folder. Parameters default to the production
values: a ban threshold of 100,000 clicks per user, ad and day, and a trend
window of 2 minutes sliding every 4 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import actions as act
from shoplens.plans import ads
from shoplens.plans import areas
from shoplens.plans import attribution
from shoplens.plans import audience
from shoplens.plans import baskets
from shoplens.plans import categories as cat
from shoplens.plans import cohort as coh
from shoplens.plans import conversion as conv
from shoplens.plans import journeys
from shoplens.plans import recommendations
from shoplens.plans import segments
from shoplens.plans import sessions
from shoplens.plans.conditions import parse_task_conditions, rejected_task_conditions
from shoplens.plans.report import (
    AREA_TABLE, CATEGORY_TABLE, CONVERSION_TABLE, NAMED_AREA_TABLE, SESSION_TABLE, conversion_result, run_offline_report,
)
from shoplens.session import materialize, new_work_path
from shoplens.sources.sinks import ResultStore, write_lines
from shoplens.sources.tables import ShopTables
from shoplens.streaming.app import AdStreamApp, ads_log_stream, cut_by_arrival, files_per_trigger
from shoplens.streaming.bursts import ClickBursts
from shoplens.streaming.load_days import OrdersAfterClicks, VisitorSummaries, cut_by_load_day, load_day_stream

TYPED_ACTIONS_TABLE = "user_visit_action_typed"
REJECTED_LINES_TABLE = "ads_log_rejects"
# Files of judged clicks that a micro-batch of a replay's statistics takes at least.
FILES_PER_REPLAY_TRIGGER = 4


def _t(spark: SparkSession, tables_dir: str) -> ShopTables:
    return ShopTables(spark, tables_dir)


def _results(spark: SparkSession) -> ResultStore:
    """Where jobs put their result tables: the session's catalog, over fresh folders of the shared work folder."""
    return ResultStore(spark, location_root=new_work_path(spark, "results"))


# ---- the action log -------------------------------------------------------

def visit_action_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return act.load_visit_actions(spark, t.actions, TYPED_ACTIONS_TABLE, new_work_path(spark, "tables"))


def action_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.action_kinds(_t(spark, tables_dir).actions)


def action_id_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.action_id_lists(_t(spark, tables_dir).actions)


def actions_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return act.actions_with_users(t.actions, t.users)


def actions_with_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return act.actions_with_cities(t.actions, t.cities)


# ---- tasks and cohorts ----------------------------------------------------

def task_condition_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_task_conditions(_t(spark, tables_dir).tasks)


def task_condition_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tasks whose condition JSON or fields are malformed, with the reason."""
    return rejected_task_conditions(_t(spark, tables_dir).tasks)


def visit_action_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw action rows whose load day or action time is not a valid date or time."""
    return act.typed_actions(_t(spark, tables_dir).actions)[1]


def cohort_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return coh.cohort_actions(t.actions, t.users, t.tasks)


def condition_filtered_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return coh.condition_filtered_actions(t.actions, t.users, t.tasks)


# ---- categories -----------------------------------------------------------

def category_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.category_action_counts(_t(spark, tables_dir).actions)


def category_action_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.category_action_pivot(_t(spark, tables_dir).actions)


def category_session_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.category_session_clicks(_t(spark, tables_dir).actions)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's top ten categories, inserted into the emptied result table and read back."""
    t, store = _t(spark, tables_dir), _results(spark)
    store.truncate_insert(cat.top_categories(coh.cohort_actions(t.actions, t.users, t.tasks)), CATEGORY_TABLE)
    return store.read(CATEGORY_TABLE)


def top_category_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten sessions of each task's top categories, inserted into the emptied result table and read back."""
    t, store = _t(spark, tables_dir), _results(spark)
    cohort = coh.cohort_actions(t.actions, t.users, t.tasks)
    # The few top categories are found first, so only clicks on them are counted and shuffled by session.
    categories = materialize(cat.top_categories(cohort), "top_categories")
    store.truncate_insert(cat.top_category_sessions(cohort, categories), SESSION_TABLE)
    return store.read(SESSION_TABLE)


# ---- page flow ------------------------------------------------------------

def session_page_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.session_page_jumps(_t(spark, tables_dir).actions)


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: its user, first and last action time, and action, page and kind counts."""
    return sessions.session_stats(_t(spark, tables_dir).actions)


def page_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.page_visit_counts(_t(spark, tables_dir).actions)


def page_jump_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.page_jump_counts(_t(spark, tables_dir).actions)


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each task's conversion rates; their percent texts are inserted into the emptied result table."""
    t = _t(spark, tables_dir)
    cohort = coh.cohort_actions(t.actions, t.users, t.tasks)
    rates = materialize(conv.page_conversion(cohort, parse_task_conditions(t.tasks)), "page_conversion")
    _results(spark).truncate_insert(conversion_result(rates), CONVERSION_TABLE)
    return rates


# ---- visitors and journeys --------------------------------------------------

def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, sessions and visitors per day, area and city, with subtotals."""
    t = _t(spark, tables_dir)
    return audience.traffic_report(t.actions, t.cities)


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on each day, how many are active again on each later day."""
    return audience.user_retention(_t(spark, tables_dir).actions)


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and category, sessions that clicked, then ordered, then paid."""
    t = _t(spark, tables_dir)
    return journeys.purchase_funnel(coh.cohort_actions(t.actions, t.users, t.tasks))


def search_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each search phrase leads to a click."""
    return journeys.search_click_through(_t(spark, tables_dir).actions)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every user to see next."""
    return recommendations.product_recommendations(_t(spark, tables_dir).actions)


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's measures and the group of similar users they belong to."""
    return segments.user_segments(_t(spark, tables_dir).actions)


def _follow_load_days(spark: SparkSession, tables_dir: str, report: VisitorSummaries | OrdersAfterClicks) -> None:
    """Give a report the action log as a stream, one load day after another."""
    folder = new_work_path(spark, "load_days")
    if files_per_day := cut_by_load_day(_t(spark, tables_dir).actions, folder):
        report.start(load_day_stream(spark, folder, files_per_day), {"availableNow": True}).awaitTermination()


def visitors_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors over any span of days, from the stored daily summaries."""
    summaries = VisitorSummaries(spark, new_work_path(spark, "visitors_by_span"))
    _follow_load_days(spark, tables_dir, summaries)
    return summaries.spans()


def orders_after_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product clicks soon followed by an order of that product, from the table a stream keeps them in."""
    report = OrdersAfterClicks(spark, new_work_path(spark, "orders_after_clicks"))
    _follow_load_days(spark, tables_dir, report)
    return report.found()


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that keep being ordered together."""
    return baskets.products_bought_together(_t(spark, tables_dir).actions)


# ---- areas ----------------------------------------------------------------

def area_product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return areas.area_product_clicks(t.actions, t.cities)


def area_product_city_remark(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return areas.area_product_city_remark(t.actions, t.cities)


def area_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top products of each area, written to a result table that replaces the last one, and read back."""
    t, store = _t(spark, tables_dir), _results(spark)
    store.replace(areas.area_top_products(t.actions, t.cities), AREA_TABLE)
    return store.read(AREA_TABLE)


def area_top_products_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named top products of each area, written to a result table that replaces the last one, and read back."""
    t, store = _t(spark, tables_dir), _results(spark)
    store.replace(areas.area_top_products_named(t.actions, t.cities, t.products), NAMED_AREA_TABLE)
    return store.read(NAMED_AREA_TABLE)


def offline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ResultStore(spark, location_root=new_work_path(spark, "report"))
    return run_offline_report(spark, _t(spark, tables_dir), store)


# ---- ad clicks --------------------------------------------------------------

# Click logs that have been cut by arrival, and applications that have replayed them with the statistics each has run.
_cut_logs: dict[tuple, tuple[str, int]] = {}
_replayed: dict[tuple, tuple[AdStreamApp, set[str]]] = {}


def _cut_log(spark: SparkSession, tables_dir: str) -> tuple[tuple, DataFrame]:
    """The folder's click log as a stream in arrival order, with what tells it from other logs."""
    t = _t(spark, tables_dir)
    stamp = t.ads_log_files.agg(F.count("*"), F.max("_metadata.file_modification_time")).first()
    log = (spark.sparkContext.applicationId, tables_dir, *stamp)
    if log not in _cut_logs:
        folder = new_work_path(spark, "ads_log")
        _cut_logs[log] = folder, cut_by_arrival(t.ads_log, folder)
    folder, files = _cut_logs[log]
    return log, ads_log_stream(spark, folder, max_files_per_trigger=files_per_trigger(files))


def _stream(spark: SparkSession, tables_dir: str, *statistics: str, threshold: int = ads.DEFAULT_THRESHOLD,
            window_ms: int = ads.DEFAULT_WINDOW_MS, slide_ms: int = ads.DEFAULT_SLIDE_MS) -> AdStreamApp:
    """The streaming application, brought up to date with the folder's click log, with the named statistics.

    The log is cut by arrival into files and replayed a few files at a time
    through the gate, against a shared blacklist that starts with the users
    listed in the folder. Jobs on one log read the stores of one application:
    a query that has seen the whole log isn't run again.
    """
    source, log = _cut_log(spark, tables_dir)
    key = (*source, threshold, window_ms, slide_ms)
    if key not in _replayed:
        root = new_work_path(spark, "ad_stream")
        app = AdStreamApp(spark, root, threshold=threshold, window_ms=window_ms, slide_ms=slide_ms)
        app.blacklist.add(_t(spark, tables_dir).blacklist.select("user_id"))
        _replayed[key] = (app, set())
    app, done = _replayed[key]
    now = {"availableNow": True}
    if "ad_clicks" in statistics:
        queries = [] if "ad_clicks" in done else app.start_parser(log, now)
    else:
        queries = [] if "gate" in done else app.start_gate(log, now)
        done.add("gate")
    for q in queries:
        q.awaitTermination()
    missing = [name for name in statistics if name not in done and name != "ad_clicks"]
    if missing:
        files = files_per_trigger(len(app.gate.output().inputFiles()), FILES_PER_REPLAY_TRIGGER)
        for q in app.start_statistics(now, missing, max_files_per_trigger=files):
            q.awaitTermination()
    done.update(statistics)
    return app


def _accepted(spark: SparkSession, tables_dir: str, threshold: int) -> DataFrame:
    return _stream(spark, tables_dir, threshold=threshold).accepted_clicks()


def ad_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of the click log as typed clicks, written by the parser's stream and read back."""
    return _stream(spark, tables_dir, "ad_clicks").clicks()


def ad_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log lines that do not parse: what the parser's stream put aside, written to the quarantine table and read back."""
    store = _results(spark)
    store.replace(_stream(spark, tables_dir, "ad_clicks").rejects(), REJECTED_LINES_TABLE)
    return store.read(REJECTED_LINES_TABLE)


def ad_click_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined click-log lines per arrival day and reason."""
    return ads.ad_log_rejects_by_reason(ads.ad_log_rejects(_t(spark, tables_dir).ads_log))


def ad_click_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed clicks as lines again, published to a new text folder of the shared work folder."""
    lines = ads.click_lines(ads.parse_ad_log(_t(spark, tables_dir).ads_log, keep_millis=True))
    write_lines(lines, "value", new_work_path(spark, "click_lines"))
    return lines


def click_blacklist(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The shared blacklist after the whole log: users listed beforehand and those the stream has banned."""
    return _stream(spark, tables_dir, threshold=threshold).blacklist.users()


def accepted_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Clicks that the gate let pass."""
    return _accepted(spark, tables_dir, threshold)


def blocked_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Clicks that the gate dropped, with the reason."""
    return _stream(spark, tables_dir, threshold=threshold).blocked_clicks()


def user_ad_daily_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Running totals per day, user and ad, from their store."""
    return _stream(spark, tables_dir, "user_ad_daily_clicks", threshold=threshold).user_daily_totals()


def daily_ad_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Running totals per day, area, city and ad, from their store."""
    return _stream(spark, tables_dir, "daily_ad_clicks", threshold=threshold).daily_totals()


def area_ad_daily_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The running totals summed over cities."""
    return ads.area_ad_daily_clicks(daily_ad_clicks(spark, tables_dir, threshold))


def area_top_ads(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The top ads of every day and area, re-ranked whenever their totals changed."""
    return _stream(spark, tables_dir, "daily_ad_clicks", threshold=threshold).top_ads()


def area_top_ads_json(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """The stored top ads as JSON."""
    return ads.area_top_ads_json(area_top_ads(spark, tables_dir, threshold))


def ad_minute_clicks(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted clicks per ad and minute."""
    return ads.ad_minute_clicks(_accepted(spark, tables_dir, threshold))


def ad_click_trend(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD,
                   window_ms: int = ads.DEFAULT_WINDOW_MS, slide_ms: int = ads.DEFAULT_SLIDE_MS) -> DataFrame:
    """The trend as the last micro-batch left it."""
    return _stream(spark, tables_dir, "ad_panes", threshold=threshold, window_ms=window_ms, slide_ms=slide_ms).trend()


def ad_click_trend_json(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD,
                        window_ms: int = ads.DEFAULT_WINDOW_MS, slide_ms: int = ads.DEFAULT_SLIDE_MS) -> DataFrame:
    """The stored trend as JSON."""
    return ads.ad_click_trend_json(ad_click_trend(spark, tables_dir, threshold, window_ms, slide_ms))


def ad_window_counts(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD,
                     window_ms: int = ads.DEFAULT_WINDOW_MS, slide_ms: int = ads.DEFAULT_SLIDE_MS) -> DataFrame:
    """Clicks per ad in every sliding window, from the table the stream emits them to."""
    return _stream(spark, tables_dir, "ad_panes", threshold=threshold, window_ms=window_ms, slide_ms=slide_ms).window_counts()


def daily_ad_clicks_watermarked(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Totals of the days that the stream's watermark has closed."""
    return _stream(spark, tables_dir, "daily_ad_clicks_watermarked", threshold=threshold).watermarked_daily()


def ad_stream_app(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Replay the click log through the whole application; returns the daily totals it stored."""
    statistics = ("daily_ad_clicks", "user_ad_daily_clicks", "ad_panes", "daily_ad_clicks_watermarked")
    return _stream(spark, tables_dir, *statistics, threshold=threshold).daily_totals()


def ad_click_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of clicks by one user on one ad, from the table a stream keeps them in."""
    bursts = ClickBursts(spark, new_work_path(spark, "ad_click_bursts"))
    bursts.start(_cut_log(spark, tables_dir)[1], {"availableNow": True}).awaitTermination()
    return bursts.found()


def ad_attribution(spark: SparkSession, tables_dir: str, threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """Per ad, its clicks and the orders credited to it."""
    return attribution.ad_attribution(_t(spark, tables_dir).actions, _accepted(spark, tables_dir, threshold))
