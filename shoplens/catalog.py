"""The catalog of jobs by name, with the reference SQL that states each result.

``JOBS`` maps a job name to its ``(spark, tables_dir) -> DataFrame`` function.
``REFERENCE_SQL`` maps a job name to DuckDB SQL over the same input tables
(registered as views under their table names) that computes the same rows; it
is the independent statement the tests compare each job with. Jobs whose
result is not a fixed function of the input (the report, the streaming
application, the watermarked totals) have no reference SQL.
"""

from __future__ import annotations

from shoplens import jobs
from shoplens.plans import (
    actions, ads, attribution, audience, baskets, journeys, sessions,
)
from shoplens.streaming import bursts, load_days

JOBS = {
    "visit_action_load": jobs.visit_action_load,
    "action_kinds": jobs.action_kinds,
    "action_id_lists": jobs.action_id_lists,
    "actions_with_users": jobs.actions_with_users,
    "actions_with_cities": jobs.actions_with_cities,
    "task_condition_parse": jobs.task_condition_parse,
    "task_condition_rejects": jobs.task_condition_rejects,
    "visit_action_rejects": jobs.visit_action_rejects,
    "cohort_actions": jobs.cohort_actions,
    "condition_filtered_actions": jobs.condition_filtered_actions,
    "category_action_counts": jobs.category_action_counts,
    "category_action_pivot": jobs.category_action_pivot,
    "category_session_clicks": jobs.category_session_clicks,
    "top_categories": jobs.top_categories,
    "top_category_sessions": jobs.top_category_sessions,
    "session_page_jumps": jobs.session_page_jumps,
    "session_stats": jobs.session_stats,
    "page_visit_counts": jobs.page_visit_counts,
    "page_jump_counts": jobs.page_jump_counts,
    "page_conversion": jobs.page_conversion,
    "area_product_clicks": jobs.area_product_clicks,
    "area_product_city_remark": jobs.area_product_city_remark,
    "area_top_products": jobs.area_top_products,
    "area_top_products_named": jobs.area_top_products_named,
    "traffic_report": jobs.traffic_report,
    "user_retention": jobs.user_retention,
    "purchase_funnel": jobs.purchase_funnel,
    "search_click_through": jobs.search_click_through,
    "offline_report": jobs.offline_report,
    "ad_log_parse": jobs.ad_log_parse,
    "ad_log_rejects": jobs.ad_log_rejects,
    "ad_click_lines": jobs.ad_click_lines,
    "ad_click_rejects_by_reason": jobs.ad_click_rejects_by_reason,
    "click_blacklist": jobs.click_blacklist,
    "accepted_clicks": jobs.accepted_clicks,
    "blocked_clicks": jobs.blocked_clicks,
    "user_ad_daily_clicks": jobs.user_ad_daily_clicks,
    "daily_ad_clicks": jobs.daily_ad_clicks,
    "area_ad_daily_clicks": jobs.area_ad_daily_clicks,
    "area_top_ads": jobs.area_top_ads,
    "area_top_ads_json": jobs.area_top_ads_json,
    "ad_minute_clicks": jobs.ad_minute_clicks,
    "ad_click_trend": jobs.ad_click_trend,
    "ad_click_trend_json": jobs.ad_click_trend_json,
    "ad_window_counts": jobs.ad_window_counts,
    "daily_ad_clicks_watermarked": jobs.daily_ad_clicks_watermarked,
    "ad_stream_app": jobs.ad_stream_app,
    "ad_click_bursts": jobs.ad_click_bursts,
    "ad_attribution": jobs.ad_attribution,
    "products_bought_together": jobs.products_bought_together,
    "user_segments": jobs.user_segments,
    "product_recommendations": jobs.product_recommendations,
    "visitors_by_span": jobs.visitors_by_span,
    "orders_after_clicks": jobs.orders_after_clicks,
}

REFERENCE_SQL = {
    "visit_action_load": actions.VISIT_ACTION_LOAD_SQL,
    "action_kinds": actions.ACTION_KINDS_SQL,
    "action_id_lists": actions.ACTION_ID_LISTS_SQL,
    "actions_with_users": actions.ACTIONS_WITH_USERS_SQL,
    "actions_with_cities": actions.ACTIONS_WITH_CITIES_SQL,
    "visit_action_rejects": actions.VISIT_ACTION_REJECTS_SQL,
    "session_stats": sessions.SESSION_STATS_SQL,
    "traffic_report": audience.TRAFFIC_REPORT_SQL,
    "user_retention": audience.USER_RETENTION_SQL,
    "purchase_funnel": journeys.PURCHASE_FUNNEL_SQL,
    "search_click_through": journeys.SEARCH_CLICK_THROUGH_SQL,
    "ad_log_parse": ads.AD_LOG_PARSE_SQL,
    "ad_log_rejects": ads.AD_LOG_REJECTS_SQL,
    "ad_click_lines": ads.AD_CLICK_LINES_SQL,
    "ad_click_rejects_by_reason": ads.AD_CLICK_REJECTS_BY_REASON_SQL,
    "click_blacklist": ads.click_blacklist_sql(),
    "accepted_clicks": ads.accepted_clicks_sql(),
    "blocked_clicks": ads.blocked_clicks_sql(),
    "user_ad_daily_clicks": ads.user_ad_daily_clicks_sql(),
    "daily_ad_clicks": ads.daily_ad_clicks_sql(),
    "area_ad_daily_clicks": ads.area_ad_daily_clicks_sql(),
    "area_top_ads": ads.area_top_ads_sql(),
    "area_top_ads_json": ads.area_top_ads_json_sql(),
    "ad_minute_clicks": ads.ad_minute_clicks_sql(),
    "ad_click_trend": ads.ad_click_trend_sql(),
    "ad_click_trend_json": ads.ad_click_trend_json_sql(),
    "ad_window_counts": ads.ad_window_counts_sql(),
    "ad_click_bursts": bursts.AD_CLICK_BURSTS_SQL,
    "ad_attribution": attribution.ad_attribution_sql(),
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "orders_after_clicks": load_days.ORDERS_AFTER_CLICKS_SQL,
}
