"""Reports about shoppers: baskets, segments, visitors of spans of days, and orders that follow clicks."""

import os
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from shoplens import jobs
from shoplens.plans.baskets import products_bought_together
from shoplens.streaming.load_days import OrdersAfterClicks, VISITORS_BY_SPAN_SQL, cut_by_load_day, load_day_stream

from oracle import duck


def test_a_basket_with_very_many_products(spark):
    """Made-up orders: one holds 3,000 products, most of them sold only then."""
    lists = [",".join(map(str, range(3000)))] + [" 7, 5,5,x,", "5,7", "5,7,", "9", "", None]
    found = products_bought_together(spark.createDataFrame([(v,) for v in lists], "order_product_ids string")).collect()
    assert [(r.product_a, r.product_b, r.pair_count, r.a_to_b, r.b_to_a) for r in found] == [(5, 7, 4, 1.0, 1.0)]
    assert found[0].lift == pytest.approx(4 * 5 / 16)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_segments_hold_similar_users(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    users = jobs.user_segments(spark, folder).toPandas()
    again = jobs.user_segments(spark, folder).toPandas()
    assert dict(zip(users.user_id, users.segment)) == dict(zip(again.user_id, again.segment))
    assert len(users) == duck(folder).execute("select count(distinct user_id) from user_visit_action").fetchone()[0]
    x = np.log1p(users[["sessions", "clicks", "orders", "pays"]].to_numpy(float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    assert set(users.segment) == set(range(5))
    means = np.stack([x[users.segment == i].mean(axis=0) for i in range(5)])
    far = ((x[:, None] - means) ** 2).sum(axis=2)
    assert (far[range(len(x)), users.segment] <= far.min(axis=1) + 1e-9).mean() >= 0.95
    assert far[range(len(x)), users.segment].sum() <= 0.4 * (x ** 2).sum()


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_visitors_of_spans_are_nearly_exact(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    want = {(a, b): n for a, b, n in duck(folder).execute(VISITORS_BY_SPAN_SQL).fetchall()}
    found = {(r.first_day, r.last_day): r.visitors for r in jobs.visitors_by_span(spark, folder).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[span] - n) <= max(1, 0.03 * n) for span, n in want.items())


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_recommendations_are_new_to_the_user_and_hit_like_the_most_clicked(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    clicks = duck(folder).execute("""select user_id u, click_product_id p, cast(action_time as timestamp) < '2026-05-10' early
                                     from user_visit_action where click_product_id <> -1""").fetchall()
    seen, later, n = {}, set(), Counter(p for _, p, early in clicks if early)
    for u, p, early in clicks:
        if early:
            seen.setdefault(u, set()).add(p)
        else:
            later.add((u, p))
    found = {}
    for r in jobs.product_recommendations(spark, folder).collect():
        found.setdefault(r.user_id, {})[r.rank] = r.product_id
    assert found.keys() == {u for u in seen if len(seen[u]) < len(n)}
    for u, picks in found.items():
        assert sorted(picks) == list(range(1, min(10, len(n) - len(seen[u])) + 1)) and len(set(picks.values())) == len(picks)
        assert not seen[u] & set(picks.values()) and set(picks.values()) <= n.keys()
    best = [p for p, _ in n.most_common()]
    baseline = sum((u, p) in later for u in seen for p in islice((p for p in best if p not in seen[u]), 10))
    assert sum((u, p) in later for u, picks in found.items() for p in picks.values()) >= 0.9 * baseline


def test_an_earlier_order_that_is_loaded_late_replaces_the_later_one(spark, tmp_path):
    """Made-up actions of one shopper around midnight."""
    def day(date, *actions):
        return spark.createDataFrame([(date, 1, t, p, o) for t, p, o in actions],
                                     "date string, user_id long, action_time string, click_product_id long, order_product_ids string")

    report = OrdersAfterClicks(spark, str(tmp_path))
    days = [day("2026-05-04", ("2026-05-04 23:50:00", 7, None), ("2026-05-04 23:59:00", None, "8, 7"), ("2026-05-04 10:00:00", 7, None)),
            day("2026-05-05", ("2026-05-04 23:55:00", None, "7"), ("2026-05-05 00:05:00", None, "7"), ("2026-05-04 23:58:00", 8, None),
                ("2026-05-03 09:00:00", 9, None), ("2026-05-03 09:01:00", None, "9"))]
    for version, rows in enumerate(days):
        for _ in range(2):  # a repeated load day changes nothing
            report.add(rows, version)
    found = {(r.product_id, f"{r.click_time:%H:%M}", f"{r.order_time:%H:%M}") for r in report.found().collect()}
    # The evening's order of product 8 was forgotten at midnight only if nothing could match it any more.
    assert (7, "23:50", "23:55") in found and not any(p == 9 for p, _, _ in found)
    assert (8, "23:58", "23:59") in found and report.found().count() == 2


def test_a_large_load_day_is_cut_into_files_and_stays_one_micro_batch(spark, data_dir, tmp_path):
    actions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "user_visit_action.parquet"))
    small = actions.limit(1).selectExpr("'2026-05-20' as date", *[c for c in actions.columns if c != "date"])
    log, folder, seen = actions.unionByName(small), str(tmp_path / "days"), []
    files = cut_by_load_day(log, folder, max_rows=300)
    assert files > 1
    query = (load_day_stream(spark, folder, files).writeStream
             .foreachBatch(lambda rows, _: seen.append(sorted(tuple(r) for r in rows.groupBy("date").count().collect())))
             .option("checkpointLocation", str(tmp_path / "seen")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert seen == [[tuple(r)] for r in log.groupBy("date").count().orderBy("date").collect()]
