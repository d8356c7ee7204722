"""Orders credited to ads, against a plain search over all clicks of a user."""

import random

from shoplens.plans.attribution import last_clicks


def test_last_clicks_equal_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up events within hours, many of them at the same time; user a has most of them.
    def at():
        return rng.randrange(40) * 400_000_000
    clicks = [(rng.choice("aaab"), at(), i, str(i % 7)) for i in range(300)]
    orders = [(rng.choice("aabc"), at(), i) for i in range(200)]
    found = last_clicks(spark.createDataFrame(orders, "user_id string, at long, id long"),
                        spark.createDataFrame(clicks, "user_id string, at long, log_offset long, ad_id string")).collect()
    want = {i: max(((t, o, ad) for u, t, o, ad in clicks if u == user and t <= time), default=None) for user, time, i in orders}
    assert len(found) == len(orders) and {r.id: r.click and tuple(r.click) for r in found} == want
