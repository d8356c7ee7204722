"""Properties every run must have, whatever the input order or the number of partitions.

- Results do not depend on how the input rows are ordered or partitioned, nor on the shuffle width.
- Conversion rates lie in (0, 1]; the daily totals add up to the accepted clicks.
- The blacklist only grows: bans found on an earlier part of the log stand, unchanged, on the whole log.
"""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import ads
from shoplens.sources.tables import ShopTables

THRESHOLD = 3


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _reshuffled(df, n, seed):
    """The same rows, hash-spread over n partitions by all columns and a seed, in another order within each."""
    cols = [F.col(c) for c in df.columns]
    return df.repartition(n, F.xxhash64(*cols, F.lit(seed))).sortWithinPartitions(F.xxhash64(*cols, F.lit(seed + 1)))


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return ShopTables(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def sf001(spark, data_dir):
    return ShopTables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("n,seed", [(1, 3), (9, 4)])
def test_ad_results_ignore_input_order_and_partitions(odd, n, seed):
    def results(log, listed):
        accepted = ads.accepted_clicks(ads.parse_ad_log(log), listed, THRESHOLD)
        return [ads.click_blacklist(ads.parse_ad_log(log), listed, THRESHOLD), accepted,
                ads.daily_ad_clicks(accepted)]

    want = [_multiset(df) for df in results(odd.ads_log, odd.blacklist)]
    got = [_multiset(df) for df in results(_reshuffled(odd.ads_log, n, seed), _reshuffled(odd.blacklist, n, seed))]
    assert got == want


@pytest.mark.parametrize("threshold", [THRESHOLD, 100_000])
def test_daily_totals_add_up_to_the_accepted_clicks(sf001, threshold):
    accepted = ads.accepted_clicks(ads.parse_ad_log(sf001.ads_log), sf001.blacklist, threshold)
    total = ads.daily_ad_clicks(accepted).agg(F.sum("click_count")).first()[0]
    assert total == accepted.count() > 0
    per_area = ads.area_ad_daily_clicks(ads.daily_ad_clicks(accepted)).agg(F.sum("click_count")).first()[0]
    assert per_area == total


def test_blacklist_only_grows(sf001):
    log = sf001.ads_log
    middle = log.select(F.percentile_approx(F.unix_micros("arrival_time"), 0.5)).first()[0]
    earlier = log.where(F.unix_micros("arrival_time") < middle)
    partial = _multiset(ads.click_blacklist(ads.parse_ad_log(earlier), sf001.blacklist, THRESHOLD))
    whole = _multiset(ads.click_blacklist(ads.parse_ad_log(log), sf001.blacklist, THRESHOLD))
    assert len(partial) > len(sf001.blacklist.select("user_id").distinct().collect())
    assert set(partial) <= set(whole)
