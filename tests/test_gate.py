"""The blacklist gate against a brute-force, click-by-click replay."""

import datetime as dt
import random

import pytest

from shoplens.sources.sinks import SharedBlacklist
from shoplens.streaming.gate import ClickGate

SCHEMA = ("log_offset long, arrival_time timestamp, ts timestamp, area string, city string, user_id string, ad_id string, "
          "day date, batch_id long")


def _clicks(n, seed, batches=30):
    """Clicks of a few users, one of whom makes half of them; some have no event day."""
    rng = random.Random(seed)
    days = [dt.date(2026, 5, 4), dt.date(2026, 5, 5), None]
    return [(i, None, None, "north", "c1", rng.choice(["7", "7", "7", "8", "9", None]), str(rng.randrange(3)), rng.choice(days),
             rng.randrange(batches)) for i in range(n)]


def _brute_force(clicks, threshold, listed=()):
    """Walk the batches in order, counting per (user, day, ad); a batch that reaches the threshold passes whole."""
    counts, bans, kinds = {}, {}, {}
    for batch in sorted({c[8] for c in clicks}):
        rows = [c for c in clicks if c[8] == batch]
        for c in rows:
            kinds[c[0]] = "listed" if c[5] in listed else "banned" if c[5] in bans else None
        for c in rows:
            if kinds[c[0]] is None:
                key = c[5], c[7], c[6]
                counts[key] = counts.get(key, 0) + 1
        for (user, _, _), n in counts.items():
            if n >= threshold and user is not None:
                bans.setdefault(user, batch + 1)
    return kinds, bans


@pytest.mark.parametrize("threshold,cuts,listed", [(4, [30], ()), (9, [5, 30], ()), (12, [11, 12, 22, 30], ("8",)), (1000, [9, 30], ("7",))])
def test_gate_equals_click_by_click_replay(spark, tmp_path, threshold, cuts, listed):
    clicks = _clicks(240, threshold)
    blacklist = SharedBlacklist(spark, str(tmp_path / "blacklist"))
    blacklist.add(spark.createDataFrame([(u,) for u in [*listed, None]], "user_id string"))
    gate, rows = ClickGate(spark, str(tmp_path / "gate"), blacklist, threshold), spark.createDataFrame(clicks, SCHEMA)
    for version, (low, high) in enumerate(zip([0, *cuts], cuts)):
        for _ in range(2):  # a repeated micro-batch changes nothing
            gate.judge(rows.where(f"batch_id >= {low} and batch_id < {high}"), version)
    kinds, bans = _brute_force(clicks, threshold, listed)
    assert {r.log_offset: r.reason for r in gate.output().collect()} == kinds and gate.output().count() == len(clicks)
    assert {r.user_id: r.ban_batch for r in blacklist.users().collect()} == bans | dict.fromkeys(listed)


def test_a_stop_before_clicks_are_published_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    clicks = _clicks(200, 3)
    gate = ClickGate(spark, str(tmp_path / "gate"), SharedBlacklist(spark, str(tmp_path / "blacklist")), 6)
    rows = spark.createDataFrame(clicks, SCHEMA)
    gate.judge(rows.where("batch_id < 8"), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr("shoplens.streaming.gate.publish_folder", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gate.judge(rows.where("batch_id >= 8"), 1)
    gate.judge(rows.where("batch_id >= 8"), 1)
    kinds, bans = _brute_force(clicks, 6)
    assert {r.log_offset: r.reason for r in gate.output().collect()} == kinds
    assert {r.user_id: r.ban_batch for r in gate.blacklist.users().collect()} == bans


def test_counts_of_a_micro_batch_do_not_repeat_what_is_stored(spark, tmp_path):
    """What a micro-batch stores follows its own clicks, however many the users had before."""
    gate = ClickGate(spark, str(tmp_path / "gate"), SharedBlacklist(spark, str(tmp_path / "blacklist")), 1000)
    rows = spark.createDataFrame(_clicks(300, 5), SCHEMA)
    for version in range(3):
        gate.judge(rows.where(f"batch_id >= {version * 10} and batch_id < {version * 10 + 10}"), version)
    stored = spark.read.parquet(str(tmp_path / "gate-counts" / "since-000000000000"))
    assert {r.version: r.n for r in stored.groupBy("version").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n").collect()} == {
        v: rows.where(f"floor(batch_id / 10) = {v}").count() for v in range(3)}
