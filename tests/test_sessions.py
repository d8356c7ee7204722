"""Next-page pairing with sessions cut into time slices equals a plain per-session sort."""

import random

import pandas as pd
import pytest


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def brute_force_next(rows):
    df = pd.DataFrame(rows, columns=["session_id", "action_time", "page_id"])
    df["_t"] = pd.to_datetime(df["action_time"], errors="coerce")
    df = df.sort_values(["session_id", "_t", "page_id"], na_position="first", kind="stable")
    df["next_page_id"] = df.groupby("session_id")["page_id"].shift(-1)
    return sorted(((s, t, p, None if pd.isna(n) else int(n))
                   for s, t, p, n in df[["session_id", "action_time", "page_id", "next_page_id"]].itertuples(index=False)),
                  key=_key)


def test_session_stats_hand_made(spark):
    from shoplens.plans.sessions import session_stats
    from shoplens.sources.tables import ACTION_SCHEMA

    def row(t, user, session, page, cc=-1, oc=None, pc=None):
        return (t[:10], user, session, page, t, None, cc, -1, oc, None, pc, None, 1)

    rows = [
        row("2026-05-04 10:00:00", 1, "a", 1, cc=3),
        row("2026-05-04 10:00:00", 1, "a", 1, cc=3),            # a repeated row counts twice
        row("2026-05-04 10:05:30", 1, "a", 2, oc="1,2"),
        row("2026-05-04 09:59:59", 1, "a", 2, pc=""),            # an empty payment list is still a payment
        row("2026-05-04 10:20:00", 2, "a", 3),                   # a second user in the same session
        row("not a time         ", 1, "b", 4, cc=5),             # the only row of b has no valid time
        row("2026-05-05 23:59:59", 7, "c", 9, cc=-1),
    ]
    got = {r.session_id: r.asDict() for r in session_stats(spark.createDataFrame(rows, ACTION_SCHEMA)).collect()}
    a, b, c = got["a"], got["b"], got["c"]
    assert (a["user_id"], a["user_count"], a["action_count"], a["page_count"]) == (1, 2, 5, 3)
    assert (a["click_count"], a["order_count"], a["pay_count"]) == (2, 1, 1)
    assert str(a["first_action_time"]) == "2026-05-04 09:59:59" and a["duration_seconds"] == 20 * 60 + 1
    assert b["first_action_time"] is None and b["duration_seconds"] is None and b["click_count"] == 1
    assert (c["action_count"], c["duration_seconds"], c["click_count"]) == (1, 0, 0)
