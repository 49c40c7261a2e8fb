"""Play sessions of scripted players."""

from __future__ import annotations

import datetime as dt

from tallyho.operators.sessions import play_sessions

START = dt.datetime(2026, 3, 2, 0, 5)


def test_half_an_hour_without_a_message_ends_a_session(spark):
    # Made-up messages: seconds after the start, per player.
    seconds = {"ann": [0, 1_799.999, 3_599.999, 5_399.998], "bob": [86_000, 0, 1_800], "": [5]}
    rows = [(f"{user}{s}", user, i + 1, START + dt.timedelta(seconds=s)) for user, times in seconds.items() for i, s in enumerate(times)]
    rows += rows[:2]  # delivered twice
    found = play_sessions(spark.createDataFrame(rows, "message_id STRING, user STRING, score INT, event_time TIMESTAMP")).collect()
    sessions = sorted((r.user, (r.session_start - START).total_seconds(), (r.session_end - START).total_seconds(), r.messages, r.total_score)
                      for r in found)
    assert sessions == [("", 5, 5, 1, 1), ("ann", 0, 1_799.999, 2, 3), ("ann", 3_599.999, 5_399.998, 2, 7),
                        ("bob", 0, 0, 1, 2), ("bob", 1_800, 1_800, 1, 3), ("bob", 86_000, 86_000, 1, 1)]
