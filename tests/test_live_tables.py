"""Live score tables: the portions that a stream arrives in must not matter."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyho.operators import scores
from tallyho.plans import live as live_plans
from tallyho.plans import scoreboard
from tallyho.streaming import minutes
from tallyho.streaming import scoreboard as live

from compare import rows_of_spark
from test_streams import MESSAGE_SCHEMA, write_batches


def messages(data_root):
    """Messages in the order in which they arrived, with copies up to ten minutes after the first."""
    rows = pq.read_table(f"{data_root}/sf0.01/score_messages.parquet", columns=MESSAGE_SCHEMA.names).to_pylist()
    return [{**row, "publish_time": row["publish_time"].replace(tzinfo=dt.timezone.utc)} for row in rows]


def run(spark, base, parts, table):
    """The table's log over a folder of ``parts`` files, stopped half way and started again."""
    def stream():
        return live.parsed_events(live_plans._table_stream(spark, base, "score_messages"))

    half = (len(parts) + 1) // 2
    for done in (half, len(parts)):
        write_batches(f"{base}/score_messages.parquet", parts[:done], MESSAGE_SCHEMA)
        query = minutes.start_score_table(stream(), table, f"{base}/rows", f"{base}/checkpoint", available_now=True)
        assert query.awaitTermination(240)
    minutes.finish_score_table(stream(), table, f"{base}/rows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/rows")


def test_final_windows_are_reported_once(spark, data_root, scratch):
    rows = messages(data_root)
    log = run(spark, f"{scratch}/final", [rows[:9000], rows[9000:]], minutes.team_totals_table(120, 0, only_final=True))
    assert rows_of_spark(log.select("team", "window_start", "total_score", "messages")) == rows_of_spark(
        scoreboard.team_window_totals_final_only(spark, f"{data_root}/sf0.01"))


def test_panes_without_delays_equal_the_replayed_log(spark, data_root, scratch):
    rows = messages(data_root)
    parts = [rows[:len(rows) // 3], rows[len(rows) // 3:]]
    log = run(spark, f"{scratch}/panes", parts, minutes.team_panes_table(early_minutes=0, late_minutes=0))
    found = log.select("team", "window_start", "pane_index", "timing", "total_score", F.col("emitted_at").alias("batch_minute"))
    assert rows_of_spark(found) == rows_of_spark(scoreboard.team_score_panes_backfill(spark, f"{data_root}/sf0.01"))


def test_messages_in_any_order_give_exact_totals(spark, data_root):
    found = live_plans.team_window_totals_stream(spark, f"{data_root}/odd").drop("last_update")
    assert rows_of_spark(found) == rows_of_spark(scoreboard.team_window_totals(spark, f"{data_root}/odd"))


def test_last_rows_of_the_held_logs_are_the_final_totals(spark, data_root):
    base = f"{data_root}/odd"
    users = live_plans.user_score_updates(spark, base).groupBy("user").agg(F.max_by(F.struct("total_score", "messages"), "emitted_at").alias("l"))
    assert rows_of_spark(users.select("user", "l.*")) == rows_of_spark(scoreboard.user_running_totals(spark, base).drop("processing_time"))
    panes = live_plans.team_score_panes_live(spark, base).groupBy("team", "window_start").agg(F.max_by("total_score", "pane_index").alias("total_score"))
    assert rows_of_spark(panes) == rows_of_spark(scoreboard.team_window_totals(spark, base).drop("messages"))


def test_a_user_is_reported_an_hour_after_the_first_unreported_message():
    # (minute, score, messages) of a made-up player over three hours
    sums = [(0, 5, 1), (30, 2, 2), (60, 1, 1), (119, 1, 1), (200, -4, 1)]
    out, state = minutes.user_steps(0, 0, None, iter(sums), 60, 210)
    assert out == [(60, 7, 3), (120, 9, 5)] and state == (5, 6, 260)
    assert minutes.user_steps(*state, iter([]), 60, math.inf) == ([(260, 5, 6)], (5, 6, None))


def test_panes_are_held_labelled_and_closed():
    # A window that ends when minute 60 begins and closes at minute 180.
    sums = [(1, 3, 1), (4, 1, 1), (6, 2, 1), (58, 1, 1), (70, 5, 1), (75, 1, 1), (175, 1, 1), (180, 100, 1)]
    out, state = minutes.pane_steps(None, False, None, 0, iter(sums), 60, 180, 5, 10, 200)
    assert out == [(0, "EARLY", 4, 6), (1, "EARLY", 6, 11), (2, "ON_TIME", 7, 60), (3, "LATE", 13, 80), (4, "LATE", 14, 180)] and state is None
    late, state = minutes.pane_steps(None, False, None, 0, iter([(61, 1, 1)]), 60, math.inf, 5, 10, 65)
    assert late == [] and state == (1, True, 71, 0)
    assert minutes.pane_steps(*state, iter([]), 66, math.inf, 5, 10, 90)[0] == [(0, "LATE", 1, 71)]


@pytest.mark.parametrize("query, name", [("ingest_score_topic", "topic_records"), ("scoreboard", "score_messages")])
def test_portions_follow_the_size_of_a_table_and_not_its_files(spark, data_root, scratch, monkeypatch, query, name):
    table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
    base = tempfile.mkdtemp(dir=scratch)
    os.makedirs(f"{base}/{name}.parquet")
    for i in range(3):  # a third of the rows each
        pq.write_table(table.take(list(range(i, len(table), 3))), f"{base}/{name}.parquet/part-{i}.parquet")
    portions, drain = [], live_plans._drain

    def counted(*running):
        drain(*running)
        portions.append(sum(progress["numInputRows"] > 0 for progress in running[0].recentProgress))

    monkeypatch.setattr(live_plans, "_drain", counted)
    found = []
    for size, expected in ((live_plans.PORTION, 1), (1, 3)):
        monkeypatch.setattr(live_plans, "PORTION", size)
        portions.clear()
        found.append(rows_of_spark(getattr(live_plans, query)(spark, base).drop("processing_time", "batch_id")))
        assert portions[0] == expected
    assert found[0] and found[0] == found[1]
