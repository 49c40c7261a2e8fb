"""Physical plans of the batch jobs stay JVM-side, prune columns and avoid pairwise joins."""

from __future__ import annotations

import re

import pytest

from tallyho.plans import jsonstream, scoreboard, segments, textstream

JOBS = {
    "segment_users_drop_bad": segments.segment_users_drop_bad,
    "segment_overlap": segments.segment_overlap,
    "users_without_segment": segments.users_without_segment,
    "team_window_totals": scoreboard.team_window_totals,
    "team_score_panes_backfill": scoreboard.team_score_panes_backfill,
    "user_leaderboard": scoreboard.user_leaderboard,
    "user_team_switches": scoreboard.user_team_switches,
    "word_counts_total": textstream.word_counts_total,
    "stream_top_words": textstream.stream_top_words,
    "stream_json_summary": jsonstream.stream_json_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    plan = JOBS[name](spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name}: {forbidden}"
    if name != "user_team_switches":  # the earliest team is a string-valued min_by, sort-based by nature
        assert "SortAggregate" not in plan, f"{name}: sort-based aggregate"
    # Window sums are read from a table that the job has just written, and needs whole.
    scans = "\n".join(line for line in plan.splitlines() if "FileScan" in line and "window-sums" not in line)
    for schema in re.findall(r"ReadSchema: struct<([^>\n]*)", scans):
        # user_histories scans read user_id and action_history only; message scans never read
        # more than the four message columns; line scans never read line_offset unless needed.
        assert schema.count(":") <= 5, f"{name}: wide scan {schema}"


def test_user_totals_scan_skips_unused_columns(spark, data_root):
    plan = scoreboard.user_leaderboard(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all("publish_time" not in s for s in scans)
