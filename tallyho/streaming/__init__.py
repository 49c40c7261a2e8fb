"""Structured Streaming versions of the jobs: per-batch summaries and the scoreboard."""

from tallyho.streaming.minutes import (
    finish_score_table, latest_rows, start_score_table, team_panes_table, team_totals_table, user_updates_table,
)
from tallyho.streaming.per_batch import (
    batch_json_summary, batch_json_summary_sql, batch_top_words, batch_word_counts, json_summary_inferred, run_per_batch,
)
from tallyho.streaming.scoreboard import (
    distinct_messages, parsed_events, rejected_events, start_distinct_messages, start_events, start_rejects,
    start_user_totals, user_totals,
)

__all__ = [
    "batch_json_summary", "batch_json_summary_sql", "batch_top_words",
    "batch_word_counts", "distinct_messages", "finish_score_table", "json_summary_inferred", "latest_rows", "parsed_events",
    "rejected_events", "run_per_batch", "start_distinct_messages", "start_events", "start_rejects",
    "start_score_table", "start_user_totals", "team_panes_table", "team_totals_table", "user_totals",
    "user_updates_table",
]
