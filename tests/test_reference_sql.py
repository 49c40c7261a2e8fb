"""Every query with a reference SQL statement returns exactly what the SQL states.

Runs on sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tallyho.plans import jsonstream, jsonstream_sql, live, scoreboard, scoreboard_sql, segments, segments_sql
from tallyho.plans import textstream, textstream_sql

from compare import assert_same
from conftest import duck_views

CASES = {
    "load_user_histories": (segments.load_user_histories, segments_sql.LOAD_USER_HISTORIES_SQL),
    "load_segment_rules": (segments.load_segment_rules, segments_sql.LOAD_SEGMENT_RULES_SQL),
    "validate_segment_rules": (segments.validate_segment_rules, segments_sql.VALIDATE_SEGMENT_RULES_SQL),
    "history_decode_rejects": (segments.history_decode_rejects, segments_sql.HISTORY_DECODE_REJECTS_SQL),
    "history_action_counts": (segments.history_action_counts, segments_sql.HISTORY_ACTION_COUNTS_SQL),
    "decode_histories": (segments.decode_histories, segments_sql.DECODE_HISTORIES_SQL),
    "segment_users": (segments.segment_users, segments_sql.SEGMENT_USERS_SQL),
    "segment_users_drop_bad": (segments.segment_users_drop_bad, segments_sql.SEGMENT_USERS_DROP_BAD_SQL),
    "segment_users_for_unit": (segments.segment_users_for_unit, segments_sql.SEGMENT_USERS_FOR_UNIT_SQL),
    "segment_users_merged_histories": (segments.segment_users_merged_histories,
                                       segments_sql.SEGMENT_USERS_MERGED_HISTORIES_SQL),
    "segment_match_details": (segments.segment_match_details, segments_sql.SEGMENT_MATCH_DETAILS_SQL),
    "segment_memberships_distinct": (segments.segment_memberships_distinct,
                                     segments_sql.SEGMENT_MEMBERSHIPS_DISTINCT_SQL),
    "segment_membership_changes": (segments.segment_membership_changes, segments_sql.SEGMENT_MEMBERSHIP_CHANGES_SQL),
    "segment_sizes": (segments.segment_sizes, segments_sql.SEGMENT_SIZES_SQL),
    "segment_overlap": (segments.segment_overlap, segments_sql.SEGMENT_OVERLAP_SQL),
    "segment_unit_coverage": (segments.segment_unit_coverage, segments_sql.SEGMENT_UNIT_COVERAGE_SQL),
    "unmatched_segments": (segments.unmatched_segments, segments_sql.UNMATCHED_SEGMENTS_SQL),
    "users_without_segment": (segments.users_without_segment, segments_sql.USERS_WITHOUT_SEGMENT_SQL),
    "action_usage_profile": (segments.action_usage_profile, segments_sql.ACTION_USAGE_PROFILE_SQL),
    "parse_score_messages": (scoreboard.parse_score_messages, scoreboard_sql.PARSE_SCORE_MESSAGES_SQL),
    "score_message_rejects": (scoreboard.score_message_rejects, scoreboard_sql.SCORE_MESSAGE_REJECTS_SQL),
    "score_reject_summary": (scoreboard.score_reject_summary, scoreboard_sql.SCORE_REJECT_SUMMARY_SQL),
    "dedup_score_messages": (scoreboard.dedup_score_messages, scoreboard_sql.DEDUP_SCORE_MESSAGES_SQL),
    "redelivered_messages": (scoreboard.redelivered_messages, scoreboard_sql.REDELIVERED_MESSAGES_SQL),
    "event_time_mismatch": (scoreboard.event_time_mismatch, scoreboard_sql.EVENT_TIME_MISMATCH_SQL),
    "event_delay_profile": (scoreboard.event_delay_profile, scoreboard_sql.EVENT_DELAY_PROFILE_SQL),
    "team_window_totals": (scoreboard.team_window_totals, scoreboard_sql.TEAM_WINDOW_TOTALS_SQL),
    "team_window_totals_final_only": (scoreboard.team_window_totals_final_only,
                                      scoreboard_sql.TEAM_WINDOW_TOTALS_FINAL_ONLY_SQL),
    "team_window_totals_short": (scoreboard.team_window_totals_short, scoreboard_sql.TEAM_WINDOW_TOTALS_SHORT_SQL),
    "team_score_panes_backfill": (scoreboard.team_score_panes_backfill,
                                  scoreboard_sql.TEAM_SCORE_PANES_BACKFILL_SQL),
    "late_score_drops": (scoreboard.late_score_drops, scoreboard_sql.LATE_SCORE_DROPS_SQL),
    "team_window_reconciliation": (scoreboard.team_window_reconciliation,
                                   scoreboard_sql.TEAM_WINDOW_RECONCILIATION_SQL),
    "fair_team_totals": (scoreboard.fair_team_totals, scoreboard_sql.FAIR_TEAM_TOTALS_SQL),
    "top_team_windows": (scoreboard.top_team_windows, scoreboard_sql.TOP_TEAM_WINDOWS_SQL),
    "team_daily_totals_jst": (scoreboard.team_daily_totals_jst, scoreboard_sql.TEAM_DAILY_TOTALS_JST_SQL),
    "team_window_active_users": (scoreboard.team_window_active_users, scoreboard_sql.TEAM_WINDOW_ACTIVE_USERS_SQL),
    "user_leaderboard": (scoreboard.user_leaderboard, scoreboard_sql.USER_LEADERBOARD_SQL),
    "ingest_score_topic": (live.ingest_score_topic, scoreboard_sql.INGEST_SCORE_TOPIC_SQL),
    "player_retention": (scoreboard.player_retention, scoreboard_sql.PLAYER_RETENTION_SQL),
    "trending_words": (live.trending_words, textstream_sql.TRENDING_WORDS_SQL),
    "user_play_sessions": (scoreboard.user_play_sessions, scoreboard_sql.USER_PLAY_SESSIONS_SQL),
    "user_team_switches": (scoreboard.user_team_switches, scoreboard_sql.USER_TEAM_SWITCHES_SQL),
    "tokenize_lines": (textstream.tokenize_lines, textstream_sql.TOKENIZE_LINES_SQL),
    "stream_word_counts": (textstream.stream_word_counts, textstream_sql.STREAM_WORD_COUNTS_SQL),
    "stream_top_words": (textstream.stream_top_words, textstream_sql.STREAM_TOP_WORDS_SQL),
    "word_counts_total": (textstream.word_counts_total, textstream_sql.WORD_COUNTS_TOTAL_SQL),
    "parse_json_lines": (jsonstream.parse_json_lines, jsonstream_sql.PARSE_JSON_LINES_SQL),
    "json_corrupt_lines": (jsonstream.json_corrupt_lines, jsonstream_sql.JSON_CORRUPT_LINES_SQL),
    "stream_json_summary": (jsonstream.stream_json_summary, jsonstream_sql.STREAM_JSON_SUMMARY_SQL),
    "stream_json_summary_sql": (jsonstream.stream_json_summary_sql, jsonstream_sql.STREAM_JSON_SUMMARY_SQL_SQL),
    "json_summary_total": (jsonstream.json_summary_total, jsonstream_sql.JSON_SUMMARY_TOTAL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    query, sql = CASES[name]
    assert_same(query(spark, base), duck_views(base), sql, f"{name}@{scale}")
