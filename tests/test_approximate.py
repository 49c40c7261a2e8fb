"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyho.operators import words
from tallyho.plans import scoreboard, segments, textstream
from tallyho.sources.tables import text_lines


def test_segment_reach_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {r.segment_id: (r.unit_id, r.approx_users) for r in segments.approx_segment_reach(spark, base).collect()}
    exact = {r.segment_id: (r.unit_id, r.distinct_users)
             for r in segments.segment_sizes(spark, base).collect() if r.member_rows > 0}
    assert approx.keys() == exact.keys()
    for seg, (unit, n) in exact.items():
        assert approx[seg][0] == unit
        assert abs(approx[seg][1] - n) <= 0.05 * n


def test_team_window_users_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    approx = {(r.team, r.window_start): (r.approx_users, r.messages)
              for r in scoreboard.approx_team_window_users(spark, base).collect()}
    exact = {(r.team, r.window_start): (r.active_users, r.messages)
             for r in scoreboard.team_window_active_users(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, m) in exact.items():
        assert approx[key][1] == m and abs(approx[key][0] - n) <= 0.05 * n


def test_team_score_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    scores = {}
    for r in scoreboard.parse_score_messages(spark, base).select("team", "score").collect():
        scores.setdefault(r.team, []).append(r.score)
    for r in scoreboard.approx_team_score_quantiles(spark, base).collect():
        values = sorted(scores[r.team])
        n = len(values)
        assert r.messages == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_heavy_words_match_exact_counts(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = {r.word: r.est_count for r in textstream.approx_heavy_words(spark, base).collect()}
    exact = {r.word: r["count"] for r in words.total_word_counts(text_lines(spark, base)).collect()}
    total = sum(exact.values())
    must = {w for w, c in exact.items() if c >= 0.001 * total}
    may = {w for w, c in exact.items() if c >= 0.0009 * total}
    assert must <= set(got) <= may
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.01 * exact[w]


def test_user_clusters_cover_every_user_with_actions(spark, data_root):
    base = f"{data_root}/sf0.01"
    clusters = segments.user_action_clusters(spark, base, k=4)
    users = (segments.history_action_counts(spark, base).select("user_id").distinct())
    assert clusters.select("user_id").distinct().count() == users.count() == clusters.count()
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= set(range(4))
    assert clusters.where(F.col("distance") < 0).count() == 0
