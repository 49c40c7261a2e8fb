"""Segmentation operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyho.operators import histories as hist
from tallyho.operators import segmentation as seg
from tallyho.operators.rules import InvalidRules, rule_problems, validate_rules
from tallyho.plans import segments
from tallyho.sources.histories import read_histories

RULES = "id BIGINT, unit_id INT, action_id BIGINT, frequency INT, symbol INT"
HISTORIES = "user_id STRING, action_history STRING"


def members(spark, histories, rules):
    h = spark.createDataFrame(histories, HISTORIES)
    r = spark.createDataFrame(rules, RULES)
    count = validate_rules(r)
    decoded = hist.decode_histories(h, on_error="drop")
    return seg.memberships(seg.match_rules(hist.action_counts(decoded, "user_id"), r, count))


def test_counts_below_at_and_above_each_threshold(spark):
    # Made-up histories: user "uN" performs action 40 N times and action 50 once.
    histories = [(f"u{n}", "|".join(["40"] * n + ["50"])) for n in range(5)]
    rules = [(21, 3, 40, 3, 1), (22, 3, 40, 3, 2), (23, 3, 40, 3, 3), (24, 4, 50, 1, 2)]
    found = {}
    for row in members(spark, histories, rules).collect():
        found.setdefault(row.user_id, set()).add((row.unit_id, row.segment_id))
    always = {(4, 24)}
    assert found == {"u0": always, "u1": always | {(3, 23)}, "u2": always | {(3, 23)},
                     "u3": always | {(3, 21), (3, 22), (3, 23)}, "u4": always | {(3, 21)}}


def test_a_unit_without_members_ends_up_empty(spark, scratch):
    output = f"{scratch}/unit-members"
    rules = spark.createDataFrame([(1, 1, 7, 1, 1), (2, 2, 7, 1, 1)], RULES)
    for unit in (1, 2):
        segments.run_segment_users_for_unit(spark, rules, spark.createDataFrame([("a", "7")], HISTORIES), output, unit)
    segments.run_segment_users_for_unit(spark, rules, spark.createDataFrame([("a", "8")], HISTORIES), output, 1)
    assert [(r.unit_id, r.user_id) for r in spark.read.parquet(output).collect()] == [(2, "a")]


def test_comparators_and_row_scope(spark):
    rules = [(1, 1, 7, 2, 1), (2, 1, 7, 2, 2), (3, 1, 7, 2, 3), (4, 1, 8, 0, 2), (5, 2, 9, 1, 1)]
    histories = [("below", "7"), ("equal", "7|7"), ("above", "7|7|7"), ("absent", "9"),
                 ("twice", "7"), ("twice", "7")]
    got = sorted((r.user_id, r.unit_id, r.segment_id) for r in members(spark, histories, rules).collect())
    assert got == sorted([("below", 1, 3), ("equal", 1, 1), ("equal", 1, 2), ("equal", 1, 3),
                          ("above", 1, 1), ("absent", 2, 5), ("twice", 1, 3), ("twice", 1, 3)])


def test_unknown_comparator_fails_even_if_unused(spark):
    rules = spark.createDataFrame([(1, 1, 7, 2, 1), (6, 1, 999, 1, 4)], RULES)
    with pytest.raises(InvalidRules):
        validate_rules(rules)


def test_rule_problems_lists_every_defect(spark):
    rules = spark.createDataFrame(
        [(1, 1, 7, 2, 1), (1, 1, 8, 2, 2), (2, None, 7, 0, 3), (None, 1, 7, 1, None), (3, 1, 5, -1, 3)], RULES)
    got = sorted((r.id or 0, r.problem) for r in rule_problems(rules).select("id", "problem").collect())
    assert got == sorted([(1, "duplicate_id"), (1, "duplicate_id"), (2, "null_field"),
                          (0, "unknown_symbol"), (0, "null_field")])


DECODE_CASES = [
    ("1|2|2", [1, 2, 2], None), ("1|2||", [1, 2], None), ("-1|+2", [-1, 2], None), ("|", [], None),
    ("||", [], None), ("01|1", [1, 1], None), ("٢٣|5", [23, 5], None),
    (None, None, "null"), ("", None, "empty"), ("|1", None, "empty_token"), ("1||2", None, "empty_token"),
    ("1| 2", None, "bad_token"), ("1|x", None, "bad_token"), ("12a|", None, "bad_token"),
    ("1.0", None, "bad_token"), ("9223372036854775808", None, "bad_token"), ("1\n", None, "bad_token"),
    ("-9223372036854775808", [-9223372036854775808], None),
]


def test_history_decoding(spark):
    rows = [(f"u{i}", h) for i, (h, _, _) in enumerate(DECODE_CASES)]
    df = hist.with_decoded(spark.createDataFrame(rows, HISTORIES))
    got = {r.user_id: (r["_decoded"]["actions"], r["_decoded"]["reason"]) for r in df.collect()}
    for i, (_, actions, reason) in enumerate(DECODE_CASES):
        actual_actions, actual_reason = got[f"u{i}"]
        assert actual_reason == reason, DECODE_CASES[i]
        if reason is None:
            assert actual_actions == actions, DECODE_CASES[i]


def test_decode_fails_the_job_on_a_bad_row(spark):
    df = spark.createDataFrame([("a", "1|2"), ("b", "1||2")], HISTORIES)
    with pytest.raises(Exception, match="undecodable"):
        hist.decode_histories(df, on_error="fail").count()


def test_action_counts_ignore_order(spark):
    df = spark.createDataFrame([("a", "3|1|3|2|3"), ("b", "2|3|1|3|3"), ("c", "|")], HISTORIES)
    counts = hist.action_counts(hist.decode_histories(df, on_error="drop"), "user_id")
    got = {}
    for r in counts.collect():
        got.setdefault(r.user_id, {})[r.action_id] = r.action_count
    assert got == {"a": {1: 1, 2: 1, 3: 3}, "b": {1: 1, 2: 1, 3: 3}}


def test_segment_overlap_counts_shared_users(spark):
    m = spark.createDataFrame(
        [(1, "u1", 1), (1, "u1", 2), (1, "u1", 3), (1, "u2", 1), (1, "u2", 2), (1, "u2", 2), (2, "u1", 9)],
        "unit_id INT, user_id STRING, segment_id BIGINT")
    got = sorted(tuple(r) for r in seg.segment_overlap(m).collect())
    assert got == [(1, 1, 2, 2), (1, 1, 3, 1), (1, 2, 3, 1)]


def test_csv_export_read_with_declared_schema(spark, scratch):
    path = f"{scratch}/histories-csv"
    # Made-up export rows; the second has an empty history field.
    spark.createDataFrame([("u1", "1|2"), ("u2", None)], HISTORIES).write.mode("overwrite").csv(path)
    got = sorted(tuple(r) for r in read_histories(spark, path, "csv").collect())
    assert got == [("u1", "1|2"), ("u2", None)]


def test_missing_user_id_fails(spark, scratch):
    path = f"{scratch}/histories-null-user"
    spark.createDataFrame([("u1", "1"), (None, "2")], HISTORIES).write.mode("overwrite").parquet(path)
    with pytest.raises(Exception, match="no user_id"):
        read_histories(spark, path, "parquet").select("action_history").collect()


def test_unit_job_replaces_only_its_partition(spark, scratch):
    out = f"{scratch}/members-by-unit"
    rules = spark.createDataFrame([(1, 1, 7, 1, 1), (2, 2, 7, 1, 1)], RULES)
    histories = spark.createDataFrame([("a", "7"), ("b", "7|7")], HISTORIES)
    segments.run_segment_users_for_unit(spark, rules, histories, out, unit=2)
    segments.run_segment_users_for_unit(spark, rules, histories, out, unit=1)
    fewer = spark.createDataFrame([("a", "7")], HISTORIES)
    segments.run_segment_users_for_unit(spark, rules, fewer, out, unit=1)
    got = sorted((r.unit_id, r.user_id) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a"), (2, "a"), (2, "b")]


def test_drop_bad_job_writes_quarantine(spark, scratch):
    rules = spark.createDataFrame([(1, 1, 7, 1, 1)], RULES)
    histories = spark.createDataFrame([("a", "7"), ("b", "7||"), ("c", "x")], HISTORIES)
    segments.run_segment_users_drop_bad(spark, rules, histories, f"{scratch}/m", f"{scratch}/q")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/m").collect()) == [(1, "a", 1), (1, "b", 1)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/q").collect()] == [("c", "x", "bad_token")]


def test_matching_plan_is_a_broadcast_join_without_python(spark, data_root):
    plan = segments.segment_users_drop_bad(spark, f"{data_root}/sf0.01")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" not in plan


def test_distinct_membership_table_is_created_then_replaced(spark, scratch):
    out = f"{scratch}/members-distinct"
    rules = spark.createDataFrame([(1, 1, 7, 1, 1)], RULES)
    first = spark.createDataFrame([("a", "7"), ("a", "7|7"), ("b", "7")], HISTORIES)
    segments.run_memberships_distinct(spark, rules, first, out)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, "a", 1, 2), (1, "b", 1, 1)]
    second = spark.createDataFrame([("c", "7")], HISTORIES)
    segments.run_memberships_distinct(spark, rules, second, out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "c", 1, 1)]
