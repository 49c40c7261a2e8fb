"""Score message parsing and the replayed window semantics on hand-built messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyho.operators import scores
from tallyho.operators.ranking import top_k_with_ties

MESSAGES = "message_id STRING, publish_time TIMESTAMP, timestamp_ms BIGINT, value STRING"
BASE_MS = 1704067200000  # 2024-01-01 00:00 UTC
PUBLISH = dt.datetime(2024, 1, 2, 0, 0)

PARSE_CASES = [
    ("u1,red,5,1704067800000", ("u1", "red", 5)), (" u1 ,\tred ,5,1", ("u1", "red", 5)),
    ("u1,red,-3,1", ("u1", "red", -3)), ("u1,red,+3,1", ("u1", "red", 3)),
    ("u1,red,5,1,extra", ("u1", "red", 5)), (",,5,1", ("", "", 5)), ("u1,red,5,1,,", ("u1", "red", 5)),
    ("u1,red,٥,1", ("u1", "red", 5)),
    ("", "too_few_fields"), ("u1,red, 5,1", "bad_score"), ("u1,red,5,1\n", "bad_timestamp"),
    ("u1,red,5.0,1", "bad_score"), ("u1,red,2147483648,1", "bad_score"), ("u1,red,5", "too_few_fields"),
    ("u1,red,5,x", "bad_timestamp"), ('"a,b",red,5,1', "bad_score"), ("u1,red,5,", "too_few_fields"),
]


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_parse_rules(spark):
    rows = [(str(i), PUBLISH, 1, v) for i, (v, _) in enumerate(PARSE_CASES)]
    rows.append(("nt", PUBLISH, None, "u1,red,5,1"))
    parsed = {r.message_id: r for r in scores.with_parsed_payload(messages(spark, rows)).collect()}
    for i, (_, want) in enumerate(PARSE_CASES):
        row = parsed[str(i)]
        if isinstance(want, str):
            assert row.reason == want, PARSE_CASES[i]
        else:
            assert row.reason is None and (row.user, row.team, row.score) == want, PARSE_CASES[i]
    assert parsed["nt"].reason == "no_event_time"


def test_copies_count_once_and_payload_time_is_not_event_time(spark):
    row = ("m1", PUBLISH, BASE_MS, "u1,red,5,42")
    got = scores.valid_events(messages(spark, [row, row, ("m2", PUBLISH, BASE_MS, "u1,red,5,42")])).collect()
    assert sorted(r.message_id for r in got) == ["m1", "m2"]
    assert {r.event_time for r in got} == {dt.datetime(2024, 1, 1)}
    assert {r.payload_ts for r in got} == {42}


# Scripted batches: (user, team, score, event minute); batch k is published in minute k.
BATCHES = [
    [("u1", "red", 5, 10), ("u2", "blue", 3, 20)], [("u1", "red", 7, 50)], [("u3", "red", 2, 70)],
    [("u3", "red", 1, 80)], [("u2", "blue", 4, 30)], [("u1", "red", 6, 250)], [("u1", "red", 1, 255)],
    [("u2", "blue", 100, 40)],
]


def scripted_events(spark):
    rows = []
    for batch, events in enumerate(BATCHES):
        for j, (user, team, score, minute) in enumerate(events):
            ms = BASE_MS + minute * 60_000
            rows.append((f"b{batch}e{j}", PUBLISH + dt.timedelta(minutes=batch), ms, f"{user},{team},{score},{ms}"))
    return scores.valid_events(messages(spark, rows))


def minute_of(ts):
    return int((ts - dt.datetime(2024, 1, 1)).total_seconds() // 60)


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("w", "a", 5), ("w", "b", 5), ("w", "c", 4), ("w", "d", 3), ("v", "e", 1)],
                               "g STRING, k STRING, v INT")
    got = sorted((r.g, r.k, r.rank) for r in top_k_with_ties(df, ["g"], "v", 2).collect())
    assert got == [("v", "e", 1), ("w", "a", 1), ("w", "b", 1)]
    overall = sorted((r.k, r.rank) for r in top_k_with_ties(df, [], "v", 3).collect())
    assert overall == [("a", 1), ("b", 1), ("c", 3)]
