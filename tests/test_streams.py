"""Word and JSON rules, and the streaming jobs run on real file streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyho.functions.text import words
from tallyho.operators import records
from tallyho.plans import live as live_plans
from tallyho.plans import scoreboard as batch_scoreboard
from tallyho.sources.sinks import overwrite_table
from tallyho.streaming import minutes, per_batch, topic
from tallyho.streaming import scoreboard as live

LINE_SCHEMA = pa.schema([("line_offset", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")),
                         ("value", pa.string())])
MESSAGE_SCHEMA = pa.schema([("message_id", pa.string()), ("publish_time", pa.timestamp("us", tz="UTC")),
                            ("timestamp_ms", pa.int64()), ("value", pa.string())])


def write_batches(folder, batches, schema):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    for i, rows in enumerate(batches):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (stamp + i, stamp + i))


def lines(values, start=0):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [{"line_offset": start + i, "received_at": now, "value": v} for i, v in enumerate(values)]


WORD_CASES = [("a b a", ["a", "b", "a"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
              ("", [""]), ("   ", []), ("A a,", ["A", "a,"]), ("a\tb", ["a\tb"]), ("a b\r", ["a b\r"])]


def test_word_splitting(spark):
    df = spark.createDataFrame([(v,) for v, _ in WORD_CASES], "value STRING").select(words(F.col("value")).alias("w"))
    assert [r.w for r in df.collect()] == [w for _, w in WORD_CASES]


JSON_LINES = ['{"a_id":1,"b_id":1,"count":2}', '{"a_id":1,"b_id":1,"count":3}',
              '{"a_id":1,"b_id":2,"count":4,"x":"y"}', '{"a_id":2,"count":7}', '{"a_id":3,"b_id":3}', "oops",
              '[{"a_id":4,"b_id":4,"count":1},{"a_id":4,"b_id":4,"count":1}]', "", '{"a_id":"5","b_id":5,"count":3.0}']


def test_json_summary_forms_agree(spark):
    df = spark.createDataFrame(lines(JSON_LINES))
    want = {(1, 1, 5), (1, 2, 4), (2, None, 7), (3, 3, None), (None, None, None), (4, 4, 2), (None, 5, None)}
    assert {tuple(r) for r in per_batch.batch_json_summary(df).collect()} == want
    assert {tuple(r) for r in per_batch.batch_json_summary_sql(df).collect()} == want
    corrupt = [r.value for r in records.corrupt_lines(df).collect()]
    assert corrupt == ["oops"]


def test_types_are_inferred_for_each_ten_seconds(spark, scratch, capsys):
    values = [['{"a_id":1,"b_id":1,"count":2}', '{"a_id":2,"b_id":1,"count":3} junk'], ['[{"a_id":1,"b_id":1,"count":2.5}]', ""],
              ['{"a_id":1,"count":7}'], ['{"a_id":"x","b_id":1,"count":"7"}', '{"a_id":"x","b_id":1,"count":"n"}']]
    rows = [{**line, "received_at": line["received_at"] + dt.timedelta(seconds=10 * i)} for i, batch in enumerate(values) for line in lines(batch)]
    base = tempfile.mkdtemp(dir=scratch)
    write_batches(f"{base}/json_lines.parquet", [rows], LINE_SCHEMA)
    found = live_plans.stream_json_summary_inferred(spark, base).orderBy("batch_start", "a_id").collect()
    assert [tuple(r)[1:4] + (r.missing,) for r in found] == [
        (None, None, None, None), ("1", "1", 2.0, None), ("1", "1", 2.5, None), (None, None, None, "b_id"), ("x", "1", 7.0, None)]
    assert found[1].count_type == "BIGINT" and found[4].count_type == "STRING"
    write_batches(f"{base}/text_lines.parquet", [[{**row, "value": "a b a"} for row in rows]], LINE_SCHEMA)
    capsys.readouterr()
    assert live_plans.preview_word_counts(spark, base).count() == 8
    assert capsys.readouterr().out.count("batch_start 2026") == 4


def test_a_topic_is_landed_once_with_rejects_in_quarantine(spark, scratch):
    # Made-up records: (offset, value, headers)
    good = [("timestamp_ms", b"5"), ("client", None), ("timestamp_ms", b"1772409600000")]
    records = [(0, b"ann,red,3,1", good), (1, b"ann,red,3,1", good), (2, None, good), (3, b"bob,red,x,1", good), (4, b"bob,red,1,1", []),
               (5, b"bob,red,1,1", [("Timestamp_ms", b"1")]), (6, b"bob,red,1,1", [("timestamp_ms", b"soon")]), (7, b"bob,red,1,1", None)]
    rows = [{"partition": 1, "offset": o, "timestamp": dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), "key": None, "value": v,
             "headers": h and [{"key": k, "value": b} for k, b in h]} for o, v, h in records]
    schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("key", pa.binary()),
                        ("value", pa.binary()), ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.binary())])))])
    base = tempfile.mkdtemp(dir=scratch)
    for parts in ([rows[:3]], [rows[:3], rows[2:] + rows[:2]]):  # stopped, then started again with copies
        write_batches(f"{base}/topic_records.parquet", parts, schema)
        query = topic.start_topic_ingestion(live_plans._table_stream(spark, base, "topic_records"), f"{base}/events", f"{base}/bad",
                                            f"{base}/checkpoint", available_now=True)
        assert query.awaitTermination(120)
    assert sorted(r.offset for r in spark.read.parquet(f"{base}/events").collect()) == [0, 1]
    bad = {r.offset: r.reason for r in spark.read.parquet(f"{base}/bad").collect()}
    assert bad.keys() == {2, 3, 4, 5, 6, 7} and bad[3] == "bad_score" and {bad[i] for i in (4, 5, 6, 7)} == {"no_event_time"}
    assert spark.read.parquet(f"{base}/bad").count() == 6 and all(bad.values())


def test_a_failing_job_leaves_the_old_table(spark, scratch):
    target = f"{scratch}/replaced"
    overwrite_table(spark.range(3), target)
    with pytest.raises(Exception, match="broken"):
        overwrite_table(spark.range(100).where(F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(True)), target)
    assert spark.read.parquet(target).count() == 3
    overwrite_table(spark.read.parquet(target).where("id > 0"), target)
    assert spark.read.parquet(target).count() == 2


def test_word_counts_restart_each_batch_and_resume(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    write_batches(f"{root}/in", [lines(["a b a"]), lines(["a"], 1)], LINE_SCHEMA)
    stream = spark.readStream.schema("line_offset BIGINT, received_at TIMESTAMP, value STRING") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    q = per_batch.run_per_batch(stream, per_batch.batch_word_counts, f"{root}/out", f"{root}/ck",
                                available_now=True, preview_rows=5)
    q.awaitTermination(120)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").select("batch_id", "word", "count").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]
    # A restart on the same checkpoint processes only the new file.
    write_batches(f"{root}/in2", [lines(["b"], 2)], LINE_SCHEMA)
    os.replace(f"{root}/in2/part-0000.parquet", f"{root}/in/part-0002.parquet")
    q = per_batch.run_per_batch(stream, per_batch.batch_word_counts, f"{root}/out", f"{root}/ck",
                                available_now=True)
    q.awaitTermination(120)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").select("batch_id", "word", "count").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (1, "a", 1), (2, "b", 1)]


BASE_MS = 1704067200000
BATCHES = [
    [("u1", "red", 5, 10), ("u2", "blue", 3, 20)], [("u1", "red", 7, 50)], [("u3", "red", 2, 70)],
    [("u3", "red", 1, 80)], [("u2", "blue", 4, 30)], [("u1", "red", 6, 250)], [("u1", "red", 1, 255)],
    [("u2", "blue", 100, 40)],
]


def message_batches():
    out = []
    publish = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    for b, events in enumerate(BATCHES):
        rows = []
        for j, (user, team, score, minute) in enumerate(events):
            ms = BASE_MS + minute * 60_000
            rows.append({"message_id": f"b{b}e{j}", "publish_time": publish + dt.timedelta(minutes=b),
                         "timestamp_ms": ms, "value": f"{user},{team},{score},{ms}"})
        if b == 1:
            rows.append(dict(rows[0]))  # a redelivered copy
        out.append(rows)
    return out


def test_streamed_team_and_user_totals(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    write_batches(f"{root}/in", message_batches(), MESSAGE_SCHEMA)
    stream = spark.readStream.schema("message_id STRING, publish_time TIMESTAMP, timestamp_ms BIGINT, value STRING") \
        .option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    table = minutes.team_totals_table()
    teams = minutes.start_score_table(live.parsed_events(stream), table, f"{root}/team", f"{root}/ck-team", available_now=True)
    users = live.start_user_totals(live.parsed_events(stream), f"{root}/user", f"{root}/ck-user", available_now=True)
    teams.awaitTermination(180)
    users.awaitTermination(180)
    minutes.finish_score_table(live.parsed_events(stream), table, f"{root}/team", f"{root}/ck-team")
    team_rows = spark.read.parquet(f"{root}/team").collect()
    last = {}
    for r in sorted(team_rows, key=lambda r: r.batch_id):
        last[(r.team, r.window_start.hour * 60 + r.window_start.minute)] = r.total_score
    assert last == {("red", 0): 12, ("blue", 0): 7, ("red", 60): 3, ("red", 240): 7}
    user_last = {}
    for r in sorted(spark.read.parquet(f"{root}/user").collect(), key=lambda r: r.batch_id):
        user_last[r.user] = r.total_score
    assert user_last == {"u1": 19, "u2": 107, "u3": 3}


def test_message_dedup_stream_resumes_without_repeats(spark, scratch):
    root = tempfile.mkdtemp(dir=scratch)
    batches = message_batches()
    write_batches(f"{root}/in", batches[:4], MESSAGE_SCHEMA)
    schema = "message_id STRING, publish_time TIMESTAMP, timestamp_ms BIGINT, value STRING"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    live.start_distinct_messages(stream, f"{root}/out", f"{root}/ck", available_now=True).awaitTermination(120)
    write_batches(f"{root}/more", batches[4:], MESSAGE_SCHEMA)
    for i, name in enumerate(sorted(os.listdir(f"{root}/more"))):
        os.replace(f"{root}/more/{name}", f"{root}/in/part-{i + 4:04d}.parquet")
    live.start_distinct_messages(stream, f"{root}/out", f"{root}/ck", available_now=True).awaitTermination(120)
    ids = [r.message_id for r in spark.read.parquet(f"{root}/out").collect()]
    expected = {row["message_id"] for batch in batches for row in batch}
    assert sorted(ids) == sorted(expected)


def test_event_stream_reader_feeds_the_parser(spark, scratch):
    from tallyho.sources.streams import read_event_stream
    root = tempfile.mkdtemp(dir=scratch)
    write_batches(f"{root}/in", message_batches()[:2], MESSAGE_SCHEMA)
    events = live.parsed_events(read_event_stream(spark, f"{root}/in"))
    q = live.start_user_totals(events, f"{root}/out", f"{root}/ck", every=None, available_now=True)
    q.awaitTermination(120)
    last = {}
    for r in sorted(spark.read.parquet(f"{root}/out").collect(), key=lambda r: r.batch_id):
        last[r.user] = r.total_score
    assert last == {"u1": 12, "u2": 3}


def test_scoreboard_totals_count_each_message_once(spark, data_root):
    """The last totals of the streamed job are those of the batch jobs."""
    base = f"{data_root}/sf0.001"
    rows = live_plans.scoreboard(spark, base).collect()
    last = {}
    for row in sorted(rows, key=lambda r: r.batch_id):
        last[row.output, row.key, row.window_start] = (row.total_score, row.messages)
    users = {("user", r.user, None): (r.total_score, r.messages) for r in batch_scoreboard.user_running_totals(spark, base).collect()}
    assert {key: total for key, total in last.items() if key[0] == "user"} == users
    teams = {("team", r.team, r.window_start): (r.total_score, r.messages) for r in batch_scoreboard.team_window_totals(spark, base).collect()}
    assert {key: total for key, total in last.items() if key[0] == "team"} == teams
