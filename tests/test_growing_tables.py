"""Jobs called again in one session after their tables have grown, and lines that are nearly JSON."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyho.functions.json import with_json_records
from tallyho.plans import live, scoreboard
from tallyho.streaming import scoreboard as streams

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def add_messages(spark, base, minutes):
    # Made-up messages: one point a minute for one team.
    times = [START + dt.timedelta(minutes=m) for m in minutes]
    rows = [(f"m{m}", t, int(t.timestamp() * 1000), f"ann,red,1,{int(t.timestamp() * 1000)}") for m, t in zip(minutes, times)]
    (spark.createDataFrame(rows, "message_id STRING, publish_time TIMESTAMP, timestamp_ms BIGINT, value STRING")
     .coalesce(1).write.mode("append").parquet(f"{base}/score_messages.parquet"))


def test_new_messages_count_in_the_same_session(spark, scratch):
    base = f"{scratch}/growing"
    for minutes, total in ((range(30), 30), (range(30, 60), 60)):
        add_messages(spark, base, minutes)
        assert scoreboard.team_window_totals(spark, base).agg(F.sum("total_score")).first()[0] == total
        assert scoreboard.team_window_reconciliation(spark, base).agg(F.sum("all_total")).first()[0] == total
    session = scoreboard.user_play_sessions(spark, base).first()
    assert (session.user, session.messages, session.total_score) == ("ann", 60, 60)


def test_a_message_delivered_an_hour_late_is_counted(spark, scratch):
    base = f"{scratch}/late-delivery"
    for minutes in ([0, 200], [300], [5]):
        add_messages(spark, base, minutes)
    events = streams.parsed_events(live._table_stream(spark, base, "score_messages"))
    streams.start_user_totals(events, f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination(120)
    assert spark.read.parquet(f"{base}/out").agg(F.max("total_score")).first()[0] == 4


@pytest.mark.parametrize("line, corrupt", [
    ('{"a_id":1,"b_id":2,"count":3}', False), (' {"a_id":1} ', False), ('{"a_id":1} junk', True), ('{"a_id":1}{"a_id":2}', True),
    ('{"a_id":1},{"a_id":2}', True), ('{"a_id":1}]', True), ('{"a_id":1,"a_id":2}', True)])
def test_only_whole_json_lines_are_read(spark, line, corrupt):
    row = with_json_records(spark.createDataFrame([(line,)], "value STRING")).first()
    assert [r.corrupt for r in row.records] == [corrupt]
