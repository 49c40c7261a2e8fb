"""When players play: sessions, and whether they come back.

A session is a user's messages with less than half an hour between them.

Messages of one user in the same epoch-aligned half hour always share a session.
So they are summed per user and half hour first, with partial sums where they were
read. What is left per user grows with the time span only, so that a user who sends a
large part of all messages costs no more than a few rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.times import MICROS_PER_SECOND, epoch_floor, jst_date
from tallyho.operators.scores import once_per_message


def play_sessions(valid: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """``user, session_start, session_end, messages, total_score`` per user and session.

    A message ``gap_seconds`` or more after the one before it starts a new session.
    ``valid`` may hold redelivered copies; each message counts once.
    """
    events = once_per_message(valid, "user", "score", "event_time")
    parts = (events.groupBy("user", epoch_floor(F.col("event_time"), gap_seconds).alias("_part"))
             .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                  F.count(F.lit(1)).alias("messages"), F.sum("score").cast("bigint").alias("total_score")))
    order = Window.partitionBy("user").orderBy("_part")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order))
    begins = F.coalesce(pause >= gap_seconds * MICROS_PER_SECOND, F.lit(True)).cast("int")
    number = F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("_begins", begins).withColumn("_session", number).groupBy("user", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("messages").alias("messages"), F.sum("total_score").cast("bigint").alias("total_score"))
            .drop("_session"))


def retention(valid: DataFrame) -> DataFrame:
    """``first_day, days_after, players, cohort_size, retention`` by calendar days in Japan.

    Users with the same first day are a cohort. Copies of a message change nothing here: a user
    counts once a day, however many messages they send.
    """
    days = valid.select("user", jst_date(F.col("event_time")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user"))
    played = (days.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("players")))
    # All users of a cohort play on its first day. There is a row per pair of days by now.
    size = F.max(F.when(F.col("days_after") == 0, F.col("players"))).over(Window.partitionBy("first_day"))
    return played.withColumn("cohort_size", size).withColumn("retention", F.col("players") / F.col("cohort_size"))
