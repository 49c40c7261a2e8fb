"""Parsing raw score messages into typed score events.

A message's payload is ``user,team,score,timestamp``. It is cut at every
comma, empty pieces at the end are discarded, and at least four pieces must
remain (further ones are ignored; quotes mean nothing). ``user`` and ``team``
are trimmed of U+0000..U+0020 at both ends and may be empty. ``score`` must be
a strict 32-bit integer and the payload timestamp a strict 64-bit integer (no
padding, no fraction, no trailing line break). The event time is the
message's ``timestamp_ms`` attribute, never the payload timestamp.

Redelivered copies of a message are identical rows; each ``message_id``
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.numbers import strict_integer
from tallyho.functions.text import split_dropping_trailing, trim_control
from tallyho.functions.times import epoch_floor, millis_to_timestamp

EVENT_COLUMNS = ("message_id", "user", "team", "score", "payload_ts", "event_time")


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (null for a valid message).

    The fields come out of a one-element ``inline_outer``: filters on them
    (valid or rejected) then stay above the parse. Without it the optimizer
    pushes such a filter below the projection and re-evaluates the whole
    parse inside the filter, once more per referenced field.
    """
    staged = messages.withColumn("_pieces", split_dropping_trailing(F.col("value"), ","))
    pieces = F.col("_pieces")
    fields = (
        trim_control(F.get(pieces, 0)).alias("user"),
        trim_control(F.get(pieces, 1)).alias("team"),
        strict_integer(F.get(pieces, 2), "int").alias("score"),
        strict_integer(F.get(pieces, 3), "bigint").alias("payload_ts"),
        millis_to_timestamp(F.col("timestamp_ms")).alias("event_time"),
        F.size(pieces).alias("_n"),
    )
    produced = {"user", "team", "score", "payload_ts", "event_time", "_n", "reason"}
    kept = [c for c in messages.columns if c not in produced]  # parsed fields replace any present
    parsed = staged.select(*kept, F.inline_outer(F.array(F.struct(*fields))))
    reason = (F.when(F.col("event_time").isNull(), F.lit("no_event_time"))
              .when(F.col("_n") < 4, F.lit("too_few_fields"))
              .when(F.col("score").isNull(), F.lit("bad_score"))
              .when(F.col("payload_ts").isNull(), F.lit("bad_timestamp")))
    return parsed.withColumn("reason", reason).drop("_n")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with their parsed fields; redelivered copies are still present."""
    parsed = with_parsed_payload(messages).where(F.col("reason").isNull())
    return parsed.select(*EVENT_COLUMNS, "publish_time", "timestamp_ms")


def once_per_message(valid: DataFrame, *columns: str) -> DataFrame:
    """``message_id`` and ``columns`` of each distinct message.

    Copies of a message are identical rows, so a distinct over the message id
    and any of its columns is a de-duplication by message id; it runs as a
    hash aggregate, and the shuffle carries only the columns asked for.
    """
    wanted = ["message_id", *[c for c in columns if c != "message_id"]]
    return valid.select(*wanted).distinct()


def valid_events(messages: DataFrame) -> DataFrame:
    """Valid messages, each ``message_id`` once, with the event columns and ``publish_time``."""
    return once_per_message(valid_messages(messages), *EVENT_COLUMNS, "publish_time", "timestamp_ms")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages, each ``message_id`` once, with the first failing reason."""
    parsed = with_parsed_payload(messages).where(F.col("reason").isNotNull())
    return parsed.select("message_id", "publish_time", "timestamp_ms", "value", "reason").distinct()


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Every message once, valid or not."""
    return messages.select("message_id", "publish_time", "timestamp_ms", "value").distinct()


def redeliveries(messages: DataFrame) -> DataFrame:
    """Messages carried by more than one row, with the number of copies."""
    return (messages.groupBy("message_id")
            .agg(F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def with_batch_minute(events: DataFrame, column: str = "batch_minute") -> DataFrame:
    """Tag each event with its replay micro-batch: publish time truncated to the UTC minute."""
    return events.withColumn(column, epoch_floor(F.col("publish_time"), 60))
