"""The streaming scoreboard: one parse of the message stream feeds team and user tables.

* Messages are parsed once; invalid ones go to a quarantine sink, and
  redelivered copies (identical rows, arriving up to minutes apart) are
  removed with ``dropDuplicatesWithinWatermark`` on ``message_id``, whose
  state the event-time watermark frees.
* Team totals, labelled team results and held user totals follow the clock of
  publish time (see :mod:`tallyho.streaming.minutes`).
* User totals: a running aggregate per user with no watermark; it never
  resets and never drops late messages.

Every sink is a ``foreachBatch`` writer keyed by ``batch_id``, so a batch
retried after a failure rewrites its own output; with the checkpoint, a
restarted query neither loses nor double-counts messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.times import format_jst
from tallyho.operators.scores import EVENT_COLUMNS, with_parsed_payload
from tallyho.sources.sinks import write_batch


def parsed_events(messages: DataFrame, delay: str | None = None, on: str = "event_time") -> DataFrame:
    """Valid score events of a message stream, each ``message_id`` once.

    A watermark frees the ids that the de-duplication remembers, but also drops
    every message behind it, however new. So:

    * for user totals, which never drop late messages, set no ``delay`` (the
      default): the ids of all messages stay in the state store on disk;
    * to forget old ids, watermark ``on="publish_time"`` with a delay beyond which
      no message is delivered for the first time.
    """
    valid = with_parsed_payload(messages).where(F.col("reason").isNull())
    events = valid.select(*EVENT_COLUMNS, "publish_time")
    if delay is None:
        return events.dropDuplicates(["message_id"])
    return (events.withWatermark(on, delay)
            .dropDuplicatesWithinWatermark(["message_id"]))


def distinct_messages(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Every message once, valid or not: redelivered copies removed by ``message_id``.

    With a ``delay``, ids are forgotten once the publish time is so far past them,
    and a message that is first delivered later than that is dropped. Without one, the
    default, no message is ever dropped and all ids are remembered.
    """
    columns = messages.select("message_id", "publish_time", "timestamp_ms", "value")
    if delay is None:
        return columns.dropDuplicates(["message_id"])
    return (columns.withWatermark("publish_time", delay)
            .dropDuplicatesWithinWatermark(["message_id"]))


def start_distinct_messages(messages: DataFrame, target: str, checkpoint: str, *, delay: str | None = None,
                            interval: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append each new message once to ``target``; a restart resumes without re-emitting."""
    return _start(distinct_messages(messages, delay), target, checkpoint, "append", interval=interval,
                  available_now=available_now, stamp=False)


def rejected_events(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason, for the quarantine sink."""
    return (with_parsed_payload(messages).where(F.col("reason").isNotNull())
            .select("message_id", "publish_time", "timestamp_ms", "value", "reason"))


def _start(frame: DataFrame, target: str, checkpoint: str, mode: str, *, interval: str | None,
           available_now: bool, stamp: bool = True) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("processing_time", format_jst(F.current_timestamp())) if stamp else batch
        write_batch(out, target, batch_id)

    writer = frame.writeStream.outputMode(mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def user_totals(events: DataFrame) -> DataFrame:
    """Cumulative ``user, total_score, messages`` updates; never reset, nothing dropped."""
    return (events.groupBy("user")
            .agg(F.sum("score").cast("bigint").alias("total_score"), F.count(F.lit(1)).alias("messages")))


def start_events(events: DataFrame, target: str, checkpoint: str, *, interval: str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Append parsed events to the events table, from which the totals are streamed.

    Messages are so parsed and de-duplicated once, whatever is computed from them, and
    each total can have its own watermark. The file sink's log names the files of
    finished batches only, so those streams read every event exactly once, also
    after a restart.
    """
    writer = (events.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_user_totals(events: DataFrame, target: str, checkpoint: str, *, every: str | None = "60 minutes",
                      available_now: bool = False) -> StreamingQuery:
    """Append updated user totals to the user table, at most once per ``every`` of processing time."""
    return _start(user_totals(events), target, checkpoint, "update", interval=every, available_now=available_now)


def start_rejects(messages: DataFrame, target: str, checkpoint: str, *, interval: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Append invalid messages with their reason to the quarantine table."""
    return _start(rejected_events(messages), target, checkpoint, "append", interval=interval,
                  available_now=available_now, stamp=False)
