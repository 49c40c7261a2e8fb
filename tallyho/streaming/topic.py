"""Landing a topic of game-score messages: typed events in one table, everything else in quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators.scores import with_parsed_payload
from tallyho.sources.sinks import write_batch
from tallyho.sources.streams import broker_messages

EVENTS = "partition INT, offset BIGINT, user STRING, team STRING, score INT, payload_ts BIGINT, event_time TIMESTAMP"
REJECTS = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, reason STRING"


def start_topic_ingestion(records: DataFrame, events: str, quarantine: str, checkpoint: str, *, time_header: str = "timestamp_ms",
                          forget_after: str | None = None, interval: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append each record of a broker's stream once, as an event or, with the reason, to the quarantine table.

    ``records`` has the columns of a broker's connector. Records equal in partition and offset are
    copies. Their places are remembered for good, or until the records' time has moved on by
    ``forget_after``. Both tables are written under the batch's number, so a batch that runs
    again replaces its own rows, and a restart neither loses nor repeats a record.
    """
    place = ["partition", "offset"]
    once = (records.withWatermark("timestamp", forget_after).dropDuplicatesWithinWatermark(place)
            if forget_after else records.dropDuplicates(place))

    def land(batch: DataFrame, number: int) -> None:
        # The record stays beside the message that it is read as, for the quarantine table.
        batch = batch.withColumn("record", F.struct("timestamp", "value", "headers"))
        parsed = with_parsed_payload(broker_messages(batch, time_header, "record")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(parsed.where("reason is null").select(*place, "user", "team", "score", "payload_ts", "event_time"), events, number)
            write_batch(parsed.where("reason is not null").select(*place, "record.*", "reason"), quarantine, number)
        finally:
            parsed.unpersist()

    writer = once.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
