"""Stream readers for score messages and text or JSON lines.

A message broker or socket is a connector choice (``fmt``); for replays and
tests the same readers take a folder of files, read one file per trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.numbers import strict_integer
from tallyho.sources.tables import SCHEMAS


def broker_messages(records: DataFrame, time_header: str = "timestamp_ms", *keep: str) -> DataFrame:
    """Score messages from records as a broker's connector hands them over.

    ``records`` has ``partition``, ``offset``, ``timestamp``, a binary ``value`` and
    ``headers`` (array of key and binary value). The event time is that of the last
    header named ``time_header``; if it is missing or no integer, ``timestamp_ms`` is
    null and the message is rejected later. ``keep`` names further columns to keep. Works on stored and on streamed records.
    """
    named = F.filter("headers", lambda h: h["key"] == time_header)
    time = F.get(named, F.size(named) - 1)["value"].cast("string")
    return records.select(
        F.concat_ws("-", "partition", "offset").alias("message_id"), F.col("timestamp").alias("publish_time"),
        strict_integer(time, "bigint").alias("timestamp_ms"), F.col("value").cast("string").alias("value"), "partition", "offset", *keep)


def read_event_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                      time_col: str = "timestamp_ms", files_per_trigger: int | None = 1,
                      **options: str) -> DataFrame:
    """Subscribe to score messages whose event time, in epoch milliseconds, is in ``time_col``.

    With ``fmt="kafka"`` it is the header of that name; set ``includeHeaders``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt in ("parquet", "json", "csv", "orc"):
        reader = reader.schema(SCHEMAS["score_messages"])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        return broker_messages(stream, time_col)
    return stream.withColumn("timestamp_ms", F.col(time_col).cast("bigint"))


def read_line_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                     files_per_trigger: int | None = 1, **options: str) -> DataFrame:
    """Read a stream of lines with at least a ``value STRING`` column."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt in ("parquet", "orc", "json"):
        reader = reader.schema(SCHEMAS["text_lines"])
    if files_per_trigger and fmt not in ("socket", "rate", "kafka"):
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(path) if path else reader.load()
    return lines.withColumn("value", F.col("value").cast("string"))  # a broker's value is binary
