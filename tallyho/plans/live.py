"""The streaming jobs run end to end over a stored table.

Each function replays one raw table under ``base_dir`` through the live
Structured Streaming job (source, stateful operators, ``foreachBatch`` sinks
and checkpoint), runs until the table is consumed, and returns what the sink
tables hold. Outputs and checkpoints go to a fresh folder below the shared
scratch folder (``spark.checkpoint.dir``).

These are the jobs whose exact output depends on processing time (emission
delays, the emission clock, console previews, per-batch inferred schemas).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.operators import words
from tallyho.session import DEFAULT_CONF, scratch_path
from tallyho.sources.tables import SCHEMAS, table_path
from tallyho.streaming import minutes, per_batch, topic
from tallyho.streaming import scoreboard as live


# Stored messages are read in portions of so many bytes, however many files they are in.
PORTION = 1_000_000_000


def _table_stream(spark: SparkSession, base_dir: str, name: str, files_at_once: int | None = 1, bytes_at_once: int | None = None) -> DataFrame:
    """The stored table as a stream, by default a file at a time; it may be one file or a folder of files.

    Each portion has a fixed cost, so tables of many files are better read ``bytes_at_once``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_at_once:
        reader = reader.option("maxBytesPerTrigger", bytes_at_once)
    elif files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Run a replay with one state partition per core of the cluster, and with its state on disk.

    A stateful query fixes its number of state partitions, from
    ``spark.sql.shuffle.partitions``, when its checkpoint is created; each
    partition is a state-store task in every batch. The ids of all messages are
    remembered, which may outgrow the executors' memory. The session's settings
    are restored afterwards.
    """
    store = "spark.sql.streaming.stateStore.providerClass"
    wanted = {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism), store: DEFAULT_CONF[store]}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _drain(*running: StreamingQuery) -> None:
    for query in running:
        query.processAllAvailable()
        query.stop()
        if query.exception() is not None:
            raise query.exception()


def scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole scoreboard job: one parse feeding the team window table and the user table.

    Events are stored first. The team windows then accept late events until two hours past
    their end, and the user totals accept all.

    Returns both tables' rows, tagged by ``output`` (``team`` or ``user``).
    """
    root = scratch_path(spark, "scoreboard")
    events = live.parsed_events(_table_stream(spark, base_dir, "score_messages", bytes_at_once=PORTION))
    teams = minutes.team_totals_table()
    with _state_partitions(spark):
        _drain(live.start_events(events, f"{root}/events", f"{root}/checkpoints/events", available_now=True))
        stored = spark.readStream.schema(events.schema).parquet(f"{root}/events")
        team_q = minutes.start_score_table(stored, teams, f"{root}/team", f"{root}/checkpoints/team", available_now=True)
        user_q = live.start_user_totals(stored, f"{root}/user", f"{root}/checkpoints/user", available_now=True)
        _drain(team_q, user_q)
    minutes.finish_score_table(stored, teams, f"{root}/team", f"{root}/checkpoints/team")
    team = spark.read.schema(f"{teams.rows}, {minutes.ADDED}").parquet(f"{root}/team").select(
        F.lit("team").alias("output"), F.col("team").alias("key"), "window_start", "total_score", "messages",
        "processing_time", "batch_id")
    user = spark.read.parquet(f"{root}/user").select(
        F.lit("user").alias("output"), F.col("user").alias("key"), F.lit(None).cast("timestamp").alias("window_start"),
        "total_score", "messages", "processing_time", "batch_id")
    return team.unionByName(user)


def _score_log(spark: SparkSession, base_dir: str, table: minutes.ScoreTable) -> DataFrame:
    """All rows that a live score table has appended once the stored messages are read and the time after them has passed.

    Files of a stored table may come in any order, so they are read in one portion.
    """
    root = scratch_path(spark, "score-table")
    events = live.parsed_events(_table_stream(spark, base_dir, "score_messages", files_at_once=None))
    with _state_partitions(spark):
        _drain(minutes.start_score_table(events, table, f"{root}/rows", f"{root}/checkpoint", available_now=True))
    minutes.finish_score_table(events, table, f"{root}/rows", f"{root}/checkpoint")
    return spark.read.schema(f"{table.rows}, {minutes.ADDED}").parquet(f"{root}/rows")


def team_window_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live team table at the end of the stream: the latest total per team and hour window."""
    return minutes.latest_rows(_score_log(spark, base_dir, minutes.team_totals_table()).drop("processing_time"), "team", "window_start")


def team_score_panes_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live change log: early results after 5 minutes, one on time, and late corrections after 10 minutes."""
    return _score_log(spark, base_dir, minutes.team_panes_table()).drop("processing_time", "batch_id")


def user_score_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user score change log: each running total, an hour after the user's first unreported message."""
    return _score_log(spark, base_dir, minutes.user_updates_table()).drop("processing_time", "batch_id")


def ingest_score_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed score events from the topic's records, landed by the streaming job; the rest goes to a quarantine table."""
    root = scratch_path(spark, "topic")
    with _state_partitions(spark):
        _drain(topic.start_topic_ingestion(_table_stream(spark, base_dir, "topic_records", bytes_at_once=PORTION), f"{root}/events", f"{root}/quarantine",
                                           f"{root}/checkpoint", available_now=True))
    return spark.read.schema(f"{topic.EVENTS}, batch_id BIGINT").parquet(f"{root}/events").drop("batch_id")


def preview_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of each 10-second batch, with the first rows of the first batches printed to the console."""
    root = scratch_path(spark, "word-preview")
    stream = _table_stream(spark, base_dir, "text_lines", files_at_once=None)
    _drain(per_batch.run_per_batch(stream, words.batch_word_counts, f"{root}/counts", f"{root}/checkpoints",
                                   available_now=True, preview_rows=10))
    return spark.read.schema("batch_start TIMESTAMP, word STRING, count BIGINT").parquet(f"{root}/counts")


def trending_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words of each hour whose use rises most over the hour before, from counts that a stream keeps.

    Each portion of the stream appends its words' counts per hour, and a portion that runs again
    replaces its own. So an hour's lines may be read late, or in several portions.
    """
    root = scratch_path(spark, "hourly-words")
    stream = _table_stream(spark, base_dir, "text_lines", files_at_once=None)
    _drain(per_batch.run_per_batch(stream, per_batch.hourly_word_counts, f"{root}/counts", f"{root}/checkpoints", available_now=True))
    counts = spark.read.schema("hour_start TIMESTAMP, word STRING, count BIGINT").parquet(f"{root}/counts")
    return words.trending(counts.groupBy("hour_start", "word").agg(F.sum("count").alias("count")))


def stream_json_summary_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON summary of each 10-second batch, with its schema inferred from its own lines."""
    root = scratch_path(spark, "json-inferred")
    stream = _table_stream(spark, base_dir, "json_lines", files_at_once=None)
    _drain(per_batch.run_per_batch(stream, per_batch.json_summary_inferred, f"{root}/summary",
                                   f"{root}/checkpoints", available_now=True, preview_rows=20))
    return spark.read.schema("batch_start TIMESTAMP, a_id STRING, b_id STRING, sum_count DOUBLE, count_type STRING, missing STRING").parquet(f"{root}/summary")
