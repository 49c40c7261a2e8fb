"""Scoreboard jobs over the game-score message stream.

Each public ``(spark, base_dir)`` function reads ``score_messages`` under
``base_dir``. They share one parse: valid messages, each ``message_id`` once
(see :mod:`tallyho.operators.scores`). Event time is always the message's
``timestamp_ms`` attribute.

Windowed totals follow the live scoreboard: messages are replayed in
minute batches of publish time, and a message is dropped once its batch's
watermark is past its window's end plus the allowed lateness (see
:mod:`tallyho.operators.windows`). User totals never reset and never drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.times import MICROS_PER_SECOND, epoch_floor, format_jst, jst_date
from tallyho.operators import scores, sessions, windows
from tallyho.operators.ranking import top_k_with_ties
from tallyho.sources.sinks import overwrite_table
from tallyho.sources.tables import score_messages

HOUR, MINUTE = windows.HOUR, windows.MINUTE


def _events(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Valid messages, each once, with ``columns`` (all event columns when none are named).

    Naming the columns keeps the de-duplication shuffle narrow.
    """
    valid = scores.valid_messages(score_messages(spark, base_dir))
    return scores.once_per_message(valid, *(columns or (*scores.EVENT_COLUMNS, "publish_time", "timestamp_ms")))


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages with copies still present; the window jobs de-duplicate what they need."""
    return scores.valid_messages(score_messages(spark, base_dir))


# ------------------------------------------------------- parsing and audit

def parse_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed score events, one per valid distinct message."""
    return _events(spark, base_dir).select(*scores.EVENT_COLUMNS)


def user_play_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's play sessions; half an hour without a message ends one."""
    return sessions.play_sessions(_valid(spark, base_dir))


def score_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid messages with the first failing reason, for quarantine and replay."""
    return scores.rejected_messages(score_messages(spark, base_dir))


def score_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per reason and UTC day of publish time, to watch ingest quality."""
    rejects = scores.rejected_messages(score_messages(spark, base_dir))
    day = F.date_from_unix_date(F.floor(F.unix_micros("publish_time") / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
    return (rejects.withColumn("day", day).groupBy("day", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def dedup_score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message exactly once, valid or not."""
    return scores.distinct_messages(score_messages(spark, base_dir))


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered more than once, with the number of copies."""
    return scores.redeliveries(score_messages(spark, base_dir))


def event_time_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages whose payload timestamp differs from the event-time attribute."""
    return (_events(spark, base_dir, "user", "team", "timestamp_ms", "payload_ts")
            .where(F.col("payload_ts") != F.col("timestamp_ms"))
            .select("message_id", "user", "team", "timestamp_ms", "payload_ts"))


def event_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per team and delay bucket (publish time minus event time), with the largest delay."""
    delay = F.unix_micros("publish_time") - F.unix_micros("event_time")
    minute = 60 * MICROS_PER_SECOND
    bucket = (F.when(F.col("_delay") < 0, "ahead")
              .when(F.col("_delay") < minute, "under_1m")
              .when(F.col("_delay") < 10 * minute, "1m_10m")
              .when(F.col("_delay") < 60 * minute, "10m_60m")
              .when(F.col("_delay") < 180 * minute, "1h_3h")
              .otherwise("3h_plus"))
    return (_events(spark, base_dir, "team", "publish_time", "event_time")
            .withColumn("_delay", delay).withColumn("bucket", bucket)
            .groupBy("team", "bucket")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("_delay").alias("_max"))
            .select("team", "bucket", "messages",
                    F.floor(F.col("_max") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds")))


# --------------------------------------------------------- window totals

def team_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final team totals per hour window, late messages accepted for two hours past the end."""
    return windows.window_totals(_valid(spark, base_dir), HOUR, 2 * HOUR)


def team_window_totals_final_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team totals per two-minute window emitted once at close; late messages discarded."""
    return windows.window_totals(_valid(spark, base_dir), 2 * MINUTE, 0)


def team_window_totals_short(spark: SparkSession, base_dir: str) -> DataFrame:
    """The short preset: two-minute windows, late messages accepted for ten hours."""
    return windows.window_totals(_valid(spark, base_dir), 2 * MINUTE, 600 * MINUTE)


def team_score_panes_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The EARLY / ON_TIME / LATE change log of the hourly scoreboard, replayed without delays."""
    return windows.pane_log(_valid(spark, base_dir), HOUR, 2 * HOUR)


def late_score_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the hourly scoreboard discards as too late."""
    return windows.late_drops(_valid(spark, base_dir), HOUR, 2 * HOUR)


def team_window_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed versus complete totals per team and hour window."""
    return windows.reconciliation(_valid(spark, base_dir), HOUR, 2 * HOUR)


def fair_team_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly team totals without users far above the hour's mean, so that bots and shared accounts don't decide."""
    return windows.fair_totals(_valid(spark, base_dir), HOUR)


def top_team_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three leading teams of every hour window, ties included."""
    totals = team_window_totals(spark, base_dir)
    return top_k_with_ties(totals, ["window_start"], "total_score", 3).select(
        "window_start", "rank", "team", "total_score")


def team_score_report_jst(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly team totals with window start and emission time written in Japan time."""
    totals = team_window_totals(spark, base_dir)
    return totals.select("team", format_jst(F.col("window_start")).alias("window_start"), "total_score",
                         format_jst(F.current_timestamp()).alias("processing_time"))


# ------------------------------------------------- totals without lateness

def team_daily_totals_jst(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team totals per Japan calendar day."""
    return (_events(spark, base_dir, "team", "user", "score", "event_time")
            .withColumn("day", jst_date(F.col("event_time")))
            .groupBy("team", "day")
            .agg(F.sum("score").cast("bigint").alias("total_score"), F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("user").alias("distinct_users")))


def team_window_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players and messages per team and hour window of event time."""
    return (_events(spark, base_dir, "team", "user", "event_time")
            .withColumn("window_start", epoch_floor(F.col("event_time"), HOUR))
            .groupBy("team", "window_start")
            .agg(F.count_distinct("user").alias("active_users"), F.count(F.lit(1)).alias("messages")))


def approx_team_window_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct players per team and hour window (HyperLogLog++, about 1% error)."""
    return (_events(spark, base_dir, "team", "user", "event_time")
            .withColumn("window_start", epoch_floor(F.col("event_time"), HOUR))
            .groupBy("team", "window_start")
            .agg(F.approx_count_distinct("user", 0.01).cast("double").alias("approx_users"),
                 F.count(F.lit(1)).alias("messages")))


def approx_team_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per team, in bounded memory."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10_000)
    return (_events(spark, base_dir, "team", "score").groupBy("team")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
            .select("team", "messages", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def user_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time total and message count per user, with the emission time in Japan time."""
    return (_events(spark, base_dir, "user", "score").groupBy("user")
            .agg(F.sum("score").cast("bigint").alias("total_score"), F.count(F.lit(1)).alias("messages"))
            .withColumn("processing_time", format_jst(F.current_timestamp())))


def user_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top 100 users by all-time total, ties included."""
    totals = (_events(spark, base_dir, "user", "score").groupBy("user")
              .agg(F.sum("score").cast("bigint").alias("total_score"), F.count(F.lit(1)).alias("messages")))
    return top_k_with_ties(totals, [], "total_score", 100).select("rank", "user", "total_score", "messages")


def user_team_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who scored for more than one team, with the team of their first message."""
    first = F.min_by("team", F.struct("event_time", "message_id"))
    return (_events(spark, base_dir, "user", "team", "event_time").groupBy("user")
            .agg(F.count_distinct("team").alias("teams"), F.count(F.lit(1)).alias("messages"),
                 first.alias("first_team"))
            .where(F.col("teams") >= 2))


def player_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the players who first played on a day (in Japan), the share that plays again on each later day."""
    return sessions.retention(_valid(spark, base_dir))


# ------------------------------------------------------- production jobs

def run_score_quarantine(spark: SparkSession, base_dir: str, rejects_target: str, drops_target: str,
                         fmt: str = "parquet") -> None:
    """Write invalid messages (with reason) and late-dropped messages to their side tables."""
    overwrite_table(score_message_rejects(spark, base_dir), rejects_target, fmt)
    overwrite_table(late_score_drops(spark, base_dir), drops_target, fmt)
