"""Live score tables on the clock of publish time.

A stream arrives in portions that depend on files, triggers and restarts, yet the score
tables must not. So each portion is summed per key and minute of publish time, and a
minute is processed once it is complete. The minutes then play the part of
batches: the watermark a minute sees is the greatest event time of all earlier
minutes, and emission delays are measured from one minute to another.

What a table remembers is written for each portion beside the checkpoint, under the
portion's number, from what was written for the one before. A portion that runs
again after a failure so repeats its own output and nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.times import MICROS_PER_SECOND, add_seconds, epoch_floor, format_jst
from tallyho.operators.common import broadcast_bounded
from tallyho.operators.windows import HOUR, SMALL_TABLE_ROWS, batch_watermarks, first_batch_at
from tallyho.sources.sinks import write_batch

MINUTE = 60
MICROS = MINUTE * MICROS_PER_SECOND
CLOCK = "frontier BIGINT, wm BIGINT"
# Columns that every table's rows get when they are written.
ADDED = "processing_time STRING, batch_id BIGINT"


@dataclass(frozen=True)
class Clock:
    """Where a stream stands, in microseconds since 1970: the first minute not processed yet, and the watermark there."""

    frontier: int | None
    wm: int | None
    ended: bool = False

    @property
    def minute(self) -> float:
        """The number of the first minute not processed yet; time goes on after the end of a stream."""
        return math.inf if self.ended else -math.inf if self.frontier is None else self.frontier // MICROS


@dataclass(frozen=True)
class ScoreTable:
    """How one table follows from complete minutes.

    ``keys`` are the columns, besides the minute, that scores are summed by; with ``window_seconds``,
    ``window_start`` may be one. ``advance(sums, state, marks, clock, keep)`` returns the ``rows`` to append (the
    emission time, in Japan time, joins them) and the new ``state``. ``sums`` holds the keys, ``batch_minute``, ``score``, ``messages`` and the minute's watermark
    ``wm``; ``marks`` has each minute's watermark once. ``keep(frame, name)`` stores a step that is used twice.
    """

    keys: tuple[str, ...]
    rows: str
    state: str
    advance: Callable[..., tuple[DataFrame, DataFrame]]
    window_seconds: int | None = None


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _portion(table: ScoreTable, target: str, root: str, disorder_minutes: int) -> Callable[..., None]:
    made: dict[int, str] = {}

    def process(events: DataFrame, number: int, ended: bool = False) -> None:
        spark = events.sparkSession
        before, here = f"{root}/{number - 1}", f"{root}/{number}"

        def keep(frame: DataFrame, name: str) -> DataFrame:
            frame.write.mode("overwrite").parquet(f"{here}/{name}")
            return spark.read.schema(frame.schema).parquet(f"{here}/{name}")

        clock = Clock(*spark.read.schema(CLOCK).parquet(f"{before}/clock").first()) if number else Clock(None, None)
        # A message read too late for its minute is never lost: it joins the first minute not processed yet.
        minute = F.greatest(epoch_floor(F.col("publish_time"), MINUTE), _time(clock.frontier))
        events = events.withColumn("batch_minute", minute)
        if table.window_seconds:
            events = events.withColumn("window_start", epoch_floor(F.col("event_time"), table.window_seconds))
        by = [*table.keys, "batch_minute"]
        sums = events.groupBy(*by).agg(F.sum("score").cast("bigint").alias("score"), F.count(F.lit(1)).alias("messages"),
                                       F.max("event_time").alias("latest"))
        if number:
            waiting = spark.read.schema(sums.schema).parquet(f"{before}/sums").where(F.col("batch_minute") >= _time(clock.frontier))
            sums = sums.unionByName(waiting).groupBy(*by).agg(
                F.sum("score").alias("score"), F.sum("messages").alias("messages"), F.max("latest").alias("latest"))
        sums = keep(sums, "sums")

        newest = F.unix_micros(F.max("batch_minute")) - disorder_minutes * MICROS
        frontier = sums.agg(F.greatest(newest, F.lit(clock.frontier).cast("bigint"))).first()[0]
        complete = sums if ended else sums.where(F.col("batch_minute") < _time(frontier))
        wm = complete.agg(F.unix_micros(F.greatest(F.max("latest"), _time(clock.wm)))).first()[0]
        marks = keep(batch_watermarks(complete).withColumn("wm", F.greatest("wm", _time(clock.wm))), "marks")
        state = spark.read.schema(table.state).parquet(f"{before}/state") if number else spark.createDataFrame([], table.state)
        rows, state = table.advance(complete.join(broadcast_bounded(marks, SMALL_TABLE_ROWS), "batch_minute"), state, marks,
                                    Clock(frontier, wm, ended), keep)
        keep(state, "state")
        write_batch(rows.withColumn("processing_time", format_jst(F.current_timestamp())), target, number)
        keep(spark.createDataFrame([(frontier, wm)], CLOCK).coalesce(1), "clock")
        made[number] = here
        if number - 2 in made:
            files, folder = _folder(spark, made.pop(number - 2))
            files.delete(folder, True)

    return process


def start_score_table(events: DataFrame, table: ScoreTable, target: str, checkpoint: str, *, disorder_minutes: int = 10,
                      interval: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep appending to ``target`` what ``table`` makes of a stream of distinct score events.

    A minute is complete when a message published ``disorder_minutes`` after it has been read.
    A message read later still counts, in the first minute that is not complete. How the
    stream is cut into portions, stopped and started again changes nothing else.
    """
    process = _portion(table, target, f"{checkpoint}/minutes", disorder_minutes)
    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def finish_score_table(events: DataFrame, table: ScoreTable, target: str, checkpoint: str) -> None:
    """Process the minutes that still wait, after a stream has ended for good. ``events`` names its columns."""
    spark = events.sparkSession
    files, folder = _folder(spark, f"{checkpoint}/minutes")
    if not files.exists(folder):
        return
    last = max(int(status.getPath().getName()) for status in files.listStatus(folder))
    _portion(table, target, f"{checkpoint}/minutes", 0)(spark.createDataFrame([], events.schema), last + 1, ended=True)


def latest_rows(log: DataFrame, *keys: str) -> DataFrame:
    """The live table that a log of cumulative rows describes: the last row of each key."""
    values = [name for name in log.columns if name not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last")).select(*keys, "_last.*")


# ------------------------------------------------------------- team totals

def _end(window_seconds: int, more: int = 0) -> Column:
    return add_seconds(F.col("window_start"), window_seconds + more)


def team_totals_table(window_seconds: int = HOUR, lateness_seconds: int = 2 * HOUR, only_final: bool = False) -> ScoreTable:
    """``team, window_start, total_score, messages, last_update`` of each window that a portion changes.

    With ``only_final``, a window is reported once, when it can no longer change.

    A message counts unless its minute's watermark has reached its window's end plus the lateness. A
    window is forgotten at the same point.
    """
    def advance(sums, state, marks, clock, keep):
        closed = _end(window_seconds, lateness_seconds)
        new = sums.where(F.coalesce(F.col("wm") < closed, F.lit(True))).select(
            "team", "window_start", F.col("score").alias("total_score"), "messages", F.col("batch_minute").alias("last_update"), F.lit(True).alias("new"))
        totals = keep(state.withColumn("new", F.lit(False)).unionByName(new).groupBy("team", "window_start").agg(
            F.sum("total_score").alias("total_score"), F.sum("messages").alias("messages"),
            F.max("last_update").alias("last_update"), F.max("new").alias("new")), "totals")
        still_open = F.coalesce(_time(clock.wm) < closed, F.lit(True))
        reported = F.lit(clock.ended) | ~still_open if only_final else F.col("new")
        return totals.where(reported).drop("new"), totals.where(still_open).drop("new")

    columns = "team STRING, window_start TIMESTAMP, total_score BIGINT, messages BIGINT, last_update TIMESTAMP"
    return ScoreTable(("team", "window_start"), columns, columns, advance, window_seconds)


# ------------------------------------------- results held back for a while

def _minute_number(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / MICROS)


def _with_sums(sums: DataFrame, state: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each key's state beside its new minutes, in order. A key has a row per minute at most, however many messages."""
    minute = F.struct(_minute_number(F.col("batch_minute")).alias("minute"), "score", "messages")
    grouped = sums.groupBy(*keys).agg(F.sort_array(F.collect_list(minute)).alias("_minutes"))
    return (state.join(grouped, list(keys), "full")
            .select(*state.columns, *[F.col(f"_minutes.{name}").alias(f"{name}_each") for name in ("minute", "score", "messages")]))


def _listed(values) -> list[int]:
    return [] if values is None else [int(value) for value in values]


def _number(value) -> int | None:
    return None if value is None or pd.isna(value) else int(value)


def user_steps(total: int, count: int, due: int | None, minutes: Iterator[tuple[int, int, int]], hold: int, now: float):
    """The (minute, total, messages) that a user's new minutes and the time until ``now`` emit, then the state."""
    out = []
    for minute, score, messages in minutes:
        if due is not None and due <= minute:
            out.append((due, total, count))
            due = None
        total, count = total + score, count + messages
        due = minute + hold if due is None else due
    if due is not None and due <= now:
        out.append((due, total, count))
        due = None
    return out, (total, count, due)


def user_updates_table(hold_minutes: int = 60) -> ScoreTable:
    """``user, total_score, messages, emitted_at``: a user's running total, ``hold_minutes`` after their first unreported message."""
    def advance(sums, state, marks, clock, keep):
        now = clock.minute

        def work(batches):
            for batch in batches:
                rows = []
                for user, total, count, due, *each in batch.itertuples(index=False):
                    emitted, kept = user_steps(_number(total) or 0, _number(count) or 0, _number(due), zip(*map(_listed, each)), hold_minutes, now)
                    rows += [(user, total, count, None, at) for at, total, count in emitted]
                    rows.append((user, *kept, None))
                yield pd.DataFrame(rows, columns=["user", "total_score", "messages", "due", "at"]).astype({"due": "Int64", "at": "Int64"})

        both = _with_sums(sums, state, ("user",))
        moves = F.col("minute_each").isNotNull() | F.coalesce(F.col("due") <= F.lit(now), F.lit(False))
        both = keep(both, "both")
        done = keep(both.where(moves).mapInPandas(work, "user STRING, total_score BIGINT, messages BIGINT, due BIGINT, at BIGINT"), "done")
        rows = done.where("at is not null").select("user", "total_score", "messages", F.timestamp_seconds(F.col("at") * MINUTE).alias("emitted_at"))
        return rows, done.where("at is null").drop("at").unionByName(both.where(~moves).select(*state.columns))

    return ScoreTable(("user",), "user STRING, total_score BIGINT, messages BIGINT, emitted_at TIMESTAMP",
                      "user STRING, total_score BIGINT, messages BIGINT, due BIGINT", advance)


def pane_steps(total: int | None, on_time_done: bool, due: int | None, pane: int, minutes: Iterator[tuple[int, int, int]],
               on_time: float, close: float, early: int, late: int, now: float):
    """The (pane_index, timing, total, minute) rows of one window until ``now``, then its state, or None once it is closed.

    ``on_time`` and ``close`` are the first minutes whose watermark has reached the window's end, and
    that plus the lateness.
    """
    out, closed = [], False

    def emit(timing: str, at: float) -> None:
        nonlocal pane, due
        out.append((pane, timing, total, int(at)))
        pane, due = pane + 1, None

    def pass_time(until: float) -> None:
        nonlocal on_time_done, closed
        while not closed:
            ends = on_time if total is not None and not on_time_done else math.inf
            held = math.inf if due is None else due
            if min(ends, held, close) > until or min(ends, held, close) == math.inf:
                return
            if ends <= min(held, close):
                emit("ON_TIME", ends)
                on_time_done = True
            elif held <= close:
                emit("LATE" if on_time_done else "EARLY", held)
            else:
                if due is not None:
                    emit("LATE", close)
                closed = True

    for minute, score, _ in minutes:
        pass_time(minute)
        if closed or minute >= close:
            break
        if total is None:
            total, on_time_done = 0, minute >= on_time  # a window first seen after its end has no result on time
        total += score
        if due is None:
            due = minute + (early if minute < on_time else late)
    pass_time(now)
    return out, None if closed or total is None else (total, on_time_done, due, pane)


def team_panes_table(window_seconds: int = HOUR, lateness_seconds: int = 2 * HOUR, early_minutes: int = 5, late_minutes: int = 10) -> ScoreTable:
    """``team, window_start, pane_index, timing, total_score, emitted_at``: labelled cumulative totals.

    Changes are reported ``early_minutes`` after the first unreported message, or ``late_minutes`` once
    the watermark has passed the window's end, when an ``ON_TIME`` row is due as well. Without delays these are
    the rows of :func:`tallyho.operators.windows.pane_log`.
    """
    def advance(sums, state, marks, clock, keep):
        now = clock.minute

        def work(batches):
            for batch in batches:
                rows = []
                for row in batch.itertuples(index=False):
                    times = [math.inf if _number(time) is None else int(time) for time in (row.on_time, row.close)]
                    minutes = zip(_listed(row.minute_each), _listed(row.score_each), _listed(row.messages_each))
                    emitted, kept = pane_steps(_number(row.total), row.on_time_done is not None and bool(row.on_time_done), _number(row.due),
                                               _number(row.pane) or 0, minutes, *times, early_minutes, late_minutes, now)
                    rows += [(row.team, row.window_start, total, None, None, pane, timing, at) for pane, timing, total, at in emitted]
                    if kept:
                        total, done, due, pane = kept
                        rows.append((row.team, row.window_start, total, done, due, pane, None, None))
                yield pd.DataFrame(rows, columns=["team", "window_start", "total", "on_time_done", "due", "pane", "timing", "at"]).astype(
                    {"due": "Int64", "at": "Int64", "on_time_done": "boolean", "timing": "object"})

        both = keep(_with_sums(sums, state, ("team", "window_start")), "both")
        for name, more in (("on_time", 0), ("close", lateness_seconds)):
            ends = both.select("window_start").distinct().select("window_start", _end(window_seconds, more).alias("time"))
            reached = first_batch_at(marks, ends.select("time")).select(_minute_number(F.col("first_batch")).alias(name), "time")
            both = both.join(ends.join(reached, "time").drop("time"), "window_start", "left")
        done = keep(both.mapInPandas(work, "team STRING, window_start TIMESTAMP, total BIGINT, on_time_done BOOLEAN, due BIGINT, "
                                             "pane INT, timing STRING, at BIGINT"), "done")
        rows = done.where("timing is not null").select(
            "team", "window_start", F.col("pane").alias("pane_index"), "timing", F.col("total").alias("total_score"),
            F.timestamp_seconds(F.col("at") * MINUTE).alias("emitted_at"))
        return rows, done.where("timing is null").drop("timing", "at")

    return ScoreTable(("team", "window_start"), "team STRING, window_start TIMESTAMP, pane_index INT, timing STRING, total_score BIGINT, emitted_at TIMESTAMP",
                      "team STRING, window_start TIMESTAMP, total BIGINT, on_time_done BOOLEAN, due BIGINT, pane INT", advance, window_seconds)
