"""Word counting over text lines.

Words are the pieces of a line cut at every U+0020 space, trailing empty
pieces dropped (see :func:`tallyho.functions.text.words`); they compare
exactly, byte for byte, with no case folding or normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.text import with_value_counts, words
from tallyho.functions.times import add_seconds, epoch_floor
from tallyho.operators.ranking import top_k_with_ties

BATCH_SECONDS = 10
HOUR_SECONDS = 3_600


def with_batch_start(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Tag each line with its replay micro-batch: arrival time truncated to ``seconds``."""
    return lines.withColumn("batch_start", epoch_floor(F.col("received_at"), seconds))


def tokenize(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each line: ``*keep, position, word``."""
    staged = lines.select(*keep, words(F.col("value")).alias("_words"))
    # posexplode_outer plus a filter: a line of spaces has no word and is dropped.
    return (staged.select(*keep, F.posexplode_outer("_words").alias("position", "word"))
            .where(F.col("position").isNotNull())
            .withColumn("position", F.col("position").cast("int")))


def line_word_counts(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per line and distinct word in it: ``*keep, word, count``.

    Counted inside the line (sort and run-length), so a 1,500-word line sends
    each distinct word once to the shuffle that follows.
    """
    staged = with_value_counts(lines.select(*keep, words(F.col("value")).alias("_words")),
                               "_words", "_runs", "word", "count")
    return (staged.select(*keep, F.inline_outer("_runs"))
            .where(F.col("count").isNotNull())
            .withColumn("count", F.col("count").cast("bigint")))


def batch_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts per batch; counts start afresh in every batch."""
    per_line = line_word_counts(with_batch_start(lines), "batch_start")
    return per_line.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def total_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines, and the number of lines holding it."""
    return (line_word_counts(lines).groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("count"), F.count(F.lit(1)).alias("lines")))


def heavy_words(lines: DataFrame, support: float = 0.001, slack: float = 0.0009) -> DataFrame:
    """Words holding at least ``support`` of all word occurrences, found in bounded memory.

    Pass 1 keeps a fixed number of counters per partition (the frequent
    items summary, at most ``1 / slack`` candidates) and merges them; every
    word above ``slack`` of the total is among the candidates. Pass 2 counts
    only the candidates, through a broadcast of that bounded list, and keeps
    those at or above ``support``.
    """
    per_line = line_word_counts(lines)
    spark = lines.sparkSession
    summary = tokenize(lines).select("word").stat.freqItems(["word"], slack).collect()
    candidates = list(summary[0][0]) if summary else []
    total = per_line.agg(F.sum("count")).collect()[0][0] or 0
    if not candidates or total == 0:
        return spark.createDataFrame([], "word STRING, est_count DOUBLE")
    wanted = F.broadcast(spark.createDataFrame([(w,) for w in candidates], "word STRING"))
    counted = (per_line.join(wanted, "word", "inner").groupBy("word")
               .agg(F.sum("count").cast("double").alias("est_count")))
    return counted.where(F.col("est_count") >= F.lit(support * total))


def trending(hourly: DataFrame, k: int = 10) -> DataFrame:
    """``hour_start, rank, word, count, previous, growth``: the words whose use rises most from one hour to the next.

    ``hourly`` has (hour_start, word, count) once each. ``growth`` is the rise squared, divided by both hours' uses
    together. It is compared as a fraction of whole numbers, so that equal ones share a rank.
    """
    before = hourly.select(add_seconds(F.col("hour_start"), HOUR_SECONDS).alias("hour_start"), "word", F.col("count").alias("previous"))
    pairs = (hourly.join(before, ["hour_start", "word"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)))
             .where(F.col("count") > F.col("previous")))
    rise, uses = F.col("count") - F.col("previous"), F.col("count") + F.col("previous")
    growth = (rise.cast("double") * rise) / uses
    # Equal fractions have the same quotient, but so may two that differ by less than a double can tell.
    pairs = pairs.withColumn("growth", growth).withColumn("exact", F.struct(
        "growth", ((rise.cast("decimal(19,0)") * rise) % uses).cast("double") / uses))
    return top_k_with_ties(pairs, ["hour_start"], "exact", k).select("hour_start", "rank", "word", "count", "previous", "growth")
