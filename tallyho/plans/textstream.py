"""Text-stream jobs: words of free-text lines, per 10-second batch and overall.

Each public ``(spark, base_dir)`` function reads ``text_lines`` under
``base_dir``. Batches are the lines grouped by arrival time truncated to a
multiple of 10 seconds since the epoch; counts never carry across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.operators import words
from tallyho.operators.ranking import top_k_with_ties
from tallyho.sources.tables import text_lines


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of every line with its 0-based position."""
    return words.tokenize(text_lines(spark, base_dir), "line_offset")


def stream_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of each 10-second batch."""
    return words.batch_word_counts(text_lines(spark, base_dir)).select("batch_start", "word", "count")


def stream_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words of each batch, ties included."""
    counts = words.batch_word_counts(text_lines(spark, base_dir))
    return top_k_with_ties(counts, ["batch_start"], "count", 10).select("batch_start", "rank", "word", "count")


def word_counts_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences and line count of every word over the whole stream."""
    return words.total_word_counts(text_lines(spark, base_dir))


def approx_heavy_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words with at least 0.1% of all occurrences, found with bounded memory."""
    return words.heavy_words(text_lines(spark, base_dir))
