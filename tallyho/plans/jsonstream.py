"""JSON-stream jobs: records of JSON lines and their two-key sums.

Each public ``(spark, base_dir)`` function reads ``json_lines`` under
``base_dir``. Batches are the lines grouped by arrival time truncated to a
multiple of 10 seconds; sums start afresh in every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import records
from tallyho.sources.sinks import overwrite_table
from tallyho.sources.tables import json_lines


def parse_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records, one per object, with corrupt lines marked."""
    return records.json_records(json_lines(spark, base_dir), "line_offset").select(
        "line_offset", "record_index", "a_id", "b_id", "count", "corrupt")


def json_corrupt_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines holding no usable object, for the quarantine table."""
    return records.corrupt_lines(json_lines(spark, base_dir))


def stream_json_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of count by a_id and b_id within each 10-second batch."""
    return records.batch_summary(json_lines(spark, base_dir)).select(
        "batch_start", "a_id", "b_id", "sum_count")


def stream_json_summary_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-batch summary written in SQL over the view ``json_data``."""
    return records.batch_summary_sql(json_lines(spark, base_dir)).select(
        "batch_start", "a_id", "b_id", F.col("SUM").cast("bigint").alias("SUM"))


def json_summary_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of count and record count by a_id and b_id over the whole stream."""
    return records.total_summary(json_lines(spark, base_dir))


def run_json_quarantine(spark: SparkSession, base_dir: str, target: str, fmt: str = "parquet") -> None:
    """Write the lines holding no usable object to the quarantine table."""
    overwrite_table(json_corrupt_lines(spark, base_dir), target, fmt)
