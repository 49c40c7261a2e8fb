"""Readers for the raw tables, with their declared schemas.

Every job names the table it reads and the columns it needs; Parquet scans
then prune the other columns and receive pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the raw tables, as DDL.
SCHEMAS = {
    "score_messages": "message_id STRING, publish_time TIMESTAMP, timestamp_ms BIGINT, value STRING",
    "user_histories": "user_id STRING NOT NULL, action_history STRING",
    "segment_rules": "id BIGINT, unit_id INT, action_id BIGINT, frequency INT, symbol INT",
    "text_lines": "line_offset BIGINT, received_at TIMESTAMP, value STRING",
    "json_lines": "line_offset BIGINT, received_at TIMESTAMP, value STRING",
    "topic_records": "partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, "
                     "headers ARRAY<STRUCT<key: STRING, value: BINARY>>",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Session setting that lets small tables be dealt over the cores; off unless the caller sets it.
SPREAD_SCANS = "spark.tallyho.spreadScans"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows over the cluster's cores, if the session asks for it.

    A small file with one row group is read by a single task, which leaves the
    parsing on one core. Sessions that work on such files can set
    ``spark.tallyho.spreadScans`` to true. Large tables are split well by the scan
    itself, and this would shuffle them for nothing.
    """
    spark = df.sparkSession
    if spark.conf.get(SPREAD_SCANS, "false") == "true":
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``columns`` of the raw table ``<base_dir>/<name>.parquet``, spread over the cores.

    The projection comes first, so only those columns are scanned and, for a
    small table, moved by the round-robin.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df.select(*columns) if columns else df)


def score_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_messages", "message_id", "publish_time", "timestamp_ms", "value")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines", "line_offset", "received_at", "value")


def json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "json_lines", "line_offset", "received_at", "value")


def segment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "segment_rules").select(
        F.col("id").cast("bigint"), F.col("unit_id").cast("int"), F.col("action_id").cast("bigint"),
        F.col("frequency").cast("int"), F.col("symbol").cast("int"))
