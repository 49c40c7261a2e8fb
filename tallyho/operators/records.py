"""JSON line records and their two-key summaries.

Each non-blank line yields records (see :mod:`tallyho.functions.json`); a
corrupt line yields one all-null record, which forms its own group in the
summaries, as a batch query over the raw lines would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.json import with_json_records
from tallyho.operators.words import with_batch_start

SUMMARY_VIEW = "json_data"

# The per-batch summary as SQL over a batch's records registered as ``json_data``.
BATCH_SUMMARY_SQL = """
SELECT batch_start, a_id, b_id, SUM(count) AS SUM
FROM json_data
GROUP BY batch_start, a_id, b_id
"""


def json_records(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per record: ``*keep, record_index, a_id, b_id, count, corrupt``."""
    staged = with_json_records(lines.select(*keep, "value"), "value", "_records")
    return (staged.select(*keep, F.inline_outer("_records"))
            .where(F.col("record_index").isNotNull()))


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines holding neither one object nor an array of objects."""
    records = json_records(lines, "line_offset", "received_at", "value")
    return records.where(F.col("corrupt")).select("line_offset", "received_at", "value")


def summary(records: DataFrame, *keys: str) -> DataFrame:
    """Sum of ``count`` per ``(*keys, a_id, b_id)``; nulls group together."""
    return (records.groupBy(*keys, "a_id", "b_id")
            .agg(F.sum("count").cast("bigint").alias("sum_count")))


def batch_summary(lines: DataFrame) -> DataFrame:
    """Per 10-second batch: sum of count by a_id and b_id, afresh in every batch."""
    return summary(json_records(with_batch_start(lines), "batch_start"), "batch_start")


def batch_summary_sql(lines: DataFrame) -> DataFrame:
    """The per-batch summary computed by SQL over the records registered as ``json_data``."""
    records = json_records(with_batch_start(lines), "batch_start")
    records.createOrReplaceTempView(SUMMARY_VIEW)
    return records.sparkSession.sql(BATCH_SUMMARY_SQL)


def total_summary(lines: DataFrame) -> DataFrame:
    """Sum of count and number of records by a_id and b_id over all lines."""
    return (json_records(lines).groupBy("a_id", "b_id")
            .agg(F.sum("count").cast("bigint").alias("sum_count"), F.count(F.lit(1)).alias("records")))
