"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import scratch_path


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder, with the writer's ``options``, and read it back.

    This cuts the lineage with files every executor can read, so losing an
    executor costs no recomputation of earlier steps. The folder is new for
    each call, so a later call sees what was added to the tables meanwhile. It
    is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_bounded(table: DataFrame, max_rows: int) -> DataFrame:
    """A staged ``table`` marked for broadcast when it has at most ``max_rows`` rows.

    Within the bound the large side of a join is not shuffled; beyond it the
    join is left to a shuffle with adaptive execution.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
