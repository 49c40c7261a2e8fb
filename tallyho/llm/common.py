"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.common import staged
from tallyho.sources.tables import table_path

__all__ = ["fold", "read", "staged"]


def read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of the stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def fold(id_column: str, folds: int):
    """The fold of a row, from 0 to ``folds`` - 1: the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds
