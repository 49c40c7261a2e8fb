"""Reading the segment master table from the relational database that owns it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = ("id", "unit_id", "action_id", "frequency", "symbol")


def typed_rules(df: DataFrame) -> DataFrame:
    """Project the rule columns with their declared types."""
    return df.select(
        F.col("id").cast("bigint"), F.col("unit_id").cast("int"), F.col("action_id").cast("bigint"),
        F.col("frequency").cast("int"), F.col("symbol").cast("int"))


def read_rules(spark: SparkSession, url: str, user: str | None = None, password: str | None = None,
               table: str = "segment", **options: str) -> DataFrame:
    """Read every rule over JDBC, unfiltered.

    The rule table is small and fixed in size (hundreds of rows), so a single
    JDBC partition is enough; callers that filter by unit get the filter
    pushed into the database query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    return typed_rules(reader.options(**options).load())


def write_rules(df: DataFrame, url: str, user: str | None = None, password: str | None = None,
                table: str = "segment", **options: str) -> None:
    """Replace the rule table in the database (used to seed and restore it)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    writer.options(**options).save()
