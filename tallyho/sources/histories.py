"""Reading exported user histories with their declared schema.

The export declares ``user_id STRING NOT NULL, action_history STRING``. File
readers do not enforce ``NOT NULL`` (a CSV reader turns an empty field into
null), so the reader checks it with ``assert_true``: a row without a user_id
fails the job while the rows stream through, with no extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.tables import spread

HISTORY_SCHEMA = "user_id STRING, action_history STRING"


def require_user_id(df: DataFrame) -> DataFrame:
    """Fail the job on any row whose user_id is null; otherwise pass rows unchanged.

    The check is a filter, so it runs even when a caller reads only some columns.
    """
    failure = F.raise_error(F.lit("user_histories: a row has no user_id"))
    return (df.where(F.when(F.col("user_id").isNull(), failure).otherwise(F.lit(True)))
            .select("user_id", "action_history"))


def read_histories(spark: SparkSession, source: str, fmt: str = "parquet",
                   **options: str) -> DataFrame:
    """Read the history export.

    ``fmt`` is ``"table"`` for a catalog table name, ``"csv"`` for a headerless
    delimited export (read with the declared schema, never inferred), or any
    file format Spark can load (``"parquet"``, ``"orc"``, ...).
    """
    if fmt == "table":
        raw = spark.read.table(source)
    elif fmt == "csv":
        reader = spark.read.schema(HISTORY_SCHEMA).option("header", "false").option("mode", "FAILFAST")
        raw = reader.options(**options).csv(source)
    else:
        raw = spark.read.format(fmt).options(**options).load(source)
    typed = raw.select(F.col("user_id").cast("string"), F.col("action_history").cast("string"))
    return require_user_id(spread(typed))
