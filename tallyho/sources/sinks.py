"""Writers: replace a table, replace some partitions, append a micro-batch once.

Targets are either a path (written as Parquet, or ``fmt``) or, with
``as_table=True``, a catalog table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.common import staged


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", *, as_table: bool = False,
                    partition_by: list[str] | None = None) -> None:
    """Replace the target's whole contents with ``df``, creating it if missing.

    The new rows are first stored in the scratch folder. A job that fails on the way
    leaves the old table as it was, and ``df`` may read the table it replaces.
    """
    writer = staged(df, "replacement").write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def replace_partition(df: DataFrame, target: str, column: str, value: int | str, fmt: str = "parquet") -> None:
    """Replace the partition ``column=value`` of a table; other partitions are left as they are.

    ``df`` holds that partition's rows. Without any, the partition ends up empty.
    """
    df.drop(column).write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/{column}={value}")


def write_batch(df: DataFrame, target: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing that folder only.

    A retried batch rewrites its own folder, so the table holds each batch's
    rows exactly once however often the batch runs.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").save(target))


def preview(df: DataFrame, rows: int = 20, label: str | None = None) -> None:
    """Print the first ``rows`` rows of a (batch) result; only those rows reach the driver."""
    if label:
        print(label)
    df.show(rows, truncate=False)


def preview_batches(df: DataFrame, rows: int = 10, batches: int = 20, by: str = "batch_start") -> None:
    """Print the first ``rows`` rows of each of the first ``batches`` batches, in order of ``by``.

    Only those rows reach the driver, however much a portion of the stream holds.
    """
    others = [name for name in df.columns if name != by]
    first = F.broadcast(df.select(by).distinct().orderBy(by).limit(batches))
    place = F.row_number().over(Window.partitionBy(by).orderBy(*others))
    shown = df.join(first, by).withColumn("_place", place).where(F.col("_place") <= rows).orderBy(by, "_place")
    last = None
    for row in shown.collect():
        if row[by] != last:
            print(f"{by} {row[by]}")
            last = row[by]
        print("  ", *(f"{name}={row[name]}" for name in others))
