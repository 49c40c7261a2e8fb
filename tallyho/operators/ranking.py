"""Top-k with ties, without sorting whole groups.

``rank`` is 1 plus the number of rows of the same group with a strictly
greater value, so ties share a rank and a cut at ``k`` may keep more than
``k`` rows. Instead of ranking every row, the distinct values of each group
are counted (a map-side combined aggregate), ranked, cut at ``k``, and joined
back. The ranked table has at most one row per distinct value, and the cut
table at most ``k`` rows per group, so a huge group never lands in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, by: Sequence[str], value: str, k: int) -> DataFrame:
    """Rows of ``df`` whose rank of ``value`` (descending) within ``by`` is at most ``k``."""
    levels = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    if not by:
        # Only the k greatest distinct values can have rank <= k; take them
        # with a bounded top-k (per-partition heaps), then rank that handful.
        levels = levels.orderBy(F.col(value).desc()).limit(k)
    order = Window.partitionBy(*by).orderBy(F.col(value).desc())
    ahead = F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = (levels.withColumn("rank", (F.coalesce(ahead, F.lit(0)) + 1).cast("int"))
              .where(F.col("rank") <= k).drop("_n"))
    if not by:
        ranked = F.broadcast(ranked)  # at most k rows
    return df.join(ranked, [*by, value], "inner")
