"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest id it can reach.

    Returns (id, component), one row per node; an empty graph gives no rows.
    Each step takes the smallest label among a node's neighbours and then the
    label of that label, so that long chains shrink by half at least. Labels
    are written after every step, and only a count reaches the driver.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("component"))
        heads = labels.select(F.col("id").alias("component"), F.col("component").alias("head"))
        step = staged(lower.join(heads, "component").select(
            "id", "before", F.least("component", "head").alias("component")), "labels")
        labels = step.select("id", "component")
        if step.where("component < before").isEmpty():
            return labels
