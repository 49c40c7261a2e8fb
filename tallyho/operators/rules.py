"""Segment rules: validation and the frequency comparators.

A rule ``(id, unit_id, action_id, frequency, symbol)`` puts a history row in
segment ``id`` when the row holds ``action_id`` at least once and that count
``c`` satisfies the comparator: symbol 1 ``c >= frequency``, symbol 2
``c == frequency``, symbol 3 ``c <= frequency``. Both bounds are inclusive, and
an action absent from the row never matches, not even "at most" or
"exactly 0".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Comparator codes of the rule table.
AT_LEAST, EXACTLY, AT_MOST = 1, 2, 3
KNOWN_SYMBOLS = (AT_LEAST, EXACTLY, AT_MOST)


class InvalidRules(ValueError):
    """The rule table holds a rule segmentation cannot evaluate."""


def _flag_problems(rules: DataFrame) -> DataFrame:
    """Rules with a ``problems`` array (empty for a valid rule)."""
    per_id = Window.partitionBy("id")
    flagged = rules.withColumn("_copies", F.when(F.col("id").isNotNull(), F.count(F.lit(1)).over(per_id)))
    problems = F.array_compact(F.array(
        F.when(F.col("symbol").isNull() | ~F.col("symbol").isin(*KNOWN_SYMBOLS), F.lit("unknown_symbol")),
        F.when(F.col("id").isNull() | F.col("unit_id").isNull() | F.col("action_id").isNull()
               | F.col("frequency").isNull(), F.lit("null_field")),
        F.when(F.col("_copies") > 1, F.lit("duplicate_id")),
    ))
    return flagged.withColumn("problems", problems).drop("_copies")


def rule_problems(rules: DataFrame) -> DataFrame:
    """One row per rule row and defect: ``id, unit_id, problem``.

    Defects are ``unknown_symbol`` (null or not 1, 2, 3), ``null_field`` (a null
    id, unit_id, action_id or frequency) and ``duplicate_id`` (a non-null id
    carried by more than one row). The rule table is small and fixed in size,
    so the duplicate count is a window over it.
    """
    return _flag_problems(rules).select("id", "unit_id", F.explode("problems").alias("problem"))


def validate_rules(rules: DataFrame, unit: int | None = None) -> int:
    """Fail with :class:`InvalidRules` if any rule (of ``unit``, when given) is defective.

    Runs eagerly, before any history is read, so an invalid rule fails the job
    even when no history would reach it. One aggregate returns both the
    number of rules checked, which callers use to decide whether the rule
    table may be broadcast, and the number of defective ones; examples are
    fetched only when there are defects.
    """
    flagged = _flag_problems(rules)
    if unit is not None:
        flagged = flagged.where(F.col("unit_id") == F.lit(unit))
    totals = flagged.agg(F.count(F.lit(1)).alias("rules"),
                         F.count_if(F.size("problems") > 0).alias("defective")).collect()[0]
    if totals["defective"]:
        found = flagged.where(F.size("problems") > 0).select("id", "problems").limit(20).collect()
        listed = ", ".join(f"id={row['id']}: {'/'.join(row['problems'])}" for row in found)
        raise InvalidRules(f"{totals['defective']} segment rules are invalid: {listed}")
    return int(totals["rules"])


def satisfies(count: Column, frequency: Column, symbol: Column) -> Column:
    """True when an action performed ``count`` times meets the rule's comparator."""
    return (F.when(symbol == AT_LEAST, count >= frequency)
            .when(symbol == EXACTLY, count == frequency)
            .when(symbol == AT_MOST, count <= frequency)
            .otherwise(F.lit(False)))
