"""Splitting and trimming with the semantics of a JVM ``String.split``.

Spark's ``split`` keeps trailing empty pieces; the jobs here discard them, the
way the original line parsers did. Leading and inner empty pieces are kept,
an empty string gives one empty piece, and a string made only of delimiters
gives no piece at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, which a JVM String.trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def split_dropping_trailing(col: Column, delimiter: str) -> Column:
    """Split on a literal one-character ``delimiter``, dropping trailing empties."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    escaped = re.escape(delimiter)
    stripped = F.rtrim(col, F.lit(delimiter))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def words(col: Column) -> Column:
    """The words of a text line: cut at every U+0020 space, trailing empties dropped.

    ``'a b a'`` gives ``[a, b, a]``, ``' a'`` gives ``['', a]``, ``''`` gives
    ``['']`` and ``'   '`` gives ``[]``. Tabs, no-break spaces and carriage
    returns stay inside words.
    """
    stripped = F.rtrim(col)  # removes trailing U+0020 only
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def trim_control(col: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, as ``String.trim`` does."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def run_starts(sorted_array: Column) -> Column:
    """Indexes where a new run of equal values begins in a sorted array."""
    n = F.size(sorted_array)
    # For an empty array the sequence is [0], which the ``i < n`` test removes.
    return F.filter(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: (i < n) & ((i == 0) | (F.get(sorted_array, i) != F.get(sorted_array, i - 1))),
    )


def value_counts(sorted_array: Column, starts: Column, value_name: str = "value",
                 count_name: str = "count") -> Column:
    """Array of ``struct(value, count)``, one per run of a sorted array.

    Both arguments must be plain column references (see
    :func:`with_value_counts`): Spark does not share a subexpression across
    lambda invocations, so an inline sort or run search would be recomputed
    for every element.
    """
    n = F.size(sorted_array)
    return F.transform(
        starts,
        lambda start, j: F.struct(
            F.get(sorted_array, start).alias(value_name),
            (F.coalesce(F.get(starts, j + 1), n) - start).cast("int").alias(count_name),
        ),
    )


def with_value_counts(df: DataFrame, array_col: str, out_col: str, value_name: str = "value",
                      count_name: str = "count") -> DataFrame:
    """Add ``out_col``: the distinct elements of ``array_col`` with their counts.

    Sort, run search and counting are three projections, so each runs once
    per row: O(n log n) per array, and no shuffle.
    """
    sorted_col, starts_col = f"_{out_col}_sorted", f"_{out_col}_starts"
    staged = df.withColumn(sorted_col, F.array_sort(F.col(array_col)))
    staged = staged.withColumn(starts_col, run_starts(F.col(sorted_col)))
    counted = staged.withColumn(
        out_col, value_counts(F.col(sorted_col), F.col(starts_col), value_name, count_name))
    return counted.drop(sorted_col, starts_col)
