"""JSON line decoding into summary records, on Spark's VARIANT type.

A line is parsed once with ``try_parse_json``, which stops after the first
value and ignores what follows. So the line is parsed as the first element of an
array whose second is the line's own hash: text after the value, a second value or a
stray bracket then breaks the array or changes its length. Then:

* a blank line (only JSON whitespace) gives no record;
* one JSON object gives one record;
* an array whose elements are all objects gives one record per element;
* anything else is corrupt and gives one record whose fields are all null. That
  includes an object that repeats a key, since it doesn't say which value holds.

A field takes its value only when it is a JSON integer (no fraction, no
exponent) that fits in 64 bits; a quoted number, ``3.0``, ``1e3``, a nested
value or an oversized integer gives null. Field names are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_FIELDS = ("a_id", "b_id", "count")
BLANK_LINE = r"^[ \t\r\n]*\z"


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def integer_field(v: Column, name: str) -> Column:
    """The value of a top-level field when it is a 64-bit JSON integer, else null."""
    field = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def _with_parsed_lines(df: DataFrame, value: Column) -> DataFrame:
    """Add ``_parsed``, ``_elements`` and ``_kind`` (``blank``, ``object``, ``array`` or ``corrupt``) of each line."""
    mark = F.md5(value)
    staged = df.withColumn("_whole", F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>"))
    alone = (F.size("_whole") == 2) & (F.try_variant_get(F.get("_whole", F.lit(1)), "$", "string") == mark)
    staged = staged.withColumn("_parsed", F.when(alone, F.get("_whole", F.lit(0))))
    staged = staged.withColumn("_elements", F.try_variant_get(F.col("_parsed"), "$", "array<variant>"))
    return staged.withColumn(
        "_kind",
        F.when(value.rlike(BLANK_LINE), F.lit("blank"))
        .when(_is_object(F.col("_parsed")), F.lit("object"))
        .when(F.col("_elements").isNotNull() & F.forall(F.col("_elements"), _is_object), F.lit("array"))
        .otherwise(F.lit("corrupt")),
    ).drop("_whole")


def with_json_objects(df: DataFrame, value_col: str = "value", out_col: str = "objects") -> DataFrame:
    """Add ``out_col``: the line's objects as variants, none for a blank line, and one null for a corrupt one."""
    kind = F.col("_kind")
    objects = (F.when(kind == "object", F.array("_parsed")).when(kind == "array", F.col("_elements"))
               .when(kind == "corrupt", F.array(F.lit(None).cast("variant"))))
    return _with_parsed_lines(df, F.col(value_col)).withColumn(out_col, objects).drop("_parsed", "_elements", "_kind")


def with_json_records(df: DataFrame, value_col: str = "value", out_col: str = "records",
                      fields: Sequence[str] = SUMMARY_FIELDS) -> DataFrame:
    """Add ``out_col``: the line's records as ``struct(record_index, <fields>, corrupt)``.

    Explode it with ``inline`` to get one row per record. The line is parsed
    once, in its own projection, and the parsed value is then classified and
    read; each step is a JVM expression.
    """
    staged = _with_parsed_lines(df, F.col(value_col))

    def record(v: Column | None, index: Column, corrupt: bool) -> Column:
        cols = [index.cast("int").alias("record_index")]
        for name in fields:
            cols.append((F.lit(None).cast("bigint") if v is None else integer_field(v, name)).alias(name))
        cols.append(F.lit(corrupt).alias("corrupt"))
        return F.struct(*cols)

    kind = F.col("_kind")
    records = (
        F.when(kind == "blank", F.filter(F.array(record(None, F.lit(0), False)), lambda r: F.lit(False)))
        .when(kind == "object", F.array(record(F.col("_parsed"), F.lit(0), False)))
        .when(kind == "array", F.transform(F.col("_elements"), lambda e, i: record(e, i, False)))
        .otherwise(F.array(record(None, F.lit(0), True)))
    )
    return staged.withColumn(out_col, records).drop("_parsed", "_elements", "_kind")
