"""Column expressions shared by the jobs; all run inside the JVM."""

from tallyho.functions.json import integer_field, with_json_records
from tallyho.functions.numbers import ascii_digits, is_strict_integer, strict_integer
from tallyho.functions.text import split_dropping_trailing, trim_control, value_counts, with_value_counts, words
from tallyho.functions.times import add_seconds, epoch_floor, format_jst, jst_date, millis_to_timestamp

__all__ = [
    "add_seconds", "ascii_digits", "epoch_floor", "format_jst", "integer_field",
    "is_strict_integer", "jst_date", "millis_to_timestamp", "with_json_records",
    "split_dropping_trailing", "strict_integer", "trim_control", "value_counts", "with_value_counts", "words",
]
