"""Time arithmetic that does not depend on the session time zone.

Window and batch boundaries are computed on epoch microseconds, so they are
aligned to 1970-01-01 00:00 UTC whatever zone the session uses. Japan time is
a fixed UTC+9 offset with no daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JST_OFFSET = "+09:00"
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
MICROS_PER_SECOND = 1_000_000
# Epoch milliseconds that still fit in a timestamp's microsecond count.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that contains ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the representable range."""
    return F.when(ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def jst_wall_clock(ts: Column) -> Column:
    """The Japan-time wall clock of an instant, as a zone-less timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit(JST_OFFSET), ts)


def format_jst(ts: Column, pattern: str = DISPLAY_FORMAT) -> Column:
    """Format an instant in Japan Standard Time, e.g. ``2026-03-02 09:00:00.000``."""
    return F.date_format(jst_wall_clock(ts), pattern)


def jst_date(ts: Column) -> Column:
    """Calendar date of an instant in Japan Standard Time."""
    day_micros = 86_400 * MICROS_PER_SECOND
    shifted = F.unix_micros(ts) + F.lit(9 * 3_600 * MICROS_PER_SECOND)
    return F.date_from_unix_date(F.floor(shifted / F.lit(day_micros)).cast("int"))
