"""Strict integer parsing as JVM-side column expressions.

A strict integer is an optional ``+`` or ``-`` followed by one or more decimal
digits and nothing else: no spaces, no fraction, no exponent, no trailing line
break. Any Unicode decimal digit counts by its value (``'٣'`` is 3), so the
text is first mapped digit-for-digit onto ASCII with ``translate`` and then
checked and cast. Out-of-range values give null rather than an error.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_INTEGER = r"^[+-]?[0-9]+\z"


@lru_cache(maxsize=1)
def unicode_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database rather than listed, because there are
    several hundred of them.
    """
    source, target = [], []
    for code in range(0x80, 0x110000):
        char = chr(code)
        if unicodedata.category(char) == "Nd":
            source.append(char)
            target.append(str(unicodedata.decimal(char)))
    return "".join(source), "".join(target)


NON_ASCII = r"[^\x00-\x7F]"


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of equal value.

    Text without non-ASCII characters is passed through untouched, so the
    character mapping only runs on the rare rows that need it.
    """
    source, target = unicode_digits()
    return F.when(col.rlike(NON_ASCII), F.translate(col, source, target)).otherwise(col)


def strict_integer(col: Column, sql_type: str = "bigint", *, normalized: bool = False) -> Column:
    """Value of a strict integer string, or null when it is not one or overflows.

    ``sql_type`` is ``"int"`` for 32-bit or ``"bigint"`` for 64-bit range.
    Pass ``normalized=True`` when the digits were already mapped to ASCII.
    The common all-ASCII case is checked first; only other text is mapped.
    """
    direct = F.when(col.rlike(ASCII_INTEGER), col.try_cast(sql_type))
    if normalized:
        return direct
    source, target = unicode_digits()
    mapped = F.translate(col, source, target)
    return F.coalesce(direct, F.when(col.rlike(NON_ASCII) & mapped.rlike(ASCII_INTEGER), mapped.try_cast(sql_type)))


def is_strict_integer(col: Column, sql_type: str = "bigint", *, normalized: bool = False) -> Column:
    """True when ``col`` is a strict integer within the range of ``sql_type``."""
    return F.coalesce(strict_integer(col, sql_type, normalized=normalized).isNotNull(), F.lit(False))
