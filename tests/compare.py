"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

EPOCH = dt.datetime(1970, 1, 1)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_key)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=_key)


def assert_same(spark_df, con, sql, label=""):
    columns, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == list(columns), f"{label}: columns {spark_df.columns} != {columns}"
    actual = rows_of_spark(spark_df)
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
