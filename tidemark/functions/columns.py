"""Small Column helpers shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or ISO text, read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def sql_ts(value) -> str:
    """A timestamp literal as SQL text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return f"TIMESTAMP '{str(value).replace('T', ' ')}'"


def missing_or_nan(c: Column) -> Column:
    """True when a number is null or NaN (NaN is not null in Spark)."""
    return c.isNull() | F.isnan(c)


def any_missing(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | missing_or_nan(F.col(c))
    return out
