"""Epoch-millisecond helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(c) -> Column:
    """Epoch milliseconds of a timestamp, truncating any microseconds."""
    return F.unix_millis(_col(c))


def from_millis(c) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(_col(c))


def utc_date_text(c) -> Column:
    """``yyyy-MM-dd`` of a timestamp's UTC date."""
    days = F.floor(to_millis(c) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def utc_hour(c) -> Column:
    """The timestamp truncated to its UTC hour."""
    ms = to_millis(c)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))
