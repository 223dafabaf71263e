"""Stream aggregates: counts per key or per derived key, count and latest date.

As in a keyed stream, records whose grouping key or value is null are
skipped.  All aggregates use partial (map-side) aggregation, so a hot key
costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.times import utc_date_text


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Count records per existing key; null keys and null values are skipped."""
    return (df.where(F.col(key).isNotNull() & F.col("value").isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("count")))


def count_by(df: DataFrame, key_expr: Column, name: str) -> DataFrame:
    """Re-key every record by ``key_expr`` and count; a null new key is skipped."""
    return (df.select(key_expr.alias(name)).where(F.col(name).isNotNull())
              .groupBy(name).agg(F.count(F.lit(1)).alias("count")))


def count_and_latest(df: DataFrame, key: str = "key") -> DataFrame:
    """Per key: the record count (INT) and the UTC date of its latest ``ts``."""
    return (df.where(F.col(key).isNotNull() & F.col("value").isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).cast("int").alias("count"), F.max("ts").alias("_max_ts"))
              .select(key, "count", utc_date_text("_max_ts").alias("latest")))
