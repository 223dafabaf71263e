"""Record transforms: values, keys, token explosion and pass-through metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.functions.text import WORD_SPLIT, tokens


def map_values(df: DataFrame, fn) -> DataFrame:
    """Replace ``value`` by ``fn(value column)``; everything else is kept."""
    return df.withColumn("value", fn(F.col("value")))


def map_records(df: DataFrame, key_expr: Column, value_expr: Column) -> DataFrame:
    """Replace key and value together; both expressions see the old record."""
    return df.withColumns({"key": key_expr, "value": value_expr})


def flat_map_values(df: DataFrame, array_expr: Column, out: str = "token",
                    pos: str = "pos") -> DataFrame:
    """One row per element of ``array_expr`` with its 0-based position.

    Other columns of the record are repeated; a null or empty array gives no rows.
    """
    others = [c for c in df.columns if c != "value"]
    return df.select(*others, F.posexplode(array_expr).alias(pos, out))


def word_tokens(df: DataFrame, pattern: str = WORD_SPLIT, keep=("partition", "offset", "key", "ts")
                ) -> DataFrame:
    """Explode the lower-cased ``value`` into tokens with their position."""
    keep = [c for c in keep if c in df.columns]
    return df.where(F.col("value").isNotNull()).select(
        *keep, F.posexplode(tokens("value", pattern)).alias("pos", "token"))


RECORD_METRICS = ("records", "null_keys", "null_values", "empty_values")


def _metric_columns() -> dict:
    return {
        "records": F.count(F.lit(1)),
        "null_keys": F.count_if(F.col("key").isNull()),
        "null_values": F.count_if(F.col("value").isNull()),
        "empty_values": F.count_if(F.col("value") == F.lit("")),
    }


def peek_metrics(df: DataFrame, name: str = "peek") -> tuple[DataFrame, Observation]:
    """Pass records through unchanged while counting them as they flow.

    Returns the same rows and an ``Observation`` whose ``get`` holds the
    counts once an action has run over the returned DataFrame.  The
    metrics are computed inside the same job, with no second pass.
    """
    obs = Observation(name)
    observed = df.observe(obs, *[agg.alias(k) for k, agg in _metric_columns().items()])
    return observed, obs

