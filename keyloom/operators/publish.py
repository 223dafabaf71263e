"""Writing records into a folder per topic, for readers that need no offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topics(published: DataFrame, folder: str, mode: str = "append") -> None:
    """Write published records partitioned by topic, one sub-folder per topic."""
    published.write.mode(mode).partitionBy("topic").parquet(folder)
