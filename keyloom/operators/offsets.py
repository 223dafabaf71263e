"""Consumer positions: latest commits, lag and records still to read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ordered import LOG_SEGMENT


def latest_commits(offsets: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the commit with the greatest time,
    ties broken by the greatest offset."""
    order = F.struct(F.col("committed_at"), F.col("committed_offset"))
    return (offsets.groupBy("group_id", "topic", "partition")
                   .agg(F.max_by(F.col("committed_offset"), order).alias("committed_offset")))


def log_end_offsets(log: DataFrame) -> DataFrame:
    """Per (topic, partition): 1 + the largest offset (copies do not matter)."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(offsets: DataFrame, log: DataFrame) -> DataFrame:
    """Latest committed offset, log end and lag (never negative) per group and partition."""
    ends = log_end_offsets(log)
    return (latest_commits(offsets).join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset",
                    F.coalesce(F.col("log_end_offset"), F.lit(0)).cast("bigint").alias("log_end_offset"))
            .withColumn("lag", F.greatest(F.col("log_end_offset") - F.col("committed_offset"), F.lit(0))
                        .cast("bigint")))


def records_after_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per commit, the records of its topic partition at or after its offset.

    The join key (topic, partition) has few values, so a shuffle join on it
    would put a whole partition's records in one task.  Each commit is copied
    to the offset segments it reaches and joined on (topic, partition,
    segment), which spreads records evenly.
    """
    ends = records.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    segs = (commits.join(ends, ["topic", "partition"])
                   .withColumn("_seg", F.explode(F.sequence(
                       F.floor(F.col("committed_offset") / LOG_SEGMENT).cast("bigint"),
                       F.greatest(F.floor(F.col("_end") / LOG_SEGMENT).cast("bigint"),
                                  F.floor(F.col("committed_offset") / LOG_SEGMENT).cast("bigint"))))))
    rs = records.withColumn("_seg", F.floor(F.col("offset") / LOG_SEGMENT).cast("bigint"))
    return (rs.join(segs, ["topic", "partition", "_seg"])
              .where(F.col("offset") >= F.col("committed_offset"))
              .select("group_id", "topic", "partition", "offset", "key", "value"))
