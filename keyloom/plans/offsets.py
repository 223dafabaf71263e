"""Consumer-group jobs: lag, records left to read, incremental consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import consumer
from keyloom.operators import offsets as ops
from keyloom.plans import common
from keyloom.session import new_run_dir

_LATEST = """
SELECT group_id, topic, "partition", committed_offset FROM consumer_offsets
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY committed_at DESC, committed_offset DESC) = 1"""

CONSUMER_LAG_SQL = f"""
WITH l AS ({_LATEST}),
e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM topic_records GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset,
       coalesce(e.log_end_offset, 0) AS log_end_offset,
       greatest(coalesce(e.log_end_offset, 0) - l.committed_offset, 0) AS lag
FROM l LEFT JOIN e USING (topic, "partition")
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH l AS ({_LATEST}),
r AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records)
SELECT l.group_id, r.topic, r."partition", r."offset", r.key, r.value
FROM l JOIN r ON r.topic = l.topic AND r."partition" = l."partition" AND r."offset" >= l.committed_offset
"""

INCREMENTAL_CONSUME_SQL = """
SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 's1'
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.consumer_lag(common.offsets(spark, data_dir), common.log(spark, data_dir))


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group, the records after its latest committed position."""
    commits = ops.latest_commits(common.offsets(spark, data_dir))
    # What every group has read goes before copies are removed.
    lowest = commits.groupBy("topic", "partition").agg(F.min("committed_offset").alias("_lowest"))
    unread = (common.log(spark, data_dir).select("topic", "partition", "offset", "key", "value")
              .join(lowest, ["topic", "partition"]).where(F.col("offset") >= F.col("_lowest")).drop("_lowest"))
    return ops.records_after_commits(commits, unread.distinct())


def incremental_consume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Consumes s1 in polls of at most 50 records per partition, committing the
    position after each; returns everything consumed.

    Called again with the same ``run_dir`` it goes on after the last committed
    poll and takes up records that were added to the log.
    """
    run = run_dir or new_run_dir(spark, "incremental_consume")
    consumer.consume(common.raw_topic(spark, data_dir, "s1"), run)
    return consumer.consumed_records(spark, run)
