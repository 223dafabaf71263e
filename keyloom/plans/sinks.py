"""Publishing records to topic folders and typed record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import aggregates, topics
from keyloom.plans import common
from keyloom.session import new_run_dir
from keyloom.sources import typed

BULK_PUBLISH_SQL = """
SELECT DISTINCT 's1_a' AS topic, 'a' AS key, value, "partition" AS src_partition, "offset" AS src_offset
FROM topic_records WHERE topic = 's1'
"""


def bulk_publish(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every s1 value published again under key 'a' to topic s1_a.

    The topic is written as a log, in a folder per topic, which other jobs can
    read as their ``data_dir``.  Called again with the same ``run_dir`` it adds
    the records that are new.
    """
    run = run_dir or new_run_dir(spark, "bulk_publish")
    records = common.raw_topic(spark, data_dir, "s1").select(
        F.lit("s1_a").alias("topic"), F.lit("a").alias("key"), "value", "ts",
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    topics.publish(records, run)
    return topics.read_topics(spark, run).select("topic", "key", "value", "src_partition", "src_offset")


def repartition_topics(spark: SparkSession, data_dir: str, partitions: int = topics.PARTITIONS, run_dir: str | None = None) -> DataFrame:
    """Every topic copied into a log with a new number of partitions.

    All log jobs can read the copy with the run folder as their ``data_dir``.
    Called again with the same ``run_dir`` it adds the records that are new.
    """
    run = run_dir or new_run_dir(spark, "repartition_topics")
    records = common.log(spark, data_dir).withColumnsRenamed({"partition": "src_partition", "offset": "src_offset"})
    topics.publish(records, run, partitions)
    return topics.read_topics(spark, run)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key Counter records (count, latest date) written as typed record
    files and read back with the Game reader schema."""
    run = new_run_dir(spark, "typed_records")
    recs = common.records(spark, data_dir, "s1", columns=("key", "ts"),
                          where=F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn("value", F.lit(""))
    counters = aggregates.count_and_latest(recs).select("count", "latest")
    typed.write_records(counters, f"{run}/counters", typed.COUNTER_SCHEMA)
    return typed.read_records(spark, f"{run}/counters", typed.GAME_SCHEMA).select("count", "latest")
