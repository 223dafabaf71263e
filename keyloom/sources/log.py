"""The message log: one row per delivered record of a partitioned topic.

A record is identified by (topic, partition, offset); offsets give arrival
order inside one partition.  Redelivered copies are identical rows: batch
jobs remove them with ``distinct`` over the columns they need, streams with
``dedup_records``.  Aggregates that are idempotent (max, latest by offset,
distinct sets) skip that step because copies cannot change their result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), False),
])

# The per-topic record envelope, without the topic column.
RECORD_COLUMNS = ["partition", "offset", "key", "value", "ts"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log stored as Parquet, with the fixed schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(LOG_SCHEMA.names)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files at ``path`` from the earliest file.

    ``path`` names a file, a folder of part files, or a pattern of either.
    The schema is fixed, nothing is inferred.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(LOG_SCHEMA.names)


def topic_records(log: DataFrame, topic: str) -> DataFrame:
    """Records of one topic; the filter is pushed to the Parquet scan."""
    return log.where(F.col("topic") == F.lit(topic))


def dedup_records(df: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """One row per record identity; copies are identical, so any row may stay.

    On a stream this keeps the seen identities as state, so a copy arriving
    in a later micro-batch is still dropped.
    """
    keys = [k for k in keys if k in df.columns]
    return df.dropDuplicates(keys)
