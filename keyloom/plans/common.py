"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.sources.log import read_log, topic_records
from keyloom.sources.tables import read_courses, read_facts, read_offsets, read_requests

LOG_TABLE = "topic_records.parquet"
LOG_GLOB = "topic_records*.parquet"


def log_path(data_dir: str) -> str:
    """All log files of the folder: one table file, or several written over time."""
    return f"{data_dir}/{LOG_GLOB}"


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, log_path(data_dir))


def raw_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A topic's rows with redelivered copies still in: for idempotent aggregates."""
    return topic_records(log(spark, data_dir), topic).drop("topic")


RECORD_COLUMNS = ("partition", "offset", "key", "value", "ts")


def records(spark: SparkSession, data_dir: str, topic: str, columns=RECORD_COLUMNS,
            where=None) -> DataFrame:
    """A topic's records, one row per (partition, offset).

    ``where`` and the column list are applied before deduplication, so
    skipped records and unused columns never reach the shuffle.  Copies are
    identical rows, so the distinct rows of any projection that keeps
    (partition, offset) are exactly one per record; ``distinct`` runs as a
    hash aggregate, with no sort of long texts.
    """
    df = topic_records(log(spark, data_dir), topic)
    if where is not None:
        df = df.where(where)
    cols = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
    return df.select(*cols).distinct()


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_facts(spark, f"{data_dir}/game_facts.parquet")


def courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_courses(spark, f"{data_dir}/courses.parquet")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, f"{data_dir}/gateway_requests.parquet")


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_offsets(spark, f"{data_dir}/consumer_offsets.parquet")
