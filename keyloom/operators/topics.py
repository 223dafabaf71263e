"""Writing topics as a log that every log job can read.

Published records get a partition by their key and the next free offset in it.
Offsets run without gaps: records are numbered in parallel in segments of the
log they come from, and only the segments' sizes are added up.  Each run adds
one folder of files to the log.  It appears under its final name when it is
complete, so a run that failed has added nothing, and a run repeated after that
adds only what is missing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.ordered import LOG_SEGMENT, running_count_in_log
from keyloom.session import list_names, move_folder
from keyloom.sources.log import LOG_SCHEMA

TABLE = "topic_records.parquet"
PARTITIONS = 16
SOURCE = ["src_partition", "src_offset"]
SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("src_partition", T.IntegerType()), T.StructField("src_offset", T.LongType())])


def _runs(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, f"{folder}/{TABLE}") if n.startswith("run=")]


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The log in ``folder``, with the partition and offset that each record came from."""
    if not _runs(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{folder}/{TABLE}").select(SCHEMA.names)


def _not_yet_in(records: DataFrame, log: DataFrame) -> DataFrame:
    """Records whose source place is not in the log, copies removed.

    Places are first counted by segment of the source; only segments with
    more records than the log has are compared record by record.
    """
    place = ["topic", *SOURCE]
    segment = F.floor(F.col("src_offset") / LOG_SEGMENT).alias("_segment")
    count = lambda rows, name: rows.groupBy("topic", "src_partition", segment).agg(F.count("*").alias(name))
    key = ["topic", "src_partition", "_segment"]
    open_ = count(records.select(place).distinct(), "now").join(count(log, "before"), key, "left").where("before is null or now > before")
    in_open = lambda rows: rows.withColumn("_segment", segment).join(open_.select(key), key, "left_semi").drop("_segment")
    return in_open(records).distinct().join(in_open(log.select(place)), place, "left_anti")


def publish(records: DataFrame, folder: str, partitions: int = PARTITIONS) -> None:
    """Adds records (topic, key, value, ts, src_partition, src_offset) to the log in ``folder``.

    A record is known by its topic and source place; what the log already holds
    is left as it is.  Equal keys of a topic share a partition and keep their
    order inside a source partition; records without a key are spread evenly.
    Every run on a folder must give the same number of ``partitions``.  Of two
    runs at the same time one fails and adds nothing.
    """
    spark, runs = records.sparkSession, _runs(records.sparkSession, folder)
    records = records.select("topic", "key", "value", "ts", *SOURCE)
    log = read_topics(spark, folder)
    new = _not_yet_in(records, log) if runs else records
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64(*SOURCE))
    new = new.withColumn("_to", F.pmod(spread, F.lit(partitions)).cast("int")).withColumnsRenamed({"src_partition": "partition", "src_offset": "offset"})
    placed = running_count_in_log(new, ["topic", "_to"], out="_n", copies=not runs)
    ends = log.groupBy("topic", F.col("partition").alias("_to")).agg((F.max("offset") + 1).alias("_end"))
    if runs:
        placed = placed.join(F.broadcast(ends), ["topic", "_to"], "left")  # a row per topic and partition
    else:
        placed = placed.withColumn("_end", F.lit(0))
    offset = F.col("_n") - 1 + F.coalesce("_end", F.lit(0))
    rows = placed.select("topic", F.col("_to").alias("partition"), offset.alias("offset"), "key", "value", "ts",
                         F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    unfinished = f"{folder}/_unfinished/{uuid.uuid4().hex}"
    rows.write.partitionBy("topic").option("compression", "zstd").parquet(unfinished)
    move_folder(spark, unfinished, f"{folder}/{TABLE}/run={len(runs)}")
