"""Side tables: rule-engine facts, courses, gateway requests, consumer commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSITION = T.StructType([
    T.StructField("x", T.LongType(), True),
    T.StructField("y", T.LongType(), True),
])

FACT_SCHEMA = T.StructType([
    T.StructField("fact_seq", T.LongType(), False),
    T.StructField("fact_type", T.StringType(), True),
    T.StructField("game_id", T.StringType(), True),
    T.StructField("player_id", T.StringType(), True),
    T.StructField("position", POSITION, True),
    T.StructField("fire_range", T.LongType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("item_type", T.StringType(), True),
    T.StructField("fire_length", T.LongType(), True),
    T.StructField("added_at", T.TimestampType(), True),
    T.StructField("direction", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

COURSE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("route", T.StringType(), False),
    T.StructField("arg", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), False),
])

OFFSET_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("committed_offset", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def read_courses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COURSE_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSET_SCHEMA).parquet(path)
