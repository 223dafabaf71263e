"""Typed record files: Avro container files with writer and reader schemas.

Records are written with a writer schema and read with a reader schema;
fields resolve by name, and a field missing from the written records takes
the reader schema's default.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# The Avro file format class, named in full so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Counter: a record count and the date of the latest record.
COUNTER_SCHEMA = json.dumps({
    "type": "record", "name": "Counter", "namespace": "keyloom.models",
    "fields": [{"name": "count", "type": "int"}, {"name": "latest", "type": "string"}],
})

# Game: the same fields as read by the game service, with defaults.
GAME_SCHEMA = json.dumps({
    "type": "record", "name": "Game", "namespace": "keyloom.models",
    "fields": [{"name": "count", "type": "int", "default": 0},
               {"name": "latest", "type": ["null", "string"], "default": None}],
})

# Course: a course id and name.
COURSE_SCHEMA = json.dumps({
    "type": "record", "name": "Course", "namespace": "keyloom.models",
    "fields": [{"name": "id", "type": "string"}, {"name": "name", "type": "string"}],
})


def write_records(df: DataFrame, path: str, schema: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).option("avroSchema", schema).mode(mode).save(path)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(path)
