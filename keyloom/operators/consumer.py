"""Consuming a topic in polls of bounded size, with a position committed after each.

A consumer group fetches one segment of offsets of every topic partition at a
time, deals the records into polls and hands these out one by one.  The fetched
records stay in the group's folder, so after a stop the next run goes on with
the poll after the last one committed and reads nothing twice.  Segments
without records are skipped by an index of the log, so a log may begin at any
offset and have gaps of any length.

The folder holds ``fetched/<fetch>/records`` and ``fetched/<fetch>/polls``, and
in ``committed`` empty files whose names say how many polls of a fetch are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators.ordered import LOG_SEGMENT
from keyloom.session import list_names, marker_writer

# Offsets of a topic partition that one fetch reads and numbers together.
FETCH = 16 * LOG_SEGMENT

_RECORDS = "partition int, offset bigint, key string, value string"


def _fetches(spark: SparkSession, folder: str) -> dict[str, tuple[int, int]]:
    """Committed and existing polls of each fetch, in the order of the fetches."""
    found: dict[str, tuple[int, int]] = {}
    for marker in sorted(list_names(spark, f"{folder}/committed")):
        name, done, last = marker.split(".")
        found[name] = (int(done), int(last))
    return found


def committed_positions(spark: SparkSession, folder: str) -> dict[int, int]:
    """Per topic partition, the offset after the last one whose poll was committed."""
    found: dict[int, int] = {}
    fetches = _fetches(spark, folder)
    for names, done in _whole_and_last(fetches):
        polls = spark.read.parquet(*[f"{folder}/fetched/{n}/polls" for n in names]).where(F.col("poll") <= done)
        for r in polls.groupBy("partition").agg(F.max("next_offset").alias("next")).collect():  # a row per topic partition
            found[r.partition] = max(r.next, found.get(r.partition, 0))
    return found


def _whole_and_last(fetches: dict[str, tuple[int, int]]) -> list[tuple[list[str], int]]:
    """Fetches to read together, with the last committed poll; only the newest fetch can be unfinished."""
    names = list(fetches)
    return [(part, done) for part, done in ((names[:-1], 1 << 62), (names[-1:], fetches[names[-1]][0] if names else 0)) if part]


def _segments_left(log: DataFrame, positions: dict[int, int]) -> DataFrame:
    """The log's segments that hold records still to read, with the last offset in each; reads no keys or values."""
    rest = log.select("partition", "offset")
    if positions:
        rest = rest.where((F.col("offset") >= min(positions.values())) | ~F.col("partition").isin(list(positions)))
    return rest.groupBy("partition", F.floor(F.col("offset") / FETCH).alias("segment")).agg(F.max("offset").alias("last"))


def _fetch(log: DataFrame, index: DataFrame, positions: dict[int, int], folder: str, name: str, max_records: int) -> int:
    """Writes the next segment of every partition, dealt into polls; returns how many there are."""
    spark = log.sparkSession
    known = spark.createDataFrame(list(positions.items()), "partition int, next bigint")
    start = F.coalesce("next", F.lit(0))
    ranges = (index.join(known, "partition", "left").where(F.col("last") >= start)
              .groupBy("partition").agg(F.min("segment").alias("segment"), F.first(start).alias("next"))).collect()  # a row per topic partition
    if not ranges:
        return 0
    bounds = [(r.partition, max(r.next, r.segment * FETCH), (r.segment + 1) * FETCH) for r in ranges]
    wanted = spark.createDataFrame(bounds, "partition int, low bigint, high bigint")
    near = log.where((F.col("offset") >= min(b[1] for b in bounds)) & (F.col("offset") < max(b[2] for b in bounds)))
    records = (near.join(F.broadcast(wanted), "partition").where((F.col("offset") >= F.col("low")) & (F.col("offset") < F.col("high")))
               .select("partition", "offset", "key", "value").distinct())
    # One segment a partition: at most FETCH rows are numbered together.
    number = F.row_number().over(Window.partitionBy("partition").orderBy("offset"))
    records = records.withColumn("poll", F.ceil(number / max_records))
    path = f"{folder}/fetched/{name}"
    records.write.parquet(f"{path}/records")
    polls = spark.read.parquet(f"{path}/records").groupBy("partition", "poll").agg((F.max("offset") + 1).alias("next_offset"))
    polls.write.parquet(f"{path}/polls")
    done = spark.read.parquet(f"{path}/polls").groupBy("partition").agg(F.max("next_offset").alias("next"), F.max("poll").alias("polls")).collect()
    positions.update({r.partition: r.next for r in done})
    return max(r.polls for r in done)


def consume(log: DataFrame, folder: str, max_records: int = 50, max_polls: int | None = None,
            handle: Callable[[DataFrame], None] | None = None) -> int:
    """Polls a topic until nothing is left or ``max_polls`` are done; returns how many were.

    ``log`` holds the topic's records, redelivered copies included.  A poll
    takes up to ``max_records`` records of every partition, as a group with one
    consumer per partition does.  ``handle`` is called with each poll's records
    before the poll is committed; if it raises, the next run repeats that poll.
    One run at a time may use a folder.
    """
    spark, polls = log.sparkSession, 0
    fetches = _fetches(spark, folder)
    name = next(reversed(fetches), None)
    done, last = fetches.get(name, (0, 0))
    positions, index, marker = None, None, None
    commit = marker_writer(spark, folder)
    while max_polls is None or polls < max_polls:
        if done == last:
            if index is None:
                positions = committed_positions(spark, folder)
                index = f"{folder}/index/{uuid.uuid4().hex}"
                _segments_left(log, positions).write.parquet(index)
            name, done, marker = f"{len(fetches):09d}-{uuid.uuid4().hex}", 0, None
            last = _fetch(log, spark.read.parquet(index), positions, folder, name, max_records)
            if not last:
                break
            fetches[name] = (0, last)
        if handle:
            handle(spark.read.parquet(f"{folder}/fetched/{name}/records").where(F.col("poll") == done + 1).drop("poll"))
        done, polls, before = done + 1, polls + 1, marker
        marker = f"{folder}/committed/{name}.{done:09d}.{last:09d}"
        commit(marker, before)
    return polls


def consumed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of committed polls: partition, offset, key and value."""
    found = spark.createDataFrame([], _RECORDS)
    for names, done in _whole_and_last(_fetches(spark, folder)):
        records = spark.read.parquet(*[f"{folder}/fetched/{n}/records" for n in names])
        found = found.unionByName(records.where(F.col("poll") <= done).drop("poll"))
    return found
