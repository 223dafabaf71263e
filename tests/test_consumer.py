"""Consuming a topic poll by poll: late starts, gaps, stops, and logs that grow."""

import pytest
from pyspark.sql import functions as F

from keyloom.operators import consumer
from keyloom.plans import common
from keyloom.session import list_names, new_run_dir

#: Partition 0 begins late and has a long gap, partition 1 is short, every third record came twice.
OFFSETS = [(0, o) for o in [*range(60_000, 60_100), *range(200_000, 200_130)]] + [(1, o) for o in range(7)]


def log_of(spark, offsets):
    rows = [(p, o, f"k{o % 5}", None if o % 11 == 0 else f"v{o}") for p, o in offsets for _ in range(2 if o % 3 == 0 else 1)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value string")


def places(records):
    return sorted((r.partition, r.offset) for r in records.collect())


def test_late_start_and_gaps(spark):
    folder = new_run_dir(spark, "test_consumer")
    assert consumer.consume(log_of(spark, OFFSETS), folder) == 2 + 3
    found = consumer.consumed_records(spark, folder)
    assert places(found) == sorted(OFFSETS)
    assert consumer.committed_positions(spark, folder) == {0: 200_130, 1: 7}


def test_stops_between_polls_and_grows(spark):
    """A handler that fails leaves its poll to the next run; later records are taken up."""
    folder, log, seen = new_run_dir(spark, "test_consumer"), log_of(spark, OFFSETS[:170]), []

    def handle(records):
        found = places(records)
        if len(seen) == 2 and found[0] not in failed:
            failed.append(found[0])
            raise RuntimeError("stopped")
        seen.append(found)

    failed = []
    assert consumer.consume(log, folder, max_records=20, max_polls=1, handle=handle) == 1
    with pytest.raises(RuntimeError, match="stopped"):
        consumer.consume(log, folder, max_records=20, handle=handle)
    assert places(consumer.consumed_records(spark, folder)) == sorted(x for poll in seen for x in poll) == sorted(OFFSETS)[:40]
    consumer.consume(log, folder, max_records=20, handle=handle)
    consumer.consume(log_of(spark, OFFSETS), folder, max_records=20, handle=handle)
    assert consumer.consume(log_of(spark, OFFSETS), folder, max_records=20, handle=handle) == 0
    assert sorted(x for poll in seen for x in poll) == sorted(OFFSETS) == places(consumer.consumed_records(spark, folder))
    assert all(sum(p == part for p, _ in poll) <= 20 for poll in seen for part in (0, 1))


def test_empty_topic(spark):
    folder = new_run_dir(spark, "test_consumer")
    assert consumer.consume(log_of(spark, OFFSETS).limit(0), folder) == 0
    assert consumer.consumed_records(spark, folder).count() == 0


def test_values_are_kept(spark, small_dir):
    folder = new_run_dir(spark, "test_consumer")
    consumer.consume(common.raw_topic(spark, small_dir, "s1"), folder)
    wanted = common.records(spark, small_dir, "s1", columns=("key", "value"))
    found = consumer.consumed_records(spark, folder)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert found.where(F.col("value").isNull()).count() > 0


def test_long_logs_take_few_fetches(spark):
    """Records far apart in a partition are fetched together, and one marker per fetch is left."""
    folder = new_run_dir(spark, "test-fetches")
    log = spark.range(0, 400_000, 4_000).selectExpr("0 AS partition", "id AS offset", "'k' AS key", "'v' AS value")
    assert consumer.consume(log, folder, max_records=10) == 10
    assert len(list_names(spark, f"{folder}/committed")) == 1
    assert consumer.consumed_records(spark, folder).count() == 100
