"""Published topics: dense offsets, later and repeated runs, and log jobs on the copy."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyloom.operators import topics
from keyloom.operators.ordered import running_count_in_log
from keyloom.plans import common, sinks, words
from keyloom.session import new_run_dir


def rows_of(df):
    return [tuple(r) for r in df.select("topic", "partition", "offset", "key", "value", "src_partition", "src_offset").collect()]


def check_log(rows, in_order=True):
    """Offsets without gaps, one partition per key, and the old order of a key's records."""
    offsets, homes, order = defaultdict(list), defaultdict(set), defaultdict(list)
    for topic, partition, offset, key, _, old, at in rows:
        offsets[topic, partition].append(offset)
        if key is not None:
            homes[topic, key].add(partition)
            order[topic, key, old].append((offset, at))
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert all(len(p) == 1 for p in homes.values())
    for found in order.values() if in_order else ():
        assert [at for _, at in sorted(found)] == sorted(at for _, at in found)


@pytest.mark.parametrize("folder, begun, in_order", [("sf0.001", "offset < 300", True), ("odd", "offset < 300 and offset % 97 != 5", False)])
def test_later_runs_continue_the_log(spark, data_root, tmp_path, folder, begun, in_order):
    """The second run sees later records, and in one case also some between those of the first."""
    source, run = f"{data_root}/{folder}", new_run_dir(spark, "test_topics")
    log = common.log(spark, source)
    first = str(tmp_path / "first")
    log.where(begun).write.parquet(f"{first}/topic_records.parquet")
    before = rows_of(sinks.repartition_topics(spark, first, run_dir=run))
    check_log(before)
    after = rows_of(sinks.repartition_topics(spark, source, run_dir=run))
    check_log(after, in_order)
    assert set(before) < set(after)
    assert sorted(map(repr, after)) == sorted(map(repr, rows_of(sinks.repartition_topics(spark, source, run_dir=run))))
    wanted = log.distinct().select("topic", "key", "value", "ts", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))
    found = topics.read_topics(spark, run).select(wanted.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_log_jobs_read_the_copy(spark, small_dir):
    run = new_run_dir(spark, "test_topics")
    sinks.repartition_topics(spark, small_dir, run_dir=run)
    for job in (words.count_by_key, words.word_count, words.count_by_value):
        assert sorted(map(repr, job(spark, run).collect())) == sorted(map(repr, job(spark, small_dir).collect()))
    assert common.log(spark, run).columns == common.log(spark, small_dir).columns


def test_a_failed_run_adds_nothing(spark, small_dir, monkeypatch):
    run = new_run_dir(spark, "test_topics")
    monkeypatch.setattr(topics, "move_folder", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sinks.bulk_publish(spark, small_dir, run_dir=run)
    assert topics.read_topics(spark, run).count() == 0
    monkeypatch.undo()
    found = sinks.bulk_publish(spark, small_dir, run_dir=run)
    assert found.count() == common.records(spark, small_dir, "s1").count()
    check_log(rows_of(topics.read_topics(spark, run)))


def test_copies_go_in_the_shuffle_that_numbers_records(spark):
    rows = [(0, o, k) for o, k in enumerate("abcab")] * 2
    log = spark.createDataFrame(rows, "partition int, offset long, key string")
    counted = running_count_in_log(log, ["key"], copies=True)
    assert sorted((r.offset, r.n) for r in counted.collect()) == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 2)]
