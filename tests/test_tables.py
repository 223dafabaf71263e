"""Changelog tables: deletes, regrouping, retraction and the change log."""

import pytest
from pyspark.sql import functions as F

from keyloom.operators import aggregates, ordered, tables

# Records in arrival order in one partition: (key, value).
CHANGES = [("a", "x"), ("b", "y"), ("a", "z"), ("b", None), (None, "n"), ("c", None)]


@pytest.fixture
def changes(spark):
    rows = [(0, i, k, v) for i, (k, v) in enumerate(CHANGES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value string")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_latest_values(changes):
    assert as_dict(tables.table_latest(changes), "key", "value") == {"a": "z"}


def test_stream_count_per_key(changes):
    assert as_dict(aggregates.count_by_key(changes), "key", "count") == {"a": 2, "b": 1}


def test_current_rows_by_key(changes):
    assert as_dict(tables.table_current_count(changes), "key", "count") == {"a": 1, "b": 0}


def test_current_rows_by_value(changes):
    assert as_dict(tables.table_group_count(changes), "value", "count") == {"x": 0, "y": 0, "z": 1}


def test_append_remove_by_key(changes):
    assert as_dict(tables.append_remove_latest(changes), "key", "value") == {"a": "z", "b": ""}


def test_count_changelog_order(changes):
    rows = tables.count_changelog(changes).orderBy("partition", "offset", "phase").collect()
    # Per record: subtract (when the key held a value) before add.
    seq = [(r.key, r.phase, r["count"]) for r in sorted(rows, key=lambda r: (r.offset, r.phase != "subtract"))]
    assert seq == [("a", "add", 1), ("b", "add", 1), ("a", "subtract", 0), ("a", "add", 1), ("b", "subtract", 0)]


def test_compaction_keeps_tombstones(changes):
    got = {(r.partition, r.key): (r.offset, r.value) for r in tables.compact(changes).collect()}
    assert got == {(0, "a"): (2, "z"), (0, "b"): (3, None), (0, "c"): (5, None)}


def test_previous_value_across_segments(spark):
    from keyloom.operators.ordered import previous_in_log, running_count_in_log
    rows = [(p, o, "k", f"v{p}{o}") for p in (0, 1) for o in range(7)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, key string, value string")
    prev = {(r.partition, r.offset): (r.prev.value if r.prev else None)
            for r in previous_in_log(df, ["key"], ["value"], segment=3).collect()}
    order = [(p, o) for p in (0, 1) for o in range(7)]
    assert prev == {order[i]: (None if i == 0 else f"v{order[i-1][0]}{order[i-1][1]}") for i in range(len(order))}
    n = {(r.partition, r.offset): r.n for r in running_count_in_log(df, ["key"], segment=3).collect()}
    assert n == {order[i]: i + 1 for i in range(len(order))}


def test_carries_over_many_segments(spark, monkeypatch):
    """Segments of two offsets and spans of two segments, so every level carries."""
    monkeypatch.setattr(ordered, "SPAN", 2)
    places = [(k, p, o) for p in range(2) for o in range(40) for k in [("a", "b", "a")[(o * 7 + p) % 3]] if (o + p) % 5]
    log = spark.createDataFrame(places, "key string, partition int, offset long")
    counted = ordered.running_count_in_log(log, ["key"], segment=2)
    found = {(r.partition, r.offset): (r.n, r.prev and r.prev.offset) for r in
             ordered.previous_in_log(counted, ["key"], ["offset"], segment=2).collect()}
    for key in "ab":
        own = [(p, o) for k, p, o in places if k == key]
        assert [found[x] for x in own] == [(i + 1, own[i - 1][1] if i else None) for i in range(len(own))]
    events = log.select("key", F.col("offset").alias("pos"), F.lit(1).cast("long").alias("w"))
    sums = ordered.asof_sums(events, log.where("partition = 0").select("key", F.col("offset").alias("pos"), F.lit(1).alias("id")), ["key"], bucket_ms=2)
    for r in sums.collect():
        assert r.total == sum(k == r.key and o <= r.pos for k, _, o in places)


def test_only_keys_longer_than_a_segment_carry_payloads_over(spark, monkeypatch):
    carried, last_before = [], ordered.last_before
    monkeypatch.setattr(ordered, "last_before", lambda last, *rest: carried.append(last) or last_before(last, *rest))
    places = [("busy" if o % 4 else f"k{o % 3}", p, o) for p in range(2) for o in range(24)]
    log = spark.createDataFrame(places, "key string, partition int, offset long")
    found = {(r.partition, r.offset): r.prev and r.prev.offset for r in ordered.previous_in_log(log, ["key"], ["offset"], segment=8).collect()}
    for key in {k for k, _, _ in places}:
        own = [(p, o) for k, p, o in places if k == key]
        assert [found[place] for place in own] == [None, *(o for _, o in own[:-1])]
    assert {r.key for r in carried[0].collect()} == {"busy"}
