"""Sliding windows: boundary and late-data cases, and a brute-force model."""

import datetime as dt
from collections import Counter
from itertools import groupby

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from pyspark.sql import functions as F

from keyloom.operators import windows as W


def records(spark, rows):
    """rows: (key, ms, value, partition, offset)."""
    data = [(p, o, k, v, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)) for k, ms, v, p, o in rows]
    return spark.createDataFrame(data, "partition int, offset bigint, key string, value string, ts timestamp")


def table(spark, rows, size, grace=None, bucket=None):
    recs = W.annotate_records(records(spark, rows), grace)
    wins = W.window_table(recs, size, lateness=grace is not None, with_items=True, bucket_ms=bucket)
    return {(r.key, r.start_ms): (r.end_ms, r["count"], "".join(i.value for i in r["items"]))
            for r in wins.collect()}


BOUNDARY = [("a", 100000, "x", 0, 0), ("b", 100000, "q", 0, 1), ("a", 110000, "y", 0, 2),
            ("a", 130000, "z", 0, 3), ("a", 130001, "w", 0, 4)]


def test_boundaries_fold_order_and_dedup(spark):
    got = table(spark, BOUNDARY, 30000, bucket=40000)
    assert got == {
        ("a", 70000): (100000, 1, "x"),
        ("a", 80000): (110000, 2, "xy"),
        ("a", 100000): (130000, 3, "xyz"),
        ("a", 100001): (130001, 3, "yzw"),
        ("a", 110001): (140001, 2, "zw"),
        ("a", 130001): (160001, 1, "w"),
        ("b", 70000): (100000, 1, "q"),
    }


LATE = [("a", 100000, "1", 0, 0), ("a", 102000, "2", 0, 1), ("a", 101500, "3", 0, 2), ("a", 60000, "4", 0, 3)]


def test_grace_one_second(spark):
    got = {s: c for (_, s), (_, c, _) in table(spark, LATE, 30000, 1000).items()}
    assert got == {70000: 1, 71500: 2, 72000: 3, 100001: 2, 101501: 1}


def test_no_grace(spark):
    got = {s: c for (_, s), (_, c, _) in table(spark, LATE, 30000, 0).items()}
    assert got == {70000: 1, 72000: 3, 100001: 2, 101501: 1}


def test_late_report_marks_dropped(spark):
    recs = W.annotate_records(records(spark, LATE), 1000)
    wins = W.window_table(recs, 30000, lateness=True)
    rep = {r.offset: (r.lateness_ms, r.dropped) for r in W.late_records(recs, wins, 30000).collect()}
    assert rep == {3: (42000, True)}


def test_count_updates_are_ranks(spark):
    wins = W.sliding_counts(records(spark, BOUNDARY), 30000)
    ups = sorted((r.key, r.value) for r in W.count_updates(wins).collect())
    # a's windows hold 1, 2, 3, 3, 2, 1 records; b's one window holds 1.
    expect = sorted([("a", str(i)) for n in (1, 2, 3, 3, 2, 1) for i in range(1, n + 1)] + [("b", "1")])
    assert ups == expect


def test_equal_count_updates_are_written_side_by_side(spark, monkeypatch):
    """Windows share most of their counts; those rows cost next to nothing when they follow each other."""
    monkeypatch.setattr(W, "EQUAL_ROWS", 1000)
    runs = [("a", 5), ("a", 3), ("a", 5), ("b", 2), ("b", 4), (None, 2)] * 3
    ups = W.count_updates(spark.createDataFrame(runs, "key string, count bigint"))
    parts = [[tuple(r) for r in part] for part in ups.select("key", "value").rdd.glom().collect()]
    assert Counter(r for part in parts for r in part) == Counter((k, str(i)) for k, n in runs for i in range(1, n + 1))
    for part in parts:
        assert len(list(groupby(part))) == len(set(part))


def test_many_equal_count_updates_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(W, "EQUAL_ROWS", 4)
    ups = W.count_updates(spark.createDataFrame([("a", 2)] * 101, "key string, count bigint"))
    assert Counter(r.value for r in ups.collect()) == {"1": 101, "2": 101}


def brute_force(rows, size, grace):
    """Direct reading of the window rules, record by record."""
    by_part = {}
    for k, t, v, p, o in rows:
        by_part.setdefault(p, []).append((o, t, k, v))
    u_of = {}
    for p, recs in by_part.items():
        top = None
        for o, t, k, v in sorted(recs):
            if k is None:
                continue
            top = t if top is None else max(top, t)
            u_of[(p, o)] = top - grace if grace is not None else None
    out = {}
    keyed = [(k, t, v, p, o) for k, t, v, p, o in rows if k is not None]
    for key in {r[0] for r in keyed}:
        mine = [r for r in keyed if r[0] == key]
        for s in {t - size for _, t, _, _, _ in mine} | {t + 1 for _, t, _, _, _ in mine}:
            e = s + size
            taken = [r for r in mine if s <= r[1] <= e and (grace is None or e >= u_of[(r[3], r[4])])]
            defining = [r for r in mine if r[1] == e or r[1] == s - 1]
            is_open = grace is None or any(e >= u_of[(r[3], r[4])] for r in defining)
            if is_open and taken:
                vals = "".join(r[2] for r in sorted(taken, key=lambda r: (r[3], r[4])))
                out[(key, s)] = (e, len(taken), vals)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(1000, 1060), st.sampled_from("xyz"),
              st.integers(0, 1)),
    min_size=1, max_size=25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, grace=st.sampled_from([None, 0, 3]), bucket=st.sampled_from([6, 11, 50]))
def test_matches_brute_force(spark, rows, grace, bucket):
    next_offset = {}
    full = []
    for k, t, v, p in rows:
        o = next_offset.get(p, 0)
        next_offset[p] = o + 1
        full.append((k, t, v, p, o))
    assert table(spark, full, 5, grace, bucket) == brute_force(full, 5, grace)


def test_window_texts_come_in_order_of_time(spark):
    """Neighbouring rows share most of their text then, which files keep only once."""
    log = spark.createDataFrame([(0, i, "k", f"v{i} ", i * 40) for i in range(30)], "partition int, offset long, key string, value string, ms long")
    found = W.sliding_fold(log.withColumn("ts", F.timestamp_millis("ms")), 1_000).collect()
    assert len(found) > 30
    assert [r.window_end for r in found] == sorted(r.window_end for r in found)
