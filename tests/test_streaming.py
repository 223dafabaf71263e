"""Streams: several micro-batches give the batch result; restarts and
replayed batches add nothing."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom import streaming
from keyloom.plans import common, words
from keyloom.streaming.runner import run_available, to_topic_folder
from keyloom.sources.log import LOG_SCHEMA
from keyloom.streaming.jobs import topic_stream


@pytest.fixture(scope="module")
def split_log(small_dir):
    """The smallest log split into four files by offset range, so each
    partition's records arrive in offset order across micro-batches."""
    out = tempfile.mkdtemp(prefix="keyloom-split-")
    tab = pq.read_table(os.path.join(small_dir, "topic_records.parquet"))
    offs = tab.column("offset").to_pylist()
    cuts = sorted(offs)[:: max(1, len(offs) // 4)][1:4]
    bounds = [-1] + cuts + [max(offs)]
    import pyarrow.compute as pc
    for i in range(len(bounds) - 1):
        mask = pc.and_(pc.greater(tab.column("offset"), bounds[i]),
                       pc.less_equal(tab.column("offset"), bounds[i + 1]))
        pq.write_table(tab.filter(mask), os.path.join(out, f"topic_records_{i}.parquet"))
    for name in ("game_facts", "courses", "gateway_requests", "consumer_offsets"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), out)
    return out


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_word_count_stream_equals_batch(spark, split_log):
    stream = streaming.stream_word_count(spark, split_log, files_per_batch=1)
    batch = words.word_count(spark, split_log)
    assert rows(stream) == rows(batch)


def test_running_count_over_batches(spark, split_log):
    out = streaming.stream_count(spark, split_log, files_per_batch=1)
    per_key = {}
    for r in out.collect():
        per_key.setdefault(r.key, []).append(int(r.value))
    counts = {r.key: r["count"] for r in words.count_by_key(spark, split_log).collect()}
    assert {k: sorted(v) for k, v in per_key.items()} == {k: list(range(1, n + 1)) for k, n in counts.items()}


def test_restart_and_replay_add_nothing(spark, split_log, tmp_path):
    out, chk = str(tmp_path / "topic"), str(tmp_path / "chk")
    def run():
        to_topic_folder(topic_stream(spark, split_log, "s2", files_per_batch=1), out, chk)
    run()
    first = rows(spark.read.parquet(out))
    run()
    assert rows(spark.read.parquet(out)) == first
    # Forget the commit of the last batch: the restart replays it, and the
    # sink, which already holds that batch, writes nothing new.
    commits = sorted(int(n) for n in os.listdir(os.path.join(chk, "commits")) if n.isdigit())
    for name in (str(commits[-1]), f".{commits[-1]}.crc"):
        path = os.path.join(chk, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    run()
    again = rows(spark.read.parquet(out))
    assert again == first
    expected = rows(common.records(spark, split_log, "s2").select("partition", "offset", "key", "value", "ts"))
    assert rows(spark.read.parquet(out).select("partition", "offset", "key", "value", "ts")) == expected


def test_sliding_fold_stream_equals_batch(spark, split_log):
    from keyloom.operators import windows as W
    stream = streaming.stream_sliding_aggregate(spark, split_log, files_per_batch=1)
    recs = common.records(spark, split_log, "s1")
    batch = W.sliding_fold(recs, 30_000, init="", grace_ms=0)
    assert rows(stream) == rows(batch.select("key", "window_start", "window_end", "value"))


def test_table_changes_over_batches(spark, tmp_path):
    """Values that change, are deleted and come back, with a file of the log for each batch."""
    values = ["x", "y", None, None, "z", "", "x"]
    records = [(0, i, k, values[(i + len(k)) % len(values)]) for i in range(40) for k in ["ab"[i % 2] * (1 + i % 3)]]
    for n in range(4):
        part = [("s1", p, o, k, v, dt.datetime(2026, 5, 4)) for p, o, k, v in records[n * 10:n * 10 + 10]]
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/topic_records_{n}.parquet")
    found = {(r.offset, r.phase): r.value for r in streaming.stream_table_aggregate(spark, str(tmp_path), files_per_batch=1).collect()}
    want, held = {}, {}
    for _, o, k, v in records:
        if held.get(k) is not None:
            want[o, "subtract"] = ""
        if v is not None:
            want[o, "add"] = v
        held[k] = v
    assert found == want
