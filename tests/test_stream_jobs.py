"""Stream jobs read tables stored as folders, go on in their run folder, and keep stores that others can open."""

import os
import tempfile
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom import streaming
from keyloom.functions.text import tokens
from keyloom.functions.times import to_millis
from keyloom.operators import windows as window_operators
from keyloom.operators.ordered import running_max_in_log
from keyloom.plans import common, games, tables, words
from keyloom.session import new_run_dir
from keyloom.streaming.jobs import current_row_counts
from keyloom.streaming.runner import open_store

from oracle import assert_same


def rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.fixture
def growing(small_dir):
    """The log as a folder of part files: the first half is there, the second can be added."""
    out = tempfile.mkdtemp(prefix="keyloom-parts-")
    log = pq.read_table(os.path.join(small_dir, "topic_records.parquet"))
    places = log.select(["topic", "partition", "offset"]).to_pandas()
    middle = pa.array(places.groupby(["topic", "partition"]).offset.transform("median"))
    os.mkdir(f"{out}/topic_records.parquet")
    part = lambda number, keep: pq.write_table(log.filter(keep), f"{out}/topic_records.parquet/part-{number:05d}.parquet")
    part(0, pc.less(log.column("offset"), middle))
    return out, lambda: part(1, pc.greater_equal(log.column("offset"), middle))


@pytest.mark.parametrize("job", [
    "stream_scan", "topic_sink", "stream_uppercase", "stream_uppercase_keyed", "materialize_store", "stream_count", "stream_table_latest",
    "stream_table_count", "stream_word_count", "command_ingest", "stream_table_aggregate"])
def test_restarted_job_gives_the_same_rows(spark, small_dir, growing, job):
    folder, add_rest = growing
    run = getattr(streaming, job)
    run_dir = new_run_dir(spark, f"test-{job}")
    first = rows(run(spark, folder, run_dir=run_dir))
    add_rest()
    second = rows(run(spark, folder, run_dir=run_dir))
    assert first and first != second
    assert second == rows(run(spark, small_dir))


def test_store_is_found_by_name(spark, small_dir):
    run_dir = new_run_dir(spark, "test-store")
    streaming.materialize_store(spark, small_dir, run_dir=run_dir)
    assert rows(open_store(spark, run_dir, "key_count", ["key"])) == rows(words.count_by_key(spark, small_dir))
    streaming.stream_table_latest(spark, small_dir, run_dir=run_dir)
    latest = open_store(spark, run_dir, "table_latest", ["key"]).where("value is not null")
    assert rows(latest) == rows(tables.table_latest(spark, small_dir))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        open_store(spark, run_dir, "no_such_store", ["key"])


def test_players_change_groups_over_several_batches(spark, small_dir):
    """Facts arrive shuffled, in three files read one at a time, and the job is stopped in between."""
    folder, run_dir = tempfile.mkdtemp(prefix="keyloom-facts-"), new_run_dir(spark, "test-players")
    facts = pq.read_table(os.path.join(small_dir, "game_facts.parquet"))
    number = [i * 7919 % 3 for i in range(facts.num_rows)]
    for part in range(3):
        pq.write_table(facts.filter(pa.array([n == part for n in number])), f"{folder}/game_facts_{part}.parquet")
        if part:
            found = streaming.stream_players_by_state(spark, folder, files_per_batch=1, run_dir=run_dir)
    assert_same(found, small_dir, games.PLAYERS_BY_STATE_SQL)


def test_a_store_of_one_batch_is_read_in_place(spark, small_dir):
    """Window texts are far larger than the log: reading them must not shuffle them."""
    store = streaming.stream_sliding_aggregate(spark, small_dir)
    assert "Exchange" not in store._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job, name, topic", [("word_count_sliding", "word_windows", "s2_words"),
                                              ("sliding_word_table_chain", "word_windows", "s2_words")])
def test_changed_windows_are_kept_once_and_every_update_is_written(spark, small_dir, job, name, topic):
    run_dir = new_run_dir(spark, f"test-{job}")
    getattr(streaming, job)(spark, small_dir, run_dir=run_dir)
    log = common.records(spark, small_dir, "s1").where("value is not null")
    if topic == "s2_words":
        recs = running_max_in_log(log.withColumn("t", to_millis("ts")), "t", "u").withColumn("key", F.explode(tokens("value")))
        want = window_operators.window_table(recs, 30_000, lateness=True)
    else:
        want = window_operators.window_table(window_operators.annotate_records(log, 1_000), 15_000, lateness=True)
    changes = spark.read.parquet(f"{run_dir}/state/{name}/changes")
    assert rows(changes.selectExpr("key", "start_ms", "end_ms", "last - first + 1 AS count")) == rows(want)
    updates = spark.read.parquet(f"{run_dir}/topics/{topic}")
    assert updates.count() == want.agg(F.sum("count")).first()[0]
    if topic == "s2_words":
        single = want.select("key", F.explode(F.sequence(F.lit(1), F.col("count")).cast("array<string>")).alias("value"))
        assert rows(updates.select("key", "value")) == rows(single)


def test_equal_window_counts_lie_side_by_side_in_their_files(spark, small_dir):
    """Files keep runs of equal rows in next to no room, however many windows share a count."""
    run_dir = new_run_dir(spark, "test-window-counts")
    streaming.stream_sliding_updates(spark, small_dir, run_dir=run_dir)
    files = spark.read.parquet(f"{run_dir}/topics/s1_window_counts").inputFiles()
    for file in files:
        updates = [tuple(r.values()) for r in pq.ParquetFile(file.removeprefix("file://")).read(["key", "value"]).to_pylist()]
        assert len(list(groupby(updates))) == len(set(updates))


def test_current_rows_are_counted_without_sorting_the_updates(spark):
    """Window updates far outnumber the records behind them: sorting them fills the disks."""
    updates = spark.createDataFrame([("a", "1", 0), ("a", "2", 0), ("a", None, 1), ("b", None, 0), ("b", "1", 1), ("c", None, 0), (None, "1", 0)],
                                    "key string, value string, batch_id int")
    counts = current_row_counts(updates)
    assert {r.key: r["count"] for r in counts.collect()} == {"a": 0, "b": 1}
    assert "Sort" not in counts._jdf.queryExecution().executedPlan().toString()


def test_long_window_texts_are_read_in_small_batches(spark, small_dir):
    """A batch of rows ends with its row group, so short groups bound a reader's memory."""
    run_dir = new_run_dir(spark, "test-window-texts")
    streaming.stream_sliding_reduce(spark, small_dir, run_dir=run_dir)
    for folder in (f"{run_dir}/topics/s1_window_values", f"{run_dir}/state/sliding_reduce/changes", f"{run_dir}/stores/sliding_reduce"):
        files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in spark.read.parquet(folder).inputFiles()]
        groups = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
        assert sum(groups) > 512 * len(files) and max(groups) <= 512
