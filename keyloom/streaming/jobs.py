"""Streaming jobs: read the log as a stream, transform, and write topic
folders and stores that later lookups read.

Each job runs to the end of the available input (see ``runner``) and returns
the written result read back as a batch DataFrame.  It works in ``run_dir``:
called again with the same folder, it goes on where it stopped, and
``runner.open_store`` finds its stores there.  Without one it takes a fresh
folder below ``spark.checkpoint.dir``.  Duplicate deliveries are removed
with streaming deduplication on (partition, offset), whose state lives in
the checkpoint, so a restarted query neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.ids import is_uuid
from keyloom.functions.text import tokens
from keyloom.functions.times import from_millis
from keyloom.operators import facts as fact_ops
from keyloom.operators import tables
from keyloom.operators.ordered import running_count_in_log
from keyloom.operators.windows import repeated_counts
from keyloom.plans import common
from keyloom.session import new_run_dir, shuffle_partitions
from keyloom.sources.log import LOG_SCHEMA, dedup_records, read_log_stream, topic_records
from keyloom.sources.tables import FACT_SCHEMA
from keyloom.streaming import windows as swin
from keyloom.streaming.regroup import regroup_batches
from keyloom.streaming.runner import (batch_store_writer, read_batch_store, read_written,
                                      run_available, to_topic_folder)


def topic_stream(spark: SparkSession, data_dir: str, topic: str, dedup: bool = True,
                 files_per_batch: int | None = None) -> DataFrame:
    """The records of ``topic`` as a stream from the earliest file.

    ``files_per_batch`` bounds the log files read per micro-batch.
    """
    s = topic_records(read_log_stream(spark, common.log_path(data_dir),
                                      max_files_per_trigger=files_per_batch), topic).drop("topic")
    return dedup_records(s, ("partition", "offset")) if dedup else s


def _records_job(spark, data_dir, topic, name, transform, columns, folder, run_dir):
    run = run_dir or new_run_dir(spark, name)
    out = transform(topic_stream(spark, data_dir, topic)).select(*columns)
    to_topic_folder(out, f"{run}/topics/{folder}", f"{run}/checkpoints/{folder}")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOG_SCHEMA if f.name in columns)
    return read_written(spark, f"{run}/topics/{folder}", schema).select(*columns)


_ENVELOPE = ["partition", "offset", "key", "value", "ts"]


def stream_scan(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """s2 read as a stream from the earliest offset with the fixed schema."""
    return _records_job(spark, data_dir, "s2", "stream_scan", lambda s: s, _ENVELOPE, "s2_scan", run_dir)


def topic_sink(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """s2 appended from a stream to a topic folder, exactly once."""
    return _records_job(spark, data_dir, "s2", "topic_sink", lambda s: s, _ENVELOPE, "s2_copy", run_dir)


def stream_uppercase(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """s1 values upper-cased on a stream and appended to a topic folder."""
    return _records_job(spark, data_dir, "s1", "stream_uppercase",
                        lambda s: s.withColumn("value", F.upper("value")), _ENVELOPE, "s1_upper", run_dir)


def stream_uppercase_keyed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each s1 record mapped to (same key, upper-cased value) into topic s1_uppercase."""
    return _records_job(spark, data_dir, "s1", "stream_uppercase_keyed",
                        lambda s: s.withColumns({"key": F.col("key"), "value": F.upper("value")}),
                        ["partition", "offset", "key", "value"], "s1_uppercase", run_dir)


def _store_job(spark, run, name, updates, key_cols, value_cols, schema):
    path = f"{run}/stores/{name}"
    w = updates.writeStream.outputMode("update").foreachBatch(batch_store_writer(path, key_cols))
    run_available(w, f"{run}/checkpoints/{name}")
    return read_batch_store(spark, path, key_cols, value_cols, schema)


def materialize_store(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-key count of s1 kept as the store ``key_count``, updated per batch."""
    run = run_dir or new_run_dir(spark, "materialize_store")
    s = topic_stream(spark, data_dir, "s1").where(F.col("key").isNotNull() & F.col("value").isNotNull())
    updates = s.groupBy("key").agg(F.count(F.lit(1)).alias("count"))
    return _store_job(spark, run, "key_count", updates, ["key"], ["count"], "key string, count bigint")


def stream_word_count(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Word count of s1 as a stream into the store ``word_count``."""
    run = run_dir or new_run_dir(spark, "stream_word_count")
    s = topic_stream(spark, data_dir, "s1", files_per_batch=files_per_batch).where(F.col("value").isNotNull())
    updates = (s.select(F.explode(tokens("value")).alias("token"))
                .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    return _store_job(spark, run, "word_count", updates, ["token"], ["count"], "token string, count bigint")


def _latest_updates(spark, data_dir, topic, files_per_batch=None):
    # The latest record wins and copies cannot change a maximum, so no dedup.
    s = topic_stream(spark, data_dir, topic, dedup=False, files_per_batch=files_per_batch).where(F.col("key").isNotNull())
    return s.groupBy("key").agg(
        F.max(F.struct("partition", "offset", "value")).alias("last"),
        F.max(F.col("value").isNotNull()).alias("ever"))


def stream_table_latest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """s2 read as a changelog stream into a latest-value store; deleted keys absent."""
    run = run_dir or new_run_dir(spark, "stream_table_latest")
    store = _store_job(spark, run, "table_latest",
                       _latest_updates(spark, data_dir, "s2", files_per_batch).select("key", F.col("last.value").alias("value")),
                       ["key"], ["value"], "key string, value string")
    return store.where(F.col("value").isNotNull())


def stream_table_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """s2 read as a changelog stream, regrouped by key and counted: 1 while the
    key holds a value, 0 once deleted."""
    run = run_dir or new_run_dir(spark, "stream_table_count")
    upd = _latest_updates(spark, data_dir, "s2").where("ever").select(
        "key", F.col("last.value").isNotNull().cast("bigint").alias("count"))
    return _store_job(spark, run, "table_count", upd, ["key"], ["count"], "key string, count bigint")


def stream_count(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Running count per s1 key; every update written as text to a topic folder
    and the final counts kept as the store ``key_count``."""
    run = run_dir or new_run_dir(spark, "stream_count")
    s = topic_stream(spark, data_dir, "s1", files_per_batch=files_per_batch).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    store_path = f"{run}/stores/key_count"
    topic_path = f"{run}/topics/s1_counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_written(spark, store_path, "key string, count bigint, batch_id long").where(F.col("batch_id") < batch_id)
        known = stored.groupBy("key").agg(F.max("count").alias("known"))
        counted = running_count_in_log(batch.select("key", "partition", "offset"), ["key"]).join(known, "key", "left")
        counted = counted.select("key", (F.col("n") + F.coalesce("known", F.lit(0))).alias("n")).persist()
        counted.select("key", F.col("n").cast("string").alias("value")).write.mode("overwrite").parquet(f"{topic_path}/batch_id={batch_id}")
        counted.groupBy("key").agg(F.max("n").alias("count")).write.mode("overwrite").parquet(f"{store_path}/batch_id={batch_id}")
        counted.unpersist()

    run_available(s.writeStream.outputMode("append").foreachBatch(write), f"{run}/checkpoints/s1_counts")
    return read_written(spark, topic_path, "key string, value string").select("key", "value")


def stream_table_aggregate(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """s1 read as a changelog table, each key folded with an append adder and a
    remove-every-occurrence subtractor; every change written to a topic folder."""
    run = run_dir or new_run_dir(spark, "stream_table_aggregate")
    s = topic_stream(spark, data_dir, "s1", dedup=False, files_per_batch=files_per_batch).where(F.col("key").isNotNull())
    s = dedup_records(s.select("partition", "offset", "key", "value"), ("partition", "offset"))
    folder, rows_path = f"{run}/topics/s1_aggregate", f"{run}/state/s1_rows"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stored = read_written(spark, rows_path, "key string, value string, batch_id long").where(F.col("batch_id") < batch_id)
        held = stored.groupBy("key").agg(F.max_by("value", "batch_id").alias("value")).join(batch.select("key").distinct(), "key", "left_semi")
        # What a key held before stands in front of its new records.
        before = held.select(F.lit(-1).alias("partition"), F.lit(0).cast("long").alias("offset"), "key", "value")
        changes = tables.append_remove_changelog(batch.unionByName(before)).where("partition >= 0")
        changes.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/batch_id={batch_id}")
        last = F.max_by("value", F.struct("partition", "offset")).alias("value")
        batch.groupBy("key").agg(last).write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}")
        batch.unpersist()

    run_available(s.writeStream.outputMode("append").foreachBatch(write), f"{run}/checkpoints/s1_aggregate")
    found = read_written(spark, folder, "partition int, offset long, phase string, key string, value string")
    return found.select("partition", "offset", "phase", "key", "value")


def stream_derive_facts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The player-moves rule with moves arriving as a stream against the static
    clock facts; derived facts are appended to a table."""
    run = run_dir or new_run_dir(spark, "stream_derive_facts")
    facts = common.facts(spark, data_dir)
    clocks = fact_ops.facts_of_type(facts, fact_ops.CLOCK_TYPE).select(F.col("fact_seq").alias("clock_seq"))
    moves = spark.readStream.schema(FACT_SCHEMA).parquet(f"{data_dir}/game_facts*.parquet")
    moves = fact_ops.facts_of_type(moves, fact_ops.MOVE_TYPE).select(F.col("fact_seq").alias("move_seq"))
    pairs = fact_ops.all_pairs(clocks, moves, shuffle_partitions(spark))
    derived = pairs.select(F.lit(fact_ops.DERIVED_TYPE).alias("fact_type"), F.lit("d").alias("data"),
                           "clock_seq", "move_seq")
    folder = f"{run}/tables/derived_facts"
    to_topic_folder(derived, folder, f"{run}/checkpoints/derived_facts")
    return read_written(spark, folder, "fact_type string, data string, clock_seq long, move_seq long")


def stream_players_by_state(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Per game and player state, how many players are in it and their total fire
    range, kept as store ``players_by_state`` while player facts stream in."""
    run = run_dir or new_run_dir(spark, "stream_players_by_state")
    reader = spark.readStream.schema(FACT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    players = (fact_ops.facts_of_type(reader.parquet(f"{data_dir}/game_facts*.parquet"), "player")
               .where(is_uuid("game_id") & is_uuid("player_id"))
               .select(F.lower("game_id").alias("game_id"), F.lower("player_id").alias("player_id"), "fact_seq", "state", "fire_range"))
    amounts = {"players": F.lit(1), "fire_range": F.col("fire_range")}
    process = regroup_batches(run, "players_by_state", ["game_id", "player_id"], "fact_seq",
                              group={"game_id": F.col("game_id"), "state": F.col("state")}, adder=amounts, subtractor=amounts)
    run_available(players.writeStream.outputMode("append").foreachBatch(process), f"{run}/checkpoints/players_by_state")
    return read_batch_store(spark, f"{run}/stores/players_by_state", ["game_id", "state"], ["players", "fire_range"],
                            "game_id string, state string, players long, fire_range long")


def command_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Game commands of s3 parsed and validated on a stream: valid commands go to
    a facts table, the rest with their reason to a quarantine table."""
    run = run_dir or new_run_dir(spark, "command_ingest")
    parsed = fact_ops.parse_commands(topic_stream(spark, data_dir, "s3"))
    facts_path, quarantine_path = f"{run}/tables/commands", f"{run}/tables/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("valid").write.mode("overwrite").parquet(f"{facts_path}/batch_id={batch_id}")
        batch.where("NOT valid").write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        batch.unpersist()

    run_available(parsed.writeStream.outputMode("append").foreachBatch(write), f"{run}/checkpoints/commands")
    schema = ("partition int, offset long, fact_type string, game_id string, player_id string, "
              "position struct<x:long,y:long>, direction string, valid boolean, reason string")
    accepted, rejected = (read_written(spark, p, schema).drop("batch_id") for p in (facts_path, quarantine_path))
    return accepted.unionByName(rejected)


# Sliding windows.

def _bounds() -> list[Column]:
    return [from_millis("start_ms").alias("window_start"), from_millis("end_ms").alias("window_end")]


# Readers take rows in batches that end with a row group.  Window texts can be long, so few of them share one.
_LONG_TEXTS = {"parquet.block.row.count.limit": 512, "maxRecordsPerFile": 1 << 20}


def _window_job(spark, data_dir, run, name, size_ms, grace_ms, values=None, updates=None, topic=None, words=False, files_per_batch=None):
    """Count s1 in sliding windows; keep the changed windows as store ``name``.

    ``values`` is a column with the list of values that a window's items hold,
    which the store joins.  ``updates`` turns changed windows into the rows of
    the output folder ``topic``, one for each record that a window newly takes.
    """
    keep = F.col("value").isNotNull() if words else F.col("key").isNotNull() & F.col("value").isNotNull()
    records = (topic_stream(spark, data_dir, "s1", dedup=False, files_per_batch=files_per_batch).where(keep))
    kept = {"compression": "zstd"} | ({} if values is None else _LONG_TEXTS)
    split = None
    if words:  # counts need no values: the message text is not repeated per token
        split = lambda rows: rows.select(F.explode(tokens("value")).alias("key"), "partition", "offset", "t", "u")

    def write(changes: DataFrame, batch_id: int) -> None:
        listed = F.lit(None).cast("array<string>") if values is None else values
        runs = changes.select("key", "start_ms", "end_ms", (F.col("known") + 1).alias("first"), F.col("count").alias("last"), listed.alias("values"))
        if updates:  # windows are worked out once and kept as they are: single updates take far more room
            path = f"{run}/state/{name}/changes/batch_id={batch_id}"
            runs.write.mode("overwrite").options(**kept).parquet(path)
            runs = spark.read.schema(_RUNS).parquet(path)
            updates(runs).write.mode("overwrite").options(**kept).parquet(f"{run}/topics/{topic}/batch_id={batch_id}")
        # Neighbouring windows share most of their text, which this codec finds.
        (runs.select("key", "start_ms", "end_ms", F.col("last").alias("count"), F.array_join("values", "").alias("value"))
             .write.mode("overwrite").options(**kept).parquet(f"{run}/stores/{name}/batch_id={batch_id}"))

    process = swin.window_batches(f"{run}/state/{name}", size_ms, grace_ms, write,
                                  with_items=values is not None, split=split)
    run_available(records.writeStream.outputMode("append").foreachBatch(process), f"{run}/checkpoints/{name}")


def _window_store(spark, run, name, key_name="key"):
    st = read_batch_store(spark, f"{run}/stores/{name}", ["key", "start_ms"], ["end_ms", "count", "value"],
                          "key string, start_ms long, end_ms long, count long, value string")
    return st.select(F.col("key").alias(key_name), *_bounds(), "count", "value")


# A changed window, updated once for each count from first to last.
_RUNS = "key string, start_ms long, end_ms long, first long, last long, values array<string>"


def _new_prefixes(runs: DataFrame) -> DataFrame:
    """One concatenation up to each record that a window newly takes."""
    single = runs.select("key", *_bounds(), "values", F.explode(F.sequence("first", "last")).alias("n"))
    return single.select("key", "window_start", "window_end", F.array_join(F.slice("values", F.lit(1), F.col("n").cast("int")), "").alias("value"))


def stream_sliding_count(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Records per s1 key and 30 s window with 1 s grace, kept as a window store."""
    run = run_dir or new_run_dir(spark, "stream_sliding_count")
    _window_job(spark, data_dir, run, "sliding_count", 30_000, 1_000, files_per_batch=files_per_batch)
    return _window_store(spark, run, "sliding_count").drop("value")


def stream_sliding_updates(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Every 30 s window-count update of s1 (no grace) written as (key, count
    text) to a topic folder; the windows are kept as a store."""
    run = run_dir or new_run_dir(spark, "stream_sliding_updates")
    _window_job(spark, data_dir, run, "sliding_updates", 30_000, 0, updates=repeated_counts, topic="s1_window_counts",
                files_per_batch=files_per_batch)
    return read_written(spark, f"{run}/topics/s1_window_counts", "key string, value string").select("key", "value")


def stream_sliding_reduce(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Every update of the 15 s window concatenation of s1 values (1 s grace),
    keyed by window, written to a topic folder."""
    run = run_dir or new_run_dir(spark, "stream_sliding_reduce")
    _window_job(spark, data_dir, run, "sliding_reduce", 15_000, 1_000, values=F.col("items")["value"], updates=_new_prefixes,
                topic="s1_window_values", files_per_batch=files_per_batch)
    schema = "key string, window_start timestamp, window_end timestamp, value string"
    return read_written(spark, f"{run}/topics/s1_window_values", schema).drop("batch_id")


def stream_sliding_aggregate(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Append fold from '' per s1 key and 30 s window (no grace), kept as a store."""
    run = run_dir or new_run_dir(spark, "stream_sliding_aggregate")
    in_log_order = F.sort_array(F.arrays_zip(F.col("items")["partition"]["partition"].alias("partition"), F.col("items")["offset"].alias("offset"),
                                             F.col("items")["value"].alias("value")))
    _window_job(spark, data_dir, run, "sliding_aggregate", 30_000, 0, values=in_log_order["value"], files_per_batch=files_per_batch)
    return _window_store(spark, run, "sliding_aggregate").select("key", "window_start", "window_end", "value")


def _word_windows(spark, data_dir, run, files_per_batch=None):
    _window_job(spark, data_dir, run, "word_windows", 30_000, 0, updates=repeated_counts, topic="s2_words", words=True,
                files_per_batch=files_per_batch)


def word_count_sliding(spark: SparkSession, data_dir: str, files_per_batch: int | None = None, run_dir: str | None = None) -> DataFrame:
    """Word tokens of s1 counted per token and 30 s window (no grace) on a
    stream; windows kept as a store, every update written to topic s2_words."""
    run = run_dir or new_run_dir(spark, "word_count_sliding")
    _word_windows(spark, data_dir, run, files_per_batch)
    return _window_store(spark, run, "word_windows", "token").drop("value")


def current_row_counts(updates: DataFrame) -> DataFrame:
    """key, count: the current rows of each key that ever held a value, from changelog updates (key, value, batch_id)."""
    # Batch and presence are one number: a maximum of structs would sort all updates, and they far outnumber the records.
    live = F.col("value").isNotNull()
    return (updates.where(F.col("key").isNotNull()).groupBy("key")
                   .agg(F.max(F.col("batch_id").cast("bigint") * 2 + live.cast("bigint")).alias("last"), F.max(live).alias("ever"))
                   .where("ever").select("key", (F.col("last") % 2).alias("count")))


def sliding_word_table_chain(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The windowed word updates topic read back as a changelog table keyed by
    token and counted per token into a store."""
    run = run_dir or new_run_dir(spark, "sliding_word_table_chain")
    _word_windows(spark, data_dir, run)
    updates = spark.readStream.schema("key string, value string, batch_id int").parquet(f"{run}/topics/s2_words")
    counts = current_row_counts(updates).withColumnRenamed("key", "token")
    return _store_job(spark, run, "token_count", counts, ["token"], ["count"], "token string, count bigint")
