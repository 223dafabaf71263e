"""Changelog tables: latest value per key, compaction, retracting aggregates.

A changelog reads a topic as a table: null keys are skipped, records of a
key apply in log order (partition, offset), and a null value deletes the
key.  Results that depend only on each key's latest record (latest value,
compaction, current-row counts) are max-by aggregates; they are idempotent,
so redelivered copies need no separate dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.ordered import previous_in_log


def _log_order() -> Column:
    return F.struct(F.col("partition"), F.col("offset"))


def latest_per_key(records: DataFrame, key: str = "key") -> DataFrame:
    """Per non-null key: the value of its last record in log order (null if a
    tombstone) and whether the key ever had a non-null value."""
    return (records.where(F.col(key).isNotNull())
                   .groupBy(key)
                   .agg(F.max_by(F.col("value"), _log_order()).alias("value"),
                        F.max(F.col("value").isNotNull()).alias("ever")))


def table_latest(records: DataFrame, key: str = "key") -> DataFrame:
    """The table view: keys whose last record holds a value, with that value."""
    return latest_per_key(records, key).where(F.col("value").isNotNull()).select(key, "value")


def compact(records: DataFrame) -> DataFrame:
    """Per (partition, key): the record with the largest offset, tombstones kept."""
    return (records.where(F.col("key").isNotNull())
                   .groupBy("partition", "key")
                   .agg(F.max("offset").alias("offset"),
                        F.max_by(F.col("value"), F.col("offset")).alias("value"))
                   .select("partition", "offset", "key", "value"))


def table_current_count(records: DataFrame, key: str = "key") -> DataFrame:
    """Count of current rows per key when the table is regrouped by its own key:
    1 while the key holds a value, 0 once deleted.  Keys that never held a
    value have no row."""
    return (latest_per_key(records, key).where("ever")
            .select(key, F.col("value").isNotNull().cast("bigint").alias("count")))


def table_group_count(records: DataFrame, group_fn=None, name: str = "value") -> DataFrame:
    """Count current table rows per group, keeping emptied groups at 0.

    ``group_fn(key, value)`` gives a row's group (default: its value).
    An update moves a key out of its old group; groups that were ever
    current stay, with count 0 once empty.
    """
    group_fn = group_fn or (lambda k, v: v)
    live = records.where(F.col("key").isNotNull())
    ever = (live.where(F.col("value").isNotNull())
                .select(group_fn(F.col("key"), F.col("value")).alias(name))
                .distinct())
    current = (table_latest(records)
               .select(group_fn(F.col("key"), F.col("value")).alias(name))
               .groupBy(name).agg(F.count(F.lit(1)).alias("count")))
    return (ever.join(current, name, "left")
                .select(name, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def append_remove_latest(records: DataFrame, key: str = "key") -> DataFrame:
    """Aggregate the table per key with an append adder and a remove-every-
    occurrence subtractor, starting from ''.

    With the table regrouped by its own key, a group holds one current value
    at a time: removing it leaves '' and appending the next gives it back.
    The final aggregate is therefore the latest value, or '' once deleted;
    computing it as a max-by keeps hot keys to one row per task.
    """
    return (latest_per_key(records, key).where("ever")
            .select(key, F.coalesce(F.col("value"), F.lit("")).alias("value")))


def change_steps(records: DataFrame, key: str = "key") -> DataFrame:
    """Per record of a deduplicated changelog: the previous value of its key.

    Adds ``prev`` (struct with ``value``, null for a key's first record).
    """
    live = records.where(F.col(key).isNotNull())
    return previous_in_log(live, [key], ["value"], out="prev")


def count_changelog(records: DataFrame, key: str = "key") -> DataFrame:
    """Every intermediate value of the per-key current-row count.

    Per record in log order: when the key held a value, a 'subtract' row
    with the count after removing it; then, for a non-null new value, an
    'add' row with the count after adding it.  Deleting an absent key
    emits nothing.
    """
    steps = change_steps(records, key)
    held = F.col("prev").isNotNull() & F.col("prev.value").isNotNull()
    before = F.when(held, F.lit(1)).otherwise(F.lit(0))
    after_sub = F.when(held, before - 1).otherwise(before)
    rows = F.array(
        F.when(held, F.struct(F.lit("subtract").alias("phase"), (before - 1).cast("bigint").alias("count"))),
        F.when(F.col("value").isNotNull(),
               F.struct(F.lit("add").alias("phase"), (after_sub + 1).cast("bigint").alias("count"))),
    )
    return (steps.select("partition", "offset", key, F.inline(F.filter(rows, lambda r: r.isNotNull())))
                 .select("partition", "offset", "phase", key, "count"))


def append_remove_changelog(records: DataFrame, key: str = "key") -> DataFrame:
    """Every change of the append/remove-all aggregate, regrouped by key.

    Per record: when the key held a value v, a 'subtract' row with the
    aggregate after removing every occurrence of v; then for a non-null new
    value an 'add' row with it appended.  The aggregate before a record is
    the key's previous value (see ``append_remove_latest``).
    """
    steps = change_steps(records, key)
    held = F.col("prev").isNotNull() & F.col("prev.value").isNotNull()
    agg_before = F.when(held, F.col("prev.value")).otherwise(F.lit(""))
    after_sub = F.when(held, F.replace(agg_before, F.col("prev.value"), F.lit(""))).otherwise(agg_before)
    rows = F.array(
        F.when(held, F.struct(F.lit("subtract").alias("phase"), after_sub.alias("value"))),
        F.when(F.col("value").isNotNull(),
               F.struct(F.lit("add").alias("phase"), F.concat(after_sub, F.col("value")).alias("value"))),
    )
    return (steps.select("partition", "offset", key,
                         F.inline(F.filter(rows, lambda r: r.isNotNull())))
                 .select("partition", "offset", "phase", key, "value"))
