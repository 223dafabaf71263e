"""Aggregates over a changelog table regrouped by another column, on a stream.

When a key's current row changes, its old value is taken from the group it was
in and the new value added to the group it joins.  Both are signed amounts that
sum up in any order, so no group is gathered in one place and facts may arrive
in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.streaming.runner import read_written


def regroup_batches(run: str, name: str, keys: list[str], order: str, group: dict[str, Column], adder: dict[str, Column],
                    subtractor: dict[str, Column]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps group totals as store ``name`` in the folder ``run``.

    A key's current row is the one with the greatest ``order``.  ``group``
    names the columns of a row's group; rows with a null in one belong to none.
    ``adder`` gives what a row brings to each total of its group and
    ``subtractor`` what it takes along when it leaves, both as long columns.
    Groups that ever had a row stay, at 0 when they are empty.
    """
    rows_path, store_path = f"{run}/state/{name}", f"{run}/stores/{name}"

    def amounts(rows: DataFrame, of: dict[str, Column]) -> DataFrame:
        return rows.select(*[c.alias(n) for n, c in group.items()], *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in of.items()])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, rest = batch.sparkSession, [c for c in batch.columns if c not in (*keys, order)]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema) + ", batch_id long"
        latest = lambda rows: rows.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("row"))
        before = latest(read_written(spark, rows_path, schema).where(F.col("batch_id") < batch_id)).withColumnRenamed("row", "old")
        moved = (latest(batch).join(before, keys, "left")
                 .where(F.col("old").isNull() | (F.col(f"row.{order}") > F.col(f"old.{order}"))).persist())
        current, left = moved.select(*keys, "row.*"), moved.where("old is not null").select(*keys, "old.*")
        current.write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}")
        taken = amounts(left, {n: -c for n, c in subtractor.items()})
        seen = amounts(batch, {n: F.lit(0) for n in adder}).distinct()
        changes = amounts(current, adder).unionByName(taken).unionByName(seen).dropna(subset=list(group))
        totals = changes.groupBy(*group).agg(*[F.sum(n).alias(n) for n in adder])
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in totals.schema)
        stored = read_written(spark, store_path, f"{columns}, batch_id long").where(F.col("batch_id") < batch_id)
        known = stored.groupBy(*group).agg(F.max_by(F.struct(*adder), "batch_id").alias("known"))
        (totals.join(known, list(group), "left")
               .select(*group, *[(F.col(n) + F.coalesce(F.col(f"known.{n}"), F.lit(0))).alias(n) for n in adder])
               .write.mode("overwrite").parquet(f"{store_path}/batch_id={batch_id}"))
        moved.unpersist()

    return process
