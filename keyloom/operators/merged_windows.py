"""Sliding windows folded by mergeable states, so that work grows with records and not with records times windows.

Time is cut into blocks as long as a window.  A window then is the end of one
block joined with the start of the next, so folding every block once forwards
and once backwards is enough: each window merges two states that are known
already.  A key that floods a window costs no more per record than a quiet one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.operators.windows import annotate_records, default_bucket, window_table, with_bounds


def fold_blocks(records: list[tuple[int, Any, int]], ends: list[int], size_ms: int, init: Callable, add: Callable, merge: Callable) -> list:
    """The state of each window ending at one of ``ends``, both lists in order of time.

    ``records`` are (time, value, times it occurs).
    """
    width, times, found = size_ms + 1, [r[0] for r in records], []
    at = 0
    while at < len(ends):
        block = ends[at] // width
        to = bisect_left(ends, (block + 1) * width, at)
        edge = bisect_left(times, block * width)
        # From the last record of the block before back to the earliest start.
        state, place, before = init(), edge, {}
        for end in reversed(ends[at:to]):
            first = min(bisect_left(times, end - size_ms), edge)
            while place > first:
                place -= 1
                state = add(state, *records[place][1:])
            before[end] = state
        state, place = init(), edge
        for end in ends[at:to]:
            last = bisect_right(times, end)
            while place < last:
                state = add(state, *records[place][1:])
                place += 1
            found.append(merge(before[end], state))
        at = to
    return found


def merge_windows(records: DataFrame, size_ms: int, init: Callable[[], Any], add: Callable[[Any, Any, int], Any], merge: Callable[[Any, Any], Any],
                  finish: Callable[[Any], dict], schema: str, bucket_ms: int | None = None) -> DataFrame:
    """key, window_start, window_end and the columns of ``schema`` for every sliding window of the records.

    ``init()`` is the state of no record, ``add(state, value, n)`` that with n
    more records of a value, ``merge(a, b)`` that of both states' records, and
    ``finish(state)`` gives the result's columns by name.  They are Python
    functions that leave their arguments unchanged, and the result must not
    depend on the order of records.  Records with a null key or value are
    skipped; no record is late.
    """
    bucket = bucket_ms or default_bucket(size_ms)
    recs = annotate_records(records, None)
    ends = window_table(recs, size_ms, bucket_ms=bucket).select("key", F.floor(F.col("end_ms") / bucket).alias("grp"), F.col("end_ms").alias("t"))
    # Equal values of a millisecond are one row, so a group is bounded by its length in time.
    points = recs.groupBy("key", "t", "value").agg(F.count("*").alias("n"))
    groups = F.array_distinct(F.array(F.floor(F.col("t") / bucket), F.floor((F.col("t") + size_ms) / bucket)))
    rows = points.withColumn("grp", F.explode(groups)).unionByName(ends, allowMissingColumns=True)
    result = T.StructType.fromDDL(schema)
    out = T.StructType([T.StructField("key", T.StringType()), T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()), *result.fields])
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(out)

    def fold(group: pa.Table) -> pa.Table:
        group = group.sort_by("t").select(["key", "t", "value", "n"]).to_pydict()
        rows = list(zip(group["t"], group["value"], group["n"]))
        wanted = [t for t, _, n in rows if n is None]
        states = fold_blocks([r for r in rows if r[2] is not None], wanted, size_ms, init, add, merge) if wanted else []
        return pa.Table.from_pylist([{"key": group["key"][0], "start_ms": end - size_ms, "end_ms": end, **finish(s)} for end, s in zip(wanted, states)], schema=arrow)

    return with_bounds(rows.groupBy("key", "grp").applyInArrow(fold, out))
