"""Windows from mergeable states against a plain fold of every window."""

import random
import time

from pyspark.sql import functions as F

from keyloom.operators import windows
from keyloom.operators.merged_windows import fold_blocks, merge_windows


# Lambdas are sent to tasks by value; tasks can't import the tests.
add = lambda state, value, n: {**state, value: state.get(value, 0) + n}
merge = lambda a, b: {**a, **{k: a.get(k, 0) + n for k, n in b.items()}}


def test_blocks():
    rng = random.Random(1)
    for size in (1, 7, 30):
        records = sorted((rng.randrange(200), rng.choice("xyz"), rng.randint(1, 3)) for _ in range(60))
        ends = sorted(rng.sample(range(230), 80))
        for end, found in zip(ends, fold_blocks(records, ends, size, dict, add, merge)):
            want = {}
            for t, value, n in records:
                if end - size <= t <= end:
                    want = add(want, value, n)
            assert found == want


def test_windows_equal_the_general_fold(spark):
    """Buckets of two windows, so windows reach over their edges."""
    rng = random.Random(4)
    rows = [(0, i, rng.choice(["a", "b", None]), rng.choice(["x", "y", None]), rng.randrange(3000)) for i in range(300)]
    records = spark.createDataFrame(rows, "partition int, offset long, key string, value string, ms long").withColumn("ts", F.timestamp_millis("ms"))
    found = merge_windows(records, 99, dict, add, merge, lambda s: {"n": sum(s.values()), "x": s.get("x", 0)}, "n long, x long", bucket_ms=200)
    step = lambda state, item: F.named_struct(F.lit("n"), state["n"] + 1, F.lit("x"), state["x"] + (item["value"] == "x").cast("int"))
    want = windows.fold_windows(records, 99, F.named_struct(F.lit("n"), F.lit(0), F.lit("x"), F.lit(0)), step)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.select("key", "window_start", "window_end", "value.*").collect()))


def test_a_flood_takes_seconds(spark):
    """100,000 records of one key within a minute."""
    records = spark.range(100_000).selectExpr("0 partition", "id offset", "'k' key", "concat('p', id % 20) value", "timestamp_millis(id * 3 div 5) ts")
    begun = time.monotonic()
    found = merge_windows(records, 30_000, dict, add, merge, lambda s: {"n": sum(s.values())}, "n long")
    assert found.agg(F.max("n")).first()[0] == 50_002
    assert time.monotonic() - begun < 60
