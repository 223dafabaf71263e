"""Bounded-memory summaries: distinct counts and frequent items.

``frequent_items`` is the mergeable Misra-Gries summary (Agarwal et al.,
"Mergeable Summaries", PODS 2012).  Each task keeps at most ``k`` counters
while it reads its tokens in Arrow batches; the task summaries are added
per token and pruned once more by the (k+1)-th largest counter.  The total
amount subtracted, ``delta``, bounds the undercount of every token, so
``counter + delta`` over-estimates by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.times import utc_hour


def distinct_keys_per_hour(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per topic and UTC hour.

    Distinct counts ignore redelivered copies, so the raw log is read.
    """
    return (log.where(F.col("key").isNotNull())
               .groupBy("topic", utc_hour("ts").alias("hour"))
               .agg(F.approx_count_distinct("key", rsd).cast("bigint").alias("distinct_keys")))


def _mg_partition(k: int, col: str):
    def run(batches):
        counters = pd.Series(dtype="int64")
        delta = 0
        n = 0
        for pdf in batches:
            vals = pdf[col].dropna()
            n += len(vals)
            if vals.empty:
                continue
            counters = counters.add(vals.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                counters = counters[counters > cut] - cut
                delta += cut
        out = pd.DataFrame({"kind": "T", "item": counters.index.astype(object),
                            "cnt": counters.values.astype("int64")})
        extra = pd.DataFrame({"kind": ["D", "N"], "item": [None, None], "cnt": [delta, n]})
        yield pd.concat([out, extra], ignore_index=True)
    return run


def frequent_items(df: DataFrame, col: str, eps: float = 0.001, support: float = 0.002,
                   out: str = "est_count") -> DataFrame:
    """Items of ``col`` with estimates ``true <= est <= true + eps * N``.

    Lists every item with true count >= ``support * N`` and none below
    ``(support - eps) * N``.  Memory per task is ``k = ceil(2 / eps)``
    counters plus one Arrow batch.
    """
    k = int(math.ceil(2.0 / eps))
    summ = df.select(col).mapInPandas(_mg_partition(k, col), "kind string, item string, cnt bigint")
    summ = summ.persist()
    totals = summ.where(F.col("kind") != "T").groupBy("kind").agg(F.sum("cnt").alias("s")).collect()
    tot = {r["kind"]: int(r["s"] or 0) for r in totals}
    n, delta = tot.get("N", 0), tot.get("D", 0)
    merged = (summ.where(F.col("kind") == "T").groupBy("item")
                  .agg(F.sum("cnt").alias("cnt")))
    top = merged.orderBy(F.desc("cnt")).limit(k + 1).agg(F.min("cnt").alias("m"), F.count(F.lit(1)).alias("c")).first()
    cut = int(top["m"]) if top["c"] > k else 0
    delta += cut
    result = (merged.where(F.col("cnt") > F.lit(cut))
                    .select(F.col("item").alias(col),
                            (F.col("cnt") - F.lit(cut) + F.lit(delta)).cast("bigint").alias(out))
                    .where(F.col(out) >= F.lit(support * n)))
    return result
