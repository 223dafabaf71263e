"""Sketch guarantees against exact answers, and the shape of batch plans."""

import os
import re

import pytest
from pyspark.sql import functions as F
from keyloom.operators import ordered
from keyloom.plans import common, words


def test_frequent_tokens_guarantee(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {r.token: r.est_count for r in words.approx_word_count(spark, data_dir).collect()}
    exact = {r.token: r["count"] for r in words.token_counts(common.records(spark, data_dir, "s1")).collect()}
    n = sum(exact.values())
    for tok, e in est.items():
        assert exact[tok] <= e <= exact[tok] + 0.001 * n
        assert exact[tok] >= 0.001 * n
    for tok, c in exact.items():
        if c >= 0.002 * n:
            assert tok in est


def test_distinct_keys_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = {(r.topic, r.hour): r.distinct_keys for r in words.approx_distinct_keys(spark, data_dir).collect()}
    from keyloom.functions.times import utc_hour
    exact = {(r.topic, r.hour): r.n for r in common.log(spark, data_dir).where(F.col("key").isNotNull())
             .groupBy("topic", utc_hour("ts").alias("hour")).agg(F.countDistinct("key").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(words.word_count_ascii(spark, small_dir))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def test_asof_sums_deal_events_once(spark):
    """Running sums and bucket totals read one shuffle of the events and probes."""
    events = (spark.createDataFrame([("a b", 5), ("a a", 9), ("b", 4000)], "text string, pos long")
              .select(F.explode(F.split("text", " ")).alias("k"), "pos", F.lit(1).cast("long").alias("w")))
    probes = spark.createDataFrame([("a", 9, 1), ("b", 5000, 2), ("c", 1, 3)], "k string, pos long, id long").where("k is not null")
    found = ordered.asof_sums(events, probes, ["k"], bucket_ms=1000)
    assert sorted((r.id, r.total) for r in found.collect()) == [(1, 3), (2, 2), (3, 0)]
    plan = plan_text(found).split("Initial Plan")[0]
    assert plan.count("Generate explode") == 1
    assert plan.count(" Exchange hashpartitioning") <= 6
