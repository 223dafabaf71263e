"""Jobs over the free-text topic s1 (and the word-count changelog s2):
transforms, token and key counts, metrics and frequent-token sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import ASCII_SPLIT, LITERAL_SPLIT, WORD_SPLIT, tokens
from keyloom.operators import aggregates, sketches, stores, transforms
from keyloom.plans import common
from keyloom.session import new_run_dir

# Reference SQL (DuckDB dialect) for the jobs below, over views named after
# the tables.  Each states what its job returns, independently of the plan.
DEDUP_S1 = """SELECT DISTINCT "partition", "offset", key, value, ts FROM topic_records WHERE topic = 's1'"""
DEDUP_S2 = """SELECT DISTINCT "partition", "offset", key, value, ts FROM topic_records WHERE topic = 's2'"""

WORD_COUNT_SQL = rf"""
WITH r AS ({DEDUP_S1}),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i̇')), '[^\p{{L}}\p{{M}}\p{{Nd}}_]+')) AS token
      FROM r WHERE value IS NOT NULL)
SELECT token, count(*) AS count FROM t WHERE token <> '' GROUP BY token
"""

WORD_COUNT_ASCII_SQL = rf"""
WITH r AS ({DEDUP_S1}),
t AS (SELECT unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i̇')), '[^A-Za-z0-9_]+')) AS token
      FROM r WHERE value IS NOT NULL)
SELECT token, count(*) AS count FROM t WHERE token <> '' GROUP BY token
"""

WORD_COUNT_LITERAL_SQL = f"""
WITH r AS ({DEDUP_S1})
SELECT lower(replace(value, 'İ', 'i̇')) AS value, count(*) AS count FROM r WHERE value IS NOT NULL GROUP BY 1
"""

STATE_RANGE_SQL = f"""
SELECT token, count FROM ({WORD_COUNT_SQL}) WHERE token >= 'br' AND token <= 'dr'
"""

FLAT_MAP_VALUES_SQL = rf"""
WITH r AS ({DEDUP_S1}),
t AS (SELECT "partition", "offset", key,
             list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i̇')), '[^\p{{L}}\p{{M}}\p{{Nd}}_]+'), lambda x: x <> '') AS toks
      FROM r WHERE value IS NOT NULL)
SELECT "partition", "offset", key, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) AS g(i)
"""

MAP_VALUES_SQL = f"""SELECT "partition", "offset", key, lower(replace(value, 'İ', 'i̇')) AS value FROM ({DEDUP_S1})"""

MAP_RECORDS_SQL = f"""SELECT "partition", "offset", value AS key, key AS value FROM ({DEDUP_S2})"""

PEEK_METRICS_SQL = f"""
WITH r AS ({DEDUP_S1})
SELECT 'records' AS metric, count(*) AS value FROM r
UNION ALL SELECT 'null_keys', count(*) FILTER (WHERE key IS NULL) FROM r
UNION ALL SELECT 'null_values', count(*) FILTER (WHERE value IS NULL) FROM r
UNION ALL SELECT 'empty_values', count(*) FILTER (WHERE value = '') FROM r
"""

COUNT_BY_KEY_SQL = f"""
SELECT key, count(*) AS count FROM ({DEDUP_S1}) WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

COUNT_BY_VALUE_SQL = f"""
SELECT value, count(*) AS count FROM ({DEDUP_S2}) WHERE value IS NOT NULL GROUP BY value
"""

COUNT_AND_LATEST_SQL = f"""
SELECT key, CAST(count(*) AS INTEGER) AS count,
       strftime(CAST(to_timestamp(max(epoch_us(ts)) // 1000000) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS latest
FROM ({DEDUP_S1}) WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

REDELIVERY_DEDUP_SQL = """SELECT DISTINCT topic, "partition", "offset", key, value, ts FROM topic_records"""


def s1(spark: SparkSession, data_dir: str, columns=("key", "value", "ts"), where=None) -> DataFrame:
    return common.records(spark, data_dir, "s1", columns=columns, where=where)


def s1_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated non-null s1 values: the input of word counts."""
    return s1(spark, data_dir, columns=("value",), where=F.col("value").isNotNull())


def s1_keyed(spark: SparkSession, data_dir: str, columns=("key",)) -> DataFrame:
    """Deduplicated s1 records with a non-null key and value."""
    return s1(spark, data_dir, columns=columns, where=F.col("key").isNotNull() & F.col("value").isNotNull()) \
        .withColumn("value", F.lit(""))


def token_counts(recs: DataFrame, pattern: str = WORD_SPLIT) -> DataFrame:
    """Occurrences of every token over the non-null values."""
    toks = recs.where(F.col("value").isNotNull()).select(F.explode(tokens("value", pattern)).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Word count of s1, materialized as the store ``word_count`` in ``run_dir``.

    Tokens are the lower-cased value split at anything but Unicode letters,
    marks, digits and underscore.  Others open the store with
    ``stores.read_store(spark, run_dir, "word_count")``; counting again gives
    it a new version.
    """
    run = run_dir or new_run_dir(spark, "word_count")
    stores.materialize(token_counts(s1_values(spark, data_dir)), run, "word_count", sort_by=["token"])
    return stores.read_store(spark, run, "word_count")


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count splitting at every non-ASCII-word character."""
    return token_counts(s1_values(spark, data_dir), ASCII_SPLIT)


def word_count_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count whose delimiter is the literal text backslash-W-plus, which
    never occurs in lower-cased text: each whole lower-cased value is counted."""
    recs = s1_values(spark, data_dir)
    parts = recs.select(F.explode(tokens("value", LITERAL_SPLIT, keep_empty=True)).alias("value"))
    return parts.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def state_range(spark: SparkSession, data_dir: str, lo: str = "br", hi: str = "dr", store_dir: str | None = None) -> DataFrame:
    """Word-count store entries with ``lo <= token <= hi`` (code point order).

    ``store_dir`` is the run folder of an earlier ``word_count``, whose store is
    then read without looking at the log; otherwise the words are counted
    first.  The range filter is pushed into the store's Parquet scan.
    """
    store = stores.read_store(spark, store_dir, "word_count") if store_dir else word_count(spark, data_dir)
    return store.where((F.col("token") >= F.lit(lo)) & (F.col("token") <= F.lit(hi)))


def flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word token of each s1 record, with its position."""
    toks = transforms.word_tokens(s1(spark, data_dir, columns=("key", "value"), where=F.col("value").isNotNull()),
                                  keep=("partition", "offset", "key"))
    return toks.select("partition", "offset", "key", F.col("pos").cast("int").alias("pos"), "token")


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each s1 value lower-cased; key and position kept."""
    recs = s1(spark, data_dir, columns=("key", "value"))
    return transforms.map_values(recs, F.lower)


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each s2 record with key and value swapped, both taken from the old record."""
    recs = common.records(spark, data_dir, "s2", columns=("key", "value"))
    return transforms.map_records(recs, F.col("value"), F.col("key"))


def peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass s1 through to a topic folder while counting records, null keys,
    null values and empty values on the way; returns the counts."""
    recs = s1(spark, data_dir, columns=("key", "value", "ts"))
    observed, obs = transforms.peek_metrics(recs, "s1_peek")
    run = new_run_dir(spark, "peek_metrics")
    observed.write.parquet(f"{run}/topics/s1_passthrough")
    metrics = obs.get
    return spark.createDataFrame([(k, int(metrics[k])) for k in transforms.RECORD_METRICS],
                                 "metric string, value bigint")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.count_by_key(s1_keyed(spark, data_dir))


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """s2 re-keyed by its value text and counted."""
    recs = common.records(spark, data_dir, "s2", columns=("value",), where=F.col("value").isNotNull())
    return aggregates.count_by(recs, F.col("value"), "value")


def count_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.count_and_latest(s1_keyed(spark, data_dir, columns=("key", "ts")))


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log with one row per (topic, partition, offset)."""
    return common.log(spark, data_dir).distinct()


def approx_word_count(spark: SparkSession, data_dir: str, eps: float = 0.001,
                      support: float = 0.002) -> DataFrame:
    """Frequent s1 tokens with estimates in bounded memory per task."""
    toks = s1_values(spark, data_dir).select(F.explode(tokens("value")).alias("token"))
    return sketches.frequent_items(toks, "token", eps=eps, support=support)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per topic and UTC hour of event time."""
    return sketches.distinct_keys_per_hour(common.log(spark, data_dir))

STREAM_SCAN_SQL = DEDUP_S2
STREAM_UPPERCASE_SQL = f"""SELECT "partition", "offset", key, upper(replace(replace(value, 'ß', 'SS'), 'ﬁ', 'FI')) AS value, ts FROM ({DEDUP_S1})"""
STREAM_UPPERCASE_KEYED_SQL = f"""SELECT "partition", "offset", key, upper(replace(replace(value, 'ß', 'SS'), 'ﬁ', 'FI')) AS value FROM ({DEDUP_S1})"""
STREAM_COUNT_SQL = f"""
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY "partition", "offset") AS VARCHAR) AS value
FROM ({DEDUP_S1}) WHERE key IS NOT NULL AND value IS NOT NULL
"""
TYPED_RECORDS_SQL = f"SELECT count, latest FROM ({COUNT_AND_LATEST_SQL})"
STREAM_TABLE_AGGREGATE_SQL = f"""
WITH p AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "partition", "offset") AS prev,
                  lag("offset") OVER (PARTITION BY key ORDER BY "partition", "offset") AS prev_off
           FROM ({DEDUP_S1}) WHERE key IS NOT NULL)
SELECT "partition", "offset", 'subtract' AS phase, key, '' AS value FROM p
WHERE prev_off IS NOT NULL AND prev IS NOT NULL
UNION ALL SELECT "partition", "offset", 'add', key, value FROM p WHERE value IS NOT NULL
"""
