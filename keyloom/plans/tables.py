"""Jobs reading the word-count changelog s2 as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from keyloom.operators import tables
from keyloom.plans import common

LATEST_S2 = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records
           WHERE topic = 's2' AND key IS NOT NULL),
l AS (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn FROM r)
SELECT key, value FROM l WHERE rn = 1
"""

TABLE_LATEST_SQL = f"SELECT key, value FROM ({LATEST_S2}) WHERE value IS NOT NULL"

TOPIC_COMPACTION_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records
           WHERE topic = 's2' AND key IS NOT NULL)
SELECT "partition", "offset", key, value FROM r
QUALIFY row_number() OVER (PARTITION BY "partition", key ORDER BY "offset" DESC) = 1
"""

TABLE_GROUP_COUNT_SQL = f"""
WITH ever AS (SELECT DISTINCT value FROM topic_records WHERE topic = 's2' AND key IS NOT NULL AND value IS NOT NULL),
cur AS (SELECT value, count(*) AS c FROM ({LATEST_S2}) WHERE value IS NOT NULL GROUP BY value)
SELECT ever.value, coalesce(cur.c, 0) AS count FROM ever LEFT JOIN cur USING (value)
"""

TABLE_AGGREGATE_SQL = f"""
WITH ever AS (SELECT DISTINCT key FROM topic_records WHERE topic = 's2' AND key IS NOT NULL AND value IS NOT NULL)
SELECT l.key, coalesce(l.value, '') AS value FROM ({LATEST_S2}) l JOIN ever USING (key)
"""

STREAM_TABLE_COUNT_SQL = f"""
WITH ever AS (SELECT DISTINCT key FROM topic_records WHERE topic = 's2' AND key IS NOT NULL AND value IS NOT NULL)
SELECT l.key, CAST(l.value IS NOT NULL AS BIGINT) AS count FROM ({LATEST_S2}) l JOIN ever USING (key)
"""

TABLE_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM topic_records
           WHERE topic = 's2' AND key IS NOT NULL),
p AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY "partition", "offset") AS prev,
             lag("offset") OVER (PARTITION BY key ORDER BY "partition", "offset") AS prev_off
      FROM r)
SELECT "partition", "offset", 'subtract' AS phase, key, CAST(0 AS BIGINT) AS count
FROM p WHERE prev_off IS NOT NULL AND prev IS NOT NULL
UNION ALL
SELECT "partition", "offset", 'add', key, CAST(1 AS BIGINT) FROM p WHERE value IS NOT NULL
"""


def table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """s2 as a table: latest value per key, deleted keys absent."""
    return tables.table_latest(common.raw_topic(spark, data_dir, "s2"))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """s2 compacted per partition to each key's last record, tombstones kept."""
    return tables.compact(common.raw_topic(spark, data_dir, "s2"))


def table_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current s2 table rows per value; emptied groups stay at 0."""
    return tables.table_group_count(common.raw_topic(spark, data_dir, "s2"))


def table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """s2 table folded per key with an append adder and remove-all subtractor."""
    return tables.append_remove_latest(common.raw_topic(spark, data_dir, "s2"))


def table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subtract and add step of the per-key current-row count of s2."""
    recs = common.records(spark, data_dir, "s2", columns=("key", "value"), where=F.col("key").isNotNull())
    return tables.count_changelog(recs)
