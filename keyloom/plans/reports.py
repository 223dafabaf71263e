"""Reports on the log, its consumers and stores, and exports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.operators import facts as fact_ops
from keyloom.operators import stores
from keyloom.operators.ordered import asof_sums
from keyloom.operators.publish import write_topics
from keyloom.plans import common
from keyloom.session import new_run_dir, shuffle_partitions
from keyloom.sources import typed
from keyloom.sources.tables import read_offsets

HOT_KEYS = 10
# Neighbouring offsets that are matched with a range as one.
OFFSET_BLOCK = 4096

HOT_KEY_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key, date_trunc('hour', ts) AS hour FROM topic_records WHERE key IS NOT NULL),
c AS (SELECT topic, hour, key, count(*) AS "count" FROM r GROUP BY ALL)
SELECT topic, hour, CAST(row_number() OVER w AS INT) AS rank, key, "count",
       "count" / sum("count") OVER (PARTITION BY topic, hour) AS share
FROM c WINDOW w AS (PARTITION BY topic, hour ORDER BY "count" DESC, key)
QUALIFY row_number() OVER w <= {HOT_KEYS}
"""

MOVES_PER_CLOCK_SQL = """
WITH c AS (SELECT fact_seq, timestamp FROM game_facts WHERE fact_type = 'timestamp'),
m AS (SELECT fact_seq FROM game_facts WHERE fact_type = 'player-move')
SELECT fact_seq AS clock_seq, timestamp, (SELECT count(*) FROM m) AS derived,
       (SELECT count(*) FROM m WHERE m.fact_seq < c.fact_seq
        AND m.fact_seq > coalesce((SELECT max(p.fact_seq) FROM c p WHERE p.fact_seq < c.fact_seq), -1)) AS new_moves
FROM c
"""

WINDOW_STORE_COMPACTION_SQL = """
SELECT key, window_start, window_end, "count" FROM (SELECT DISTINCT * FROM window_updates)
QUALIFY row_number() OVER (PARTITION BY key, window_start ORDER BY batch_id DESC) = 1 AND "count" IS NOT NULL
"""

COURSE_RECORDS_SQL = "SELECT DISTINCT id, name FROM courses"

CONSUMER_GROUP_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM (SELECT * FROM consumer_offsets UNION ALL SELECT * FROM replay_commits)),
o AS (SELECT *, lag(committed_offset) OVER w AS before, max(committed_offset) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
      FROM c WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset)),
n AS (SELECT *, count(CASE WHEN committed_offset < before THEN 1 END)
        OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) AS run FROM o),
e AS (SELECT group_id, topic, "partition", run, max(committed_offset) AS until FROM n GROUP BY ALL),
r AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records)
SELECT group_id, topic, "partition", committed_at AS reset_at, before AS from_offset, committed_offset AS to_offset,
       (SELECT count(*) FROM r WHERE r.topic = n.topic AND r."partition" = n."partition"
        AND r."offset" >= n.committed_offset AND r."offset" < least(e.until, n.top)) AS reread
FROM n JOIN e USING (group_id, topic, "partition", run) WHERE n.committed_offset < n.before
"""

ROUTE_COMMANDS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j FROM topic_records WHERE topic = 's3'),
f AS (SELECT *, j -> '$."rule/type"' AS t, j -> '$."game/id"' AS g FROM r WHERE json_type(j) = 'OBJECT')
SELECT 'cmd.' || substr(t ->> '$', 5) AS topic, g ->> '$' AS key, value, "partition" AS src_partition, "offset" AS src_offset
FROM f WHERE json_type(t) = 'VARCHAR' AND json_type(g) = 'VARCHAR' AND regexp_full_match(t ->> '$', 'cmd/[A-Za-z0-9._-]+')
"""


def hot_key_report(spark: SparkSession, data_dir: str, k: int = HOT_KEYS) -> DataFrame:
    """Per topic and hour (UTC), the ``k`` keys with the most records and their share."""
    records = (common.log(spark, data_dir).where(F.col("key").isNotNull())
               .select("topic", "partition", "offset", "key", F.date_trunc("hour", "ts").alias("hour")).distinct())
    counts = records.groupBy("topic", "hour", "key").agg(F.count("*").alias("count"))
    totals = counts.groupBy("topic", "hour").agg(F.sum("count").alias("total"))
    order = Window.partitionBy("topic", "hour").orderBy(F.desc("count"), "key")
    # Spark cuts each task's rows to the first k before the shuffle.
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(totals, ["topic", "hour"]).select(
        "topic", "hour", "rank", "key", "count", (F.col("count") / F.col("total")).alias("share"))


def moves_per_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock fact, the facts that the player-moves rule derives from it and
    the moves new since the clock before.

    Counts take the place of the (clock, move) pairs, so the work grows with
    the facts and not with their product.
    """
    facts = common.facts(spark, data_dir).select("fact_seq", "fact_type", "timestamp")
    clocks = fact_ops.facts_of_type(facts, fact_ops.CLOCK_TYPE)
    moves = fact_ops.facts_of_type(facts, fact_ops.MOVE_TYPE)
    events = moves.select(F.lit(0).alias("k"), F.col("fact_seq").alias("pos"), F.lit(1).cast("long").alias("w"))
    probes = clocks.select(F.lit(0).alias("k"), (F.col("fact_seq") - 1).alias("pos")).distinct().withColumn("clock_seq", F.col("pos") + 1)
    # One row per clock from here on; clock facts are rare.
    order = Window.partitionBy("k").orderBy("clock_seq")
    counted = asof_sums(events, probes, ["k"], out="until").withColumn(
        "new_moves", F.col("until") - F.coalesce(F.lag("until").over(order), F.lit(0)))
    total = moves.agg(F.count("*").alias("derived"))
    return (clocks.join(counted, clocks["fact_seq"] == counted["clock_seq"]).crossJoin(F.broadcast(total))
            .select("clock_seq", "timestamp", "derived", "new_moves"))


UPDATE_SCHEMA = "batch_id long, key string, window_start timestamp, window_end timestamp, count long"


def fold_window_updates(updates: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """The last update of each window, from new updates and an earlier snapshot.

    Deleted windows stay as rows with a null count, so that batches may be
    folded in again, or late, without bringing a window back.
    """
    rows = updates if snapshot is None else updates.unionByName(snapshot)
    last = F.max_by(F.struct("window_end", "count"), F.col("batch_id"))
    return (rows.groupBy("key", "window_start").agg(last.alias("last"), F.max("batch_id").alias("batch_id"))
                .select("batch_id", "key", "window_start", "last.window_end", "last.count"))


def window_store_compaction(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """All updates that a window store wrote, folded into its current table.

    The snapshot is the store ``window_counts`` in ``run_dir``, in ranges of key
    and window start.  Called again with the same folder, only batches that it
    has not seen yet are folded into it.
    """
    run = run_dir or new_run_dir(spark, "window_store_compaction")
    updates, snapshot = spark.read.schema(UPDATE_SCHEMA).parquet(f"{data_dir}/window_updates.parquet"), None
    batches = updates.select("batch_id").distinct()
    if stores.has_store(spark, run, "window_counts"):
        snapshot = stores.read_store(spark, run, "window_counts")
    if stores.has_store(spark, run, "folded_batches"):
        known = stores.read_store(spark, run, "folded_batches")
        updates, batches = updates.join(known, "batch_id", "left_anti"), batches.union(known).distinct()
    # Folding a batch twice changes nothing, so the list of batches may lag behind.
    stores.materialize(fold_window_updates(updates, snapshot), run, "window_counts", sort_by=["key", "window_start"])
    stores.materialize(batches, run, "folded_batches", sort_by=["batch_id"])
    current = stores.read_store(spark, run, "window_counts")
    return current.where(F.col("count").isNotNull()).select("key", "window_start", "window_end", "count")


def course_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course list written as typed Course record files and read back from them."""
    run = new_run_dir(spark, "course_records")
    typed.write_records(common.courses(spark, data_dir).distinct(), f"{run}/courses", typed.COURSE_SCHEMA)
    return typed.read_records(spark, f"{run}/courses", typed.COURSE_SCHEMA).select("id", "name")


def resets_of_groups(commits: DataFrame) -> DataFrame:
    """Commits that moved a group backwards, with the range of offsets it read again.

    The range goes from the reset to ``until``: below both the last commit
    before the next reset and the greatest offset committed earlier.
    """
    group = ["group_id", "topic", "partition"]
    order = Window.partitionBy(*group).orderBy("committed_at", "committed_offset")
    seen = order.rowsBetween(Window.unboundedPreceding, -1)
    steps = (commits.distinct().withColumns({"from_offset": F.lag("committed_offset").over(order), "top": F.max("committed_offset").over(seen)})
             .withColumn("is_reset", F.coalesce(F.col("committed_offset") < F.col("from_offset"), F.lit(False)))
             .withColumn("run", F.sum(F.col("is_reset").cast("int")).over(order)))
    # Between two resets commits only rise, so the last one is the greatest.
    end = F.max("committed_offset").over(Window.partitionBy(*group, "run"))
    return (steps.withColumn("until", F.least(end, "top")).where("is_reset")
            .select(*group, F.col("committed_at").alias("reset_at"), "from_offset", F.col("committed_offset").alias("to_offset"), "until"))


def records_in_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range ``to_offset`` <= offset < ``until`` of a topic partition, lists of the ``offsets`` it holds.

    The log is cut into short blocks.  A range takes each block that it covers
    as it is, and compares single offsets only in the blocks at its ends.
    """
    place, first = ["topic", "partition", "block"], F.col("block") * OFFSET_BLOCK
    block = lambda offset: F.floor(offset / OFFSET_BLOCK)
    # The number is given, as blocks are far smaller than what the ranges make of them.
    dealt = (log.select("topic", "partition", "offset", block(F.col("offset")).alias("block"))
             .repartition(shuffle_partitions(log.sparkSession), *place).distinct())
    blocks = dealt.groupBy(*place).agg(F.collect_list("offset").alias("offsets"))
    reach = ranges.withColumn("block", F.explode(F.sequence(block(F.col("to_offset")), block(F.col("until") - 1))))
    covered = (F.col("to_offset") <= first) & (F.col("until") >= first + OFFSET_BLOCK)
    inside = F.filter("offsets", lambda o: (o >= F.col("to_offset")) & (o < F.col("until")))
    return blocks.join(reach, place).withColumn("offsets", F.when(covered, F.col("offsets")).otherwise(inside)).drop("block")


def consumer_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reset of a consumer group, how many records were read again; the records go to table ``reread``."""
    run = new_run_dir(spark, "consumer_group_history")
    commits = common.offsets(spark, data_dir).unionByName(read_offsets(spark, f"{data_dir}/replay_commits.parquet"))
    resets = resets_of_groups(commits)
    reread = records_in_ranges(common.log(spark, data_dir), resets.where(F.col("until") > F.col("to_offset")))
    key = ["group_id", "topic", "partition", "reset_at"]
    reread.select(*key, F.explode("offsets").alias("offset")).write.parquet(f"{run}/tables/reread")
    # Lists are counted by their lengths, so the far longer table isn't read again.
    counts = reread.groupBy(*key).agg(F.sum(F.size("offsets")).alias("reread"))
    return resets.join(counts, key, "left").select(*key, "from_offset", "to_offset", F.coalesce("reread", F.lit(0)).alias("reread"))


def route_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game command published to the topic and under the key that it names
    itself; what can't be routed goes to table ``quarantine``."""
    run = new_run_dir(spark, "route_commands")
    routed = fact_ops.route_by_content(common.records(spark, data_dir, "s3", columns=("value",)))
    write_topics(routed.where("topic IS NOT NULL"), f"{run}/topics")
    routed.where("topic IS NULL").drop("topic", "key").write.parquet(f"{run}/tables/quarantine")
    schema = "key string, value string, src_partition int, src_offset long, topic string"
    return spark.read.schema(schema).parquet(f"{run}/topics").select("topic", "key", "value", "src_partition", "src_offset")
