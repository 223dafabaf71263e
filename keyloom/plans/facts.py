"""Jobs over the rule engine's facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators import facts as ops
from keyloom.plans import common
from keyloom.session import new_run_dir, shuffle_partitions

FACTS_BY_TYPE_SQL = """
SELECT fact_seq, game_id, player_id, position FROM game_facts WHERE fact_type = 'cmd/place-bomb'
"""

DERIVE_FACTS_SQL = """
SELECT 'player-moves' AS fact_type, 'd' AS data, c.fact_seq AS clock_seq, m.fact_seq AS move_seq
FROM game_facts c, game_facts m WHERE c.fact_type = 'timestamp' AND m.fact_type = 'player-move'
"""

UNION_FACTS_SQL = """
SELECT fact_seq, fact_type, game_id, position, CAST(NULL AS VARCHAR) AS item_type FROM game_facts WHERE fact_type = 'stone'
UNION ALL
SELECT fact_seq, fact_type, game_id, position, item_type FROM game_facts WHERE fact_type = 'board-item'
"""

RULE_SESSION_FACTS_SQL = """
SELECT 'player-moves' AS fact_type, 'd' AS data, CAST(NULL AS TIMESTAMPTZ) AS timestamp
FROM game_facts c, game_facts m WHERE c.fact_type = 'timestamp' AND m.fact_type = 'player-move'
UNION ALL
SELECT 'timestamp', NULL, timestamp FROM game_facts WHERE fact_type = 'timestamp'
"""

_UUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"


def _validate_sql() -> str:
    checks = ["CASE WHEN fact_type IS NULL OR fact_type NOT IN ({}) THEN 'unknown_type' END".format(
        ", ".join(f"'{t}'" for t in ops.REQUIRED_FIELDS))]
    fields = sorted({f for fs in ops.REQUIRED_FIELDS.values() for f in fs})
    for f in fields:
        types = ", ".join(f"'{t}'" for t, fs in ops.REQUIRED_FIELDS.items() if f in fs)
        miss = f"{f} IS NULL" + (" OR position.x IS NULL OR position.y IS NULL" if f == "position" else "")
        checks.append(f"CASE WHEN fact_type IN ({types}) AND ({miss}) THEN 'missing:{f}' END")
        if f in ("game_id", "player_id"):
            checks.append(f"CASE WHEN fact_type IN ({types}) AND {f} IS NOT NULL AND NOT regexp_full_match({f}, {_UUID}) "
                          f"THEN 'format:{f}' END")
        if f == "direction":
            checks.append(f"CASE WHEN fact_type IN ({types}) AND direction IS NOT NULL AND direction NOT IN "
                          "('west', 'east', 'north', 'south') THEN 'enum:direction' END")
    arr = "list_sort(list_filter([{}], lambda x: x IS NOT NULL))".format(", ".join(checks))
    return f"""SELECT fact_seq, fact_type, len(v) = 0 AS valid, v AS violations
FROM (SELECT fact_seq, fact_type, {arr} AS v FROM game_facts)"""


VALIDATE_FACTS_SQL = _validate_sql()


def facts_by_type(spark: SparkSession, data_dir: str, fact_type: str = "cmd/place-bomb") -> DataFrame:
    """All facts of one type (default: place-bomb commands), repeats kept."""
    return (ops.facts_of_type(common.facts(spark, data_dir), fact_type)
               .select("fact_seq", "game_id", "player_id", "position"))


def validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every fact against its type's schema; valid facts go to a facts
    table and rejected ones, with their violations, to a quarantine table."""
    checked = ops.validate(common.facts(spark, data_dir))
    run = new_run_dir(spark, "validate_facts")
    checked.write.partitionBy("valid").parquet(f"{run}/checked")
    written = spark.read.parquet(f"{run}/checked")
    # Both tables are folders of the one write: valid=true holds the facts,
    # valid=false the quarantine with its violations.
    return written.select("fact_seq", "fact_type", F.col("valid").cast("boolean").alias("valid"),
                          "violations")


def derive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player-moves rule over all facts."""
    return ops.derive_player_moves(common.facts(spark, data_dir), shuffle_partitions(spark))


def union_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stones and board items concatenated by column name."""
    f = common.facts(spark, data_dir)
    stones = ops.facts_of_type(f, "stone").select("fact_seq", "fact_type", "game_id", "position")
    items = ops.facts_of_type(f, "board-item").select("fact_seq", "fact_type", "game_id", "position",
                                                       "item_type")
    return ops.union_results(stones, items).select("fact_seq", "fact_type", "game_id", "position",
                                                   "item_type")


def rule_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire the player-moves rule over all facts, then list derived and clock facts."""
    return ops.session_results(common.facts(spark, data_dir), shuffle_partitions(spark))

_TYPED = """CASE WHEN json_type(value, '$."{f}"') = 'VARCHAR' THEN json_extract_string(value, '$."{f}"') END"""

COMMAND_INGEST_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_records WHERE topic = 's3'),
v AS (SELECT "partition", "offset", CASE WHEN json_valid(value) THEN value END AS value FROM r),
j AS (SELECT "partition", "offset", value, coalesce(json_type(value) = 'OBJECT', false) AS obj FROM v),
f AS (SELECT "partition", "offset", obj,
             CASE WHEN obj THEN {_TYPED.format(f="rule/type")} END AS fact_type,
             CASE WHEN obj THEN {_TYPED.format(f="game/id")} END AS game_id,
             CASE WHEN obj THEN {_TYPED.format(f="player/id")} END AS player_id,
             CASE WHEN obj AND json_type(value, '$."board/position"') = 'ARRAY'
                       AND json_array_length(value, '$."board/position"') = 2
                       AND json_type(value, '$."board/position"[0]') IN ('BIGINT', 'UBIGINT')
                       AND json_type(value, '$."board/position"[1]') IN ('BIGINT', 'UBIGINT')
                  THEN {{'x': CAST(json_extract(value, '$."board/position"[0]') AS BIGINT),
                         'y': CAST(json_extract(value, '$."board/position"[1]') AS BIGINT)}} END AS position,
             CASE WHEN obj THEN {_TYPED.format(f="direction")} END AS direction
      FROM j),
c AS (SELECT *, CASE
        WHEN NOT obj THEN 'malformed'
        WHEN fact_type IS NULL OR fact_type NOT IN ('cmd/place-bomb', 'cmd/player-move', 'cmd/player-throw-bomb')
          THEN 'unknown_type'
        WHEN game_id IS NULL THEN 'missing:game_id'
        WHEN player_id IS NULL THEN 'missing:player_id'
        WHEN fact_type = 'cmd/place-bomb' AND position IS NULL THEN 'missing:position'
        WHEN fact_type <> 'cmd/place-bomb' AND direction IS NULL THEN 'missing:direction'
        WHEN NOT regexp_full_match(game_id, {_UUID}) THEN 'format:game_id'
        WHEN NOT regexp_full_match(player_id, {_UUID}) THEN 'format:player_id'
        WHEN fact_type <> 'cmd/place-bomb' AND direction NOT IN ('west', 'east', 'north', 'south')
          THEN 'enum:direction'
      END AS reason FROM f)
SELECT "partition", "offset", fact_type, game_id, player_id, position, direction,
       reason IS NULL AS valid, reason FROM c
"""
