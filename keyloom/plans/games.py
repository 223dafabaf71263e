"""Jobs over the games themselves: reports, replay and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.ids import is_uuid
from keyloom.operators import facts as ops
from keyloom.operators import windows as window_ops
from keyloom.operators.merged_windows import merge_windows
from keyloom.plans import common

ACTIVITY_WINDOW_MS = 30_000
# One cell in each direction a player may take.
STEPS = {"west": (-1, 0), "east": (1, 0), "north": (0, -1), "south": (0, 1)}

_UUID = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

GAME_REPLAY_SQL = f"""
WITH f AS (SELECT DISTINCT fact_seq, fact_type, lower(game_id) AS game_id, lower(player_id) AS player_id, position, fire_range, state, direction
           FROM game_facts WHERE regexp_full_match(game_id, {_UUID}) AND regexp_full_match(player_id, {_UUID})),
p AS (SELECT * FROM f WHERE fact_type = 'player' AND position.x IS NOT NULL AND position.y IS NOT NULL AND fire_range IS NOT NULL AND state IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY fact_seq DESC) = 1),
m AS (SELECT * FROM f WHERE fact_type = 'cmd/player-move' AND direction IN ('west', 'east', 'north', 'south'))
SELECT p.game_id, p.player_id,
       {{'x': CAST(any_value(p.position.x) + count(CASE WHEN m.direction = 'east' THEN 1 END) - count(CASE WHEN m.direction = 'west' THEN 1 END) AS BIGINT),
         'y': CAST(any_value(p.position.y) + count(CASE WHEN m.direction = 'south' THEN 1 END) - count(CASE WHEN m.direction = 'north' THEN 1 END) AS BIGINT)}} AS position,
       any_value(p.state) AS state, count(m.fact_seq) AS moves
FROM p LEFT JOIN m ON m.game_id = p.game_id AND m.player_id = p.player_id AND m.fact_seq > p.fact_seq GROUP BY p.game_id, p.player_id
"""

PLAYERS_BY_STATE_SQL = f"""
WITH f AS (SELECT DISTINCT fact_seq, lower(game_id) AS game_id, lower(player_id) AS player_id, state, fire_range FROM game_facts
           WHERE fact_type = 'player' AND regexp_full_match(game_id, {_UUID}) AND regexp_full_match(player_id, {_UUID})),
l AS (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY fact_seq DESC) = 1 AS is_current FROM f)
SELECT game_id, state, count(CASE WHEN is_current THEN 1 END) AS players,
       CAST(coalesce(sum(CASE WHEN is_current THEN fire_range END), 0) AS BIGINT) AS fire_range
FROM l WHERE state IS NOT NULL GROUP BY ALL
"""


def game_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game with a valid command: players, commands of each kind, first and last time.

    Commands that name no game, player or direction properly are left out.
    """
    records = common.records(spark, data_dir, "s3", columns=("value", "ts"))
    commands = ops.parse_commands(records, keep=("ts",)).where("valid")
    of_type = lambda name: F.count(F.when(F.col("fact_type") == f"cmd/{name}", 1))
    return (commands.groupBy(F.lower("game_id").alias("game_id"))
            .agg(F.count_distinct(F.lower("player_id")).alias("players"), of_type("player-move").alias("moves"),
                 of_type("player-throw-bomb").alias("throws"), of_type("place-bomb").alias("bombs"),
                 F.min("ts").alias("started"), F.max("ts").alias("ended")))


def game_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every player stands after all facts: the last placement plus the moves since.

    Moves only add up, so no game has to be replayed in order in one task.
    """
    facts = common.facts(spark, data_dir).where(is_uuid("game_id") & is_uuid("player_id"))
    facts = facts.withColumns({"game_id": F.lower("game_id"), "player_id": F.lower("player_id")})
    player = ["game_id", "player_id"]
    placed = ops.facts_of_type(facts, "player").where(
        "position.x is not null and position.y is not null and fire_range is not null and state is not null")
    last = placed.groupBy(*player).agg(F.max(F.struct("fact_seq", "position", "state")).alias("last"))
    moves = (ops.facts_of_type(facts, "cmd/player-move").where(F.col("direction").isin(*STEPS))
             .select(*player, "fact_seq", "direction").distinct())
    shift = lambda axis: F.sum(F.coalesce(*[F.when(F.col("direction") == d, by[axis]) for d, by in STEPS.items()]))
    since = (moves.join(last, player).where(F.col("fact_seq") > F.col("last.fact_seq"))
             .groupBy(*player).agg(shift(0).alias("dx"), shift(1).alias("dy"), F.count("*").alias("moves")))
    at = lambda axis, by: (F.col(f"last.position.{axis}") + F.coalesce(by, F.lit(0))).alias(axis)
    return last.join(since, player, "left").select(
        *player, F.struct(at("x", "dx"), at("y", "dy")).alias("position"), F.col("last.state").alias("state"),
        F.coalesce("moves", F.lit(0)).alias("moves"))


def _add_commands(players: dict, player: str, n: int) -> dict:
    """Commands by player, with ``n`` more of one; "" stands for no player."""
    return {**players, player: players.get(player, 0) + n}


def _add_all(a: dict, b: dict) -> dict:
    return {**a, **{player: a.get(player, 0) + n for player, n in b.items()}}


def _activity(players: dict) -> dict:
    named = {p[1:]: n for p, n in players.items() if p}
    top = min(named, key=lambda p: (-named[p], p), default=None)
    return {"commands": sum(players.values()), "players": len(named), "top_player": top, "top_commands": named.get(top, 0)}


def game_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and 30 s sliding window: commands, distinct players and the busiest player."""
    records = common.records(spark, data_dir, "s3", where=window_ops.window_input_filter())
    # A mark before the name keeps an empty name apart from no player.
    named = records.withColumn("value", F.coalesce(F.concat(F.lit("="), ops.command_player(F.col("value"))), F.lit("")))
    return merge_windows(named, ACTIVITY_WINDOW_MS, dict, _add_commands, _add_all, _activity,
                         "commands long, players long, top_player string, top_commands long")
