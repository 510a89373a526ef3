"""Facts beyond the main load's thirteen measures: team-game stats, and each player's team, fumbles and snaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from yardbook.functions.dates import to_date_key
from yardbook.functions.numbers import clamp, is_set, zero_if_missing
from yardbook.functions.text import parse_lineup
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import explode_game_teams
from yardbook.operators.player_stats import PASSING, PLAYER_GAME_KEY, RUSHING, Role
from yardbook.operators.plays import (
    BALL_HANDLER_COLUMNS,
    MAX_COLOCATED_PLAYS,
    get_latest_plays,
    explode_player_ids,
)
from yardbook.operators.skew import lookup_join
from yardbook.warehouse.tables import FACT_TEAM_GAME


def team_game_facts(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each team's points, yards, turnovers and time of possession for each played game.

    Measures derived from plays are null, not 0, for a team with no plays in the feed.
    """

    def sum_yards(role: Role) -> Column:
        return clamp(
            F.sum(zero_if_missing(when(is_set(role.flag), col(role.yards)))), "bigint"
        ).alias(role.yards)

    offense_stats = plays.groupBy("game_id", col("posteam_id").alias("team_id")).agg(
        sum_yards(PASSING),
        sum_yards(RUSHING),
        count_if(is_set("interception") | is_set("fumble_lost")).alias("turnovers"),
        F.sum(coalesce("play_seconds", lit(0))).alias("time_of_possession_sec"),
    )
    derived_columns = {
        "date_key": to_date_key("game_date"),
        "total_yards": col("passing_yards") + col("rushing_yards"),
        "win_flag": col("margin") > 0,
    }
    return FACT_TEAM_GAME.typed(
        explode_game_teams(games)
        .join(offense_stats, list(FACT_TEAM_GAME.key), "left")
        .withColumns(derived_columns)
    )


def player_teams_and_fumbles(plays: DataFrame) -> DataFrame:
    """Return each player's team, opponent and fumble count per game.

    Individual plays may list the wrong team, so the most frequent values across the player's plays are used.
    """
    key = list(PLAYER_GAME_KEY)
    play_counts = (
        explode_player_ids(
            drop_null_keys(plays, ["game_id"]),
            [*BALL_HANDLER_COLUMNS, "fumbler_player_id"],
        )
        .groupBy(
            *key,
            "posteam_id",
            "defteam_id",
            (col("fumbler_player_id") == col("player_id")).alias("fumbled"),
        )
        .count()
        .repartition(*key)
    )

    def count_by_team(team_column: str) -> DataFrame:
        fumbles = F.sum(when(col("fumbled"), col("count")).otherwise(0))
        return play_counts.groupBy(*key, team_column).agg(
            F.sum("count").alias("votes"), fumbles.alias("fumbles")
        )

    def get_most_frequent(value: Column) -> Column:
        return min_by(value, when(value.isNotNull(), struct(-col("votes"), value)))

    player_teams = (
        count_by_team("posteam_id")
        .groupBy(*key)
        .agg(get_most_frequent(col("posteam_id")).alias("team_id"))
    )
    return (
        count_by_team("defteam_id")
        .join(player_teams.hint("merge"), key)
        .groupBy(*key, "team_id")
        .agg(
            get_most_frequent(nullif("defteam_id", "team_id")).alias(
                "opponent_team_id"
            ),
            F.sum("fumbles").alias("fumbles"),
        )
    )


def snap_counts(plays: DataFrame) -> DataFrame:
    """Compute each player's offensive snaps and share of team snaps per game, using each play's latest lineup."""
    team_game_key = ["game_id", "team_id"]
    lineups = (
        get_latest_plays(plays, ["posteam_id", "offense_players"])
        .withColumnRenamed("posteam_id", "team_id")
        .filter(col("team_id").isNotNull() & (btrim("offense_players", lit(";")) != ""))
        # Colocate a team's plays first so that the 11x explode is partially aggregated within each task.
        .repartition(*team_game_key, floor(col("play_no") / MAX_COLOCATED_PLAYS))
    )
    lineup_players = lineups.select(
        *team_game_key, explode(array_distinct(parse_lineup())).alias("player_id")
    )
    player_snaps = lineup_players.groupBy(*team_game_key, "player_id").agg(
        count("*").alias("snaps")
    )
    team_snaps = lineups.groupBy(*team_game_key).agg(
        count("offense_players").alias("team_snaps")
    )
    return lookup_join(player_snaps, team_snaps, team_game_key).withColumn(
        "snap_share", col("snaps") / col("team_snaps")
    )
