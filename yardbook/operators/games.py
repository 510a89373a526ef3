"""Filter the game schedule and reshape it into per-team rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from yardbook.operators.columns import drop_null_keys


def filter_played_games(games: DataFrame) -> DataFrame:
    """Keep games with two distinct teams and both scores present. The status text is too unreliable to filter on."""
    return drop_null_keys(games, ["home_score", "away_score"]).filter(
        col("home_team_id") != col("away_team_id")
    )


def explode_game_teams(games: DataFrame) -> DataFrame:
    """Explode each played game into one row per team, with points scored, points allowed and `margin`."""

    def build_team_struct(side: str, opponent_side: str) -> Column:
        return struct(
            col(f"{side}_team_id").alias("team_id"),
            col(f"{opponent_side}_team_id").alias("opponent_team_id"),
            lit(side == "home").alias("is_home"),
            col(f"{side}_score").alias("points_scored"),
            col(f"{opponent_side}_score").alias("points_allowed"),
        )

    team_games = filter_played_games(games).select(
        "*",
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )
    return team_games.withColumn(
        "margin", col("points_scored").cast("bigint") - col("points_allowed")
    )
