"""Lookup queries on the star schema. Filters that use exact comparisons are pushed down to the Parquet scan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, lit, row_number

from yardbook.functions.numbers import add_counts
from yardbook.functions.text import UNKNOWN_POSITION, equals_ignore_case_and_accents
from yardbook.operators.columns import drop_null_keys
from yardbook.warehouse.tables import MEASURES

YARDAGE_COLUMNS = ("pass_yards", "rush_yards", "rec_yards")


def yardage_leaders(player_games: DataFrame, k: int = 100) -> DataFrame:
    """Return the top k player-games by passing, then rushing, then receiving yards, with the rank in `place`.

    Each task keeps its local top k, so only the final k rows are ranked in a single partition.
    """
    sort_columns = [*map(desc_nulls_last, YARDAGE_COLUMNS), "game_id", "player_id"]
    top_k = (
        player_games.select("game_id", "player_id", *YARDAGE_COLUMNS)
        .orderBy(*sort_columns)
        .limit(k)
    )
    return top_k.select(
        row_number().over(Window.orderBy(*sort_columns)).alias("place"), "*"
    )


def box_scores(
    player_games: DataFrame, players: DataFrame, game_id: str | None = None
) -> DataFrame:
    """Return player stats with names for one game or all games. Rows with no matching player are kept."""
    if game_id is not None:
        player_games = player_games.filter(col("game_id") == game_id)
    enriched = player_games.join(
        players.select("player_id", "full_name", "position"), "player_id", "left"
    )
    return enriched.select(
        "game_id", "player_id", "full_name", "position", "team_id", *MEASURES
    )


def games_between(player_games: DataFrame, first: int, last: int) -> DataFrame:
    """Return the player-games whose date key is between `first` and `last`, inclusive."""
    return player_games.filter(col("date_key").between(first, last))


def find_players(
    players: DataFrame,
    last_name: str | None = None,
    position: str | None = None,
    active: int | None = None,
) -> DataFrame:
    """Return the players matching all given filters. Strings must match in full, ignoring case and accents."""
    if last_name is not None:
        players = players.filter(equals_ignore_case_and_accents("last_name", last_name))
    if position is not None:
        players = players.filter(equals_ignore_case_and_accents("position", position))
    return players if active is None else players.filter(col("active") == active)


def find_games(
    games: DataFrame,
    teams: DataFrame,
    season: int | None = None,
    first: date | str | None = None,
    last: date | str | None = None,
) -> DataFrame:
    """Return the dim_game rows matching all given filters, with team names. The date range is inclusive."""
    if season is not None:
        games = games.filter(col("season") == season)
    if first is not None:
        games = games.filter(col("game_date") >= lit(first).cast("date"))
    if last is not None:
        games = games.filter(col("game_date") <= lit(last).cast("date"))
    team_columns = [
        (f"{side}_team_id", f"{side}_team_name") for side in ("home", "away")
    ]
    for id_column, name_column in team_columns:
        games = games.join(
            teams.select("team_id", "team_name").toDF(id_column, name_column),
            id_column,
            "left",
        )
    return games.select(
        "game_id",
        "season",
        "week",
        "game_date",
        *team_columns[0],
        *team_columns[1],
        "home_score",
        "away_score",
        "status",
        "venue",
    )


def position_leaders(
    player_games: DataFrame, players: DataFrame, games: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top players by total yards per season and position. Tied players share a rank and are all kept."""
    game_seasons = drop_null_keys(games, ["season"]).select("game_id", "season")
    season_totals = (
        player_games.join(game_seasons, "game_id")
        .groupBy("season", "player_id")
        .agg(
            count("*").alias("n_games"),
            F.sum(add_counts(*YARDAGE_COLUMNS)).alias("total_yards"),
        )
    )
    # Spark also applies the rank filter before the shuffle, so no task receives all of a position's players.
    rank = F.rank().over(
        Window.partitionBy("season", "position").orderBy(desc("total_yards"))
    )
    return (
        season_totals.join(
            players.select("player_id", "full_name", "position"), "player_id", "left"
        )
        .fillna({"position": UNKNOWN_POSITION})
        .select(
            "season",
            "position",
            rank.alias("place"),
            "player_id",
            "full_name",
            "n_games",
            "total_yards",
        )
        .filter(col("place") <= places)
    )
