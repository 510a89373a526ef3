"""The date, team and game dimensions, and player attributes derived from rosters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    explode,
    lit,
    max_by,
    month,
    row_number,
    sequence,
    struct,
    weekday,
    when,
    year,
)

from yardbook.functions.dates import to_date_key
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.rosters import get_latest_roster_entries
from yardbook.operators.rows import union_by_name
from yardbook.warehouse.store import TableChange, Warehouse
from yardbook.warehouse.tables import DIM_DATE, DIM_GAME, DIM_TEAM

CM_PER_INCH = 2.54
KG_PER_POUND = 0.45359237
_MAX_BODY_MEASUREMENT = 1000
_SATURDAY = 5


def build_calendar(games: DataFrame) -> DataFrame:
    """Build one dim_date row per day in the schedule's date range. Weekdays are numbered from Monday = 0.

    A season runs from its first to its last game, and its playoffs start with its first 'POST' game.
    Dates in overlapping seasons are assigned to the later season.
    """
    # The rollup's grand total covers the whole schedule with a null season, which supplies the off-season dates.
    date_ranges = games.rollup("season").agg(
        F.min("game_date").alias("first_day"),
        F.max("game_date").alias("last_day"),
        F.min(when(col("game_type") == "POST", col("game_date"))).alias(
            "playoffs_from"
        ),
    )
    days = (
        date_ranges.withColumn("date", explode(sequence("first_day", "last_day")))
        .groupBy("date")
        .agg(
            F.max("season").alias("season"),
            max_by("playoffs_from", "season").alias("playoffs_from"),
        )
    )
    attributes = {
        "date_key": to_date_key("date"),
        "year": year("date"),
        "month": month("date"),
        "day": day("date"),
        "weekday": weekday("date"),
        "is_weekend": weekday("date") >= _SATURDAY,
        "is_playoffs": coalesce(col("date") >= col("playoffs_from"), lit(False)),
    }
    return DIM_DATE.typed(days.withColumns(attributes))


def merge_teams(warehouse: Warehouse, teams: DataFrame, now: datetime) -> TableChange:
    """Upsert the team list into dim_team. Oversized strings are truncated, and teams default to active."""
    batch = DIM_TEAM.squeeze(teams).fillna({"active": DIM_TEAM["active"].default})
    return warehouse.draft_upsert(DIM_TEAM, batch, now)


def merge_games(
    warehouse: Warehouse, games: DataFrame, plays: DataFrame, now: datetime
) -> TableChange:
    """Upsert the schedule into dim_game, along with games that appear only in the plays.

    Games with oversized ids are dropped, since a truncated id could collide with another game's.
    """
    games_from_plays = plays.groupBy("game_id").agg(
        *(F.max(name).alias(name) for name in ("season", "week", "game_date"))
    )
    all_games = union_by_name(
        [games, games_from_plays.join(games, "game_id", "left_anti")]
    )
    valid_games = all_games.filter(~DIM_GAME["game_id"].exceeded_by(col("game_id")))
    typed_games = valid_games.withColumns(
        {name: col(name).try_cast(DIM_GAME[name].type) for name in ("season", "week")}
    )
    return warehouse.draft_upsert(DIM_GAME, DIM_GAME.squeeze(typed_games), now)


def build_player_profiles(rosters: DataFrame) -> DataFrame:
    """Return each player's metric height and weight and current team, using the latest valid value of each."""

    def get_latest_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct("season", "row_id")))

    def convert_latest_measurement(name: str, factor: float) -> Column:
        valid_value = when(
            (col(name) > 0) & (col(name) < _MAX_BODY_MEASUREMENT), col(name)
        )
        return F.round(get_latest_non_null(valid_value) * factor).cast("int")

    return (
        drop_null_keys(rosters, ["player_id"])
        .groupBy("player_id")
        .agg(
            convert_latest_measurement("height_in", CM_PER_INCH).alias("height_cm"),
            convert_latest_measurement("weight_lb", KG_PER_POUND).alias("weight_kg"),
            get_latest_non_null(col("team_id")).alias("current_team_id"),
            F.max("season").alias("last_season"),
        )
    )


def build_player_history(rosters: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history that dim_player does not retain.

    Each row is a run of consecutive seasons with the same position and team. Entries are first
    deduplicated by player and season, so no window partition has more rows than there are seasons.
    """
    tracked_columns = ("position", "team_id")
    player_window = Window.partitionBy("player_id")
    season_rank = row_number().over(
        Window.partitionBy("player_id", *tracked_columns).orderBy("season")
    )
    seasons = (
        get_latest_roster_entries(rosters, tracked_columns)
        .withColumn("is_last", col("season") == F.max("season").over(player_window))
        .withColumn("run", col("season").cast("bigint") - season_rank)
    )
    runs = seasons.groupBy("player_id", *tracked_columns, "run").agg(
        F.min("season").alias("from_season"),
        F.max("season").alias("to_season"),
        F.max("is_last").alias("is_current"),
    )
    return runs.select(
        "player_id", "from_season", "to_season", *tracked_columns, "is_current"
    )
