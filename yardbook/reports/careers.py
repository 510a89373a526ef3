"""Reports on each player's performance over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    desc,
    floor,
    get,
    greatest,
    grouping,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from yardbook.functions.dates import from_date_key
from yardbook.functions.numbers import add_counts, is_set, zero_if_missing
from yardbook.operators import running
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.player_stats import player_game_stats
from yardbook.operators.plays import get_latest_plays
from yardbook.operators.skew import lookup_join
from yardbook.reports.lookups import YARDAGE_COLUMNS

_PLAYER_KEY = ["player_id"]
_DATE_ORDER = ["date_key", "game_id"]


def build_game_log(player_games: DataFrame, player_id: str | None = None) -> DataFrame:
    """Return the games of one or all players, numbered in date order, with the days since the previous game."""
    if player_id is not None:
        player_games = player_games.filter(col("player_id") == player_id)
    games = player_games.select(
        *_PLAYER_KEY,
        *_DATE_ORDER,
        from_date_key("date_key").alias("game_date"),
        *YARDAGE_COLUMNS,
        "total_tds",
    )
    aggregates = {
        "game_no": running.position(),
        "date_before": running.previous_values("game_date", 1),
    }
    return running.with_running_aggregates(
        games, _PLAYER_KEY, [asc_nulls_last("date_key"), "game_id"], aggregates
    ).select(
        "player_id",
        "game_id",
        col("game_no").cast("int"),
        "date_key",
        "game_date",
        datediff("game_date", get("date_before", 0)).alias("days_since_previous"),
        *YARDAGE_COLUMNS,
        "total_tds",
    )


def rolling_form(player_games: DataFrame, n_games: int = 4) -> DataFrame:
    """Compute each game's average yards over the previous `n_games`, cumulative career yards and career-high flag.

    Games with a null date key are excluded.
    """
    yards = add_counts(*YARDAGE_COLUMNS).alias("yards")
    games = drop_null_keys(player_games, ["date_key"]).select(
        "player_id", "game_id", "date_key", yards
    )
    aggregates = {
        "recent": running.previous_values("yards", n_games),
        "career_yards": running.total("yards"),
        "best": running.max_before("yards"),
    }
    recent_yards = add_counts(*(get("recent", index) for index in range(n_games)))
    return running.with_running_aggregates(
        games, _PLAYER_KEY, _DATE_ORDER, aggregates
    ).select(
        *games.columns,
        try_divide(recent_yards, size("recent")).alias("prior_avg"),
        "career_yards",
        coalesce(col("yards") > col("best"), lit(True)).alias("is_best"),
    )


def find_touchdown_streaks(player_games: DataFrame, min_games: int = 3) -> DataFrame:
    """Find streaks of consecutive games with a touchdown and flag the active ones, ignoring undated games."""
    has_touchdown = coalesce(col("total_tds") > 0, lit(False))
    games = drop_null_keys(player_games, ["date_key"]).select(
        *_PLAYER_KEY, *_DATE_ORDER, "total_tds"
    )
    # Gaps and islands: a newest-first running count of games without a touchdown identifies each streak (0 is active).
    aggregates = {"blanks_since": running.total((~has_touchdown).cast("int"))}
    sort_key = struct(*_DATE_ORDER)
    return (
        running.with_running_aggregates(
            games, _PLAYER_KEY, [desc(name) for name in _DATE_ORDER], aggregates
        )
        .filter(has_touchdown)
        .groupBy("player_id", "blanks_since")
        .agg(
            F.min(sort_key)["game_id"].alias("first_game_id"),
            F.max(sort_key)["game_id"].alias("last_game_id"),
            count("*").alias("n_games"),
            F.sum("total_tds").alias("total_tds"),
        )
        .filter(col("n_games") >= min_games)
        .withColumn("is_active", col("blanks_since") == 0)
        .drop("blanks_since")
    )


def season_totals(plays: DataFrame) -> DataFrame:
    """Compute season and career totals per player. Each game is assigned to the latest season among its plays."""
    game_seasons = plays.groupBy("game_id").agg(F.max("season").alias("season"))
    measures = (
        "pass_attempts",
        "completions",
        "pass_yards",
        "rushing_yards",
        "rec_yards",
        "total_tds",
    )
    level = when(grouping("season") == 1, "career").otherwise("season")
    return (
        lookup_join(player_game_stats(plays), game_seasons, ["game_id"])
        .groupingSets([["player_id", "season"], ["player_id"]], "player_id", "season")
        .agg(
            level.alias("level"),
            count("*").alias("n_games"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("player_id", "level", "season", "n_games", *measures)
        .withColumn("completion_rate", try_divide("completions", "pass_attempts"))
    )


def passing_milestones(plays: DataFrame, step: int = 1000) -> DataFrame:
    """Return the pass on which each passer first reached each multiple of `step` career yards."""
    play_versions = plays.withColumns(
        {
            "player_id": when(is_set("pass_attempt"), col("passer_player_id")),
            "yards": zero_if_missing("passing_yards"),
        }
    )
    required_columns = ["player_id", "played_at"]
    attempts = drop_null_keys(
        get_latest_plays(play_versions, ["feed_id", *required_columns, "yards"]),
        required_columns,
    )
    aggregates = {
        "attempt_no": running.position(),
        "career_yards": running.total("yards"),
        "peak": running.max_total_before("yards"),
    }
    running_totals = running.with_running_aggregates(
        attempts,
        _PLAYER_KEY,
        ["played_at", "feed_id"],
        aggregates,
        weigh_by=drop_null_keys(play_versions, _PLAYER_KEY),
    )
    milestones_reached = floor(col("career_yards") / step)
    return running_totals.filter(
        milestones_reached > greatest(floor(col("peak") / step), lit(0))
    ).select(
        "player_id",
        (milestones_reached * step).alias("milestone"),
        "feed_id",
        "game_id",
        "played_at",
        "attempt_no",
        "career_yards",
    )
