"""Team reports built from the schedule and the team-game facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count_if, desc, signum

from yardbook.operators import running
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import explode_game_teams
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize


def _result_conditions() -> dict[str, Column]:
    margin = col("margin")
    return {"wins": margin > 0, "losses": margin < 0, "ties": margin == 0}


def game_log(games: DataFrame) -> DataFrame:
    """Number each team's played games by date within a season, with running win, loss and tie totals."""
    output_columns = [
        "game_date",
        "opponent_team_id",
        "is_home",
        "points_scored",
        "points_allowed",
    ]
    running_totals = {
        name: running.total(condition.cast("int"))
        for name, condition in _result_conditions().items()
    }
    numbered_games = running.with_running_aggregates(
        explode_game_teams(games).select(
            "team_id", "game_id", "season", *output_columns, "margin"
        ),
        ["team_id", "season"],
        [asc_nulls_last("game_date"), "game_id"],
        {"game_no": running.position(), **running_totals},
    )
    return numbered_games.select(
        "team_id",
        "game_id",
        "season",
        col("game_no").cast("int"),
        *output_columns,
        *running_totals,
    )


def division_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank teams within each division by regular-season win percentage, then point differential.

    Teams with no known division are ranked together in one extra group, which may be arbitrarily large.
    """
    regular_season_games = drop_null_keys(games, ["season"]).filter(
        col("game_type") == "REG"
    )
    team_records = materialize(
        explode_game_teams(regular_season_games)
        .groupBy("season", "team_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in _result_conditions().items()
            ),
            avg((signum("margin") + 1) / 2).alias("win_pct"),
            F.sum("margin").alias("point_diff"),
        )
        .join(teams.select("team_id", "conference", "division"), "team_id", "left")
    )
    division_key = ["season", "conference", "division"]
    ranking_columns = ["win_pct", "point_diff"]
    tie_groups = running.with_running_aggregates(
        team_records.groupBy(*division_key, *ranking_columns).count(),
        division_key,
        [desc(name) for name in ranking_columns],
        {"through": running.total("count")},
    )
    return lookup_join(
        team_records, tie_groups, [*division_key, *ranking_columns]
    ).select(
        "season",
        "team_id",
        "conference",
        "division",
        *_result_conditions(),
        *ranking_columns,
        (col("through") - col("count") + 1).cast("int").alias("place"),
    )


def build_stat_log(team_games: DataFrame, team_id: int | None = None) -> DataFrame:
    """Return team-game facts numbered by date, with yards allowed and takeaways, for one team or all teams."""
    team_facts = opponent_facts = team_games
    if team_id is not None:
        team_facts, opponent_facts = (
            team_games.filter(col(name) == team_id)
            for name in ("team_id", "opponent_team_id")
        )
    output_columns = [
        "date_key",
        "opponent_team_id",
        "points_scored",
        "points_allowed",
        "win_flag",
        "total_yards",
    ]
    output_columns += [
        "passing_yards",
        "rushing_yards",
        "turnovers",
        "time_of_possession_sec",
    ]
    numbered_games = running.with_running_aggregates(
        team_facts.select("team_id", "game_id", *output_columns),
        ["team_id"],
        [asc_nulls_last("date_key"), "game_id"],
        {"game_no": running.position()},
    )
    defensive_stats = opponent_facts.select(
        "game_id", "team_id", "total_yards", "turnovers"
    ).toDF("game_id", "opponent_team_id", "yards_allowed", "takeaways")
    return numbered_games.join(
        defensive_stats, ["game_id", "opponent_team_id"], "left"
    ).select(
        "team_id",
        "game_id",
        col("game_no").cast("int"),
        *output_columns,
        "yards_allowed",
        "takeaways",
    )
