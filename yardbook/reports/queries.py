"""Entry points that run each report against a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yardbook.operators.rows import union_by_name
from yardbook.plans.transform import CURRENT_SEASON
from yardbook.reports import (
    careers,
    elo,
    injuries,
    lookups,
    odds,
    plays,
    ratings,
    summaries,
    teams,
)
from yardbook.scratch import new_folder
from yardbook.sources.feeds import DataFolder, read_dataset
from yardbook.sources.table import Table
from yardbook.warehouse.queries import (
    build_team_game_facts,
    load_game_dimension,
    load_team_dimension,
)

EXAMPLE_SEARCHES = (
    {"last_name": "morvanek"},
    {"position": "qb", "active": 1},
    {"last_name": "MORVANEK", "position": "wr", "active": 1},
)
EXAMPLE_SCHEDULES = (
    {"season": 2025},
    {"season": 2024, "first": "2024-12-22", "last": "2025-01-05"},
    {"first": "2023-01-01", "last": "2023-11-05"},
)


def yardage_leaders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top k player-games by passing, then rushing, then receiving yards."""
    return lookups.yardage_leaders(
        read_dataset(spark, data_dir, "stored_player_games"), k
    )


def game_box_score(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return player stats with names for one game or all games."""
    data = DataFolder(spark, data_dir)
    return lookups.box_scores(
        data.read("stored_player_games"), data.read("stored_players"), game_id
    )


def games_in_date_range(
    spark: SparkSession, data_dir: str, first: int = 20221106, last: int = 20231126
) -> DataFrame:
    """Return the player-games between two date keys, inclusive."""
    return lookups.games_between(
        read_dataset(spark, data_dir, "stored_player_games"), first, last
    )


def find_players(
    spark: SparkSession, data_dir: str, searches: Sequence[Mapping] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Return the players matching each search by last name, position and active flag."""
    players = read_dataset(spark, data_dir, "stored_players")
    return union_by_name(
        lookups.find_players(players, **criteria).select(
            lit(search_no).alias("search_no"),
            "player_id",
            "first_name",
            "last_name",
            "position",
            "active",
        )
        for search_no, criteria in enumerate(searches, start=1)
    )


def position_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top players by total yards per season and position."""
    data = DataFolder(spark, data_dir)
    return lookups.position_leaders(
        *map(data.read, ("stored_player_games", "stored_players", "games")), places
    )


def player_game_log(
    spark: SparkSession, data_dir: str, player_id: str | None = None
) -> DataFrame:
    """Return games in date order with days of rest, for one player or all players."""
    return careers.build_game_log(
        read_dataset(spark, data_dir, "stored_player_games"), player_id
    )


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling form before each game, and flag personal bests."""
    return careers.rolling_form(read_dataset(spark, data_dir, "stored_player_games"))


def touchdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive games with a touchdown."""
    return careers.find_touchdown_streaks(
        read_dataset(spark, data_dir, "stored_player_games")
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season and career totals directly from the play feed."""
    return careers.season_totals(read_dataset(spark, data_dir, "plays"))


def passing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the play on which each passer first reached each multiple of 1,000 career yards."""
    return careers.passing_milestones(read_dataset(spark, data_dir, "plays"))


def injury_history(
    spark: SparkSession,
    data_dir: str,
    player_id: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Return injury reports numbered in season and week order, for one player or all players."""
    return injuries.build_injury_history(
        read_dataset(spark, data_dir, "stored_injuries"), player_id, season
    )


def injury_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group weekly injury reports into spells of consecutive weeks."""
    return injuries.find_injury_spells(read_dataset(spark, data_dir, "stored_injuries"))


def weekly_injury_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players by their latest injury status per team and week."""
    return injuries.build_weekly_report(read_dataset(spark, data_dir, "injuries"))


def injury_status_at_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest injury report as of kickoff for each player and game."""
    data = DataFolder(spark, data_dir)
    return injuries.status_at_kickoff(data.read("plays"), data.read("injuries"))


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results numbered in schedule order, with its running record."""
    return teams.game_log(read_dataset(spark, data_dir, "games"))


def division_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regular-season standings per division."""
    data = DataFolder(spark, data_dir)
    return teams.division_standings(data.read("games"), data.read("teams"))


def passer_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season stats for each passer-receiver pair."""
    return plays.passer_receiver_pairs(read_dataset(spark, data_dir, "plays"))


def yards_allowed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the yards each defence allows per season, by roster position."""
    data = DataFolder(spark, data_dir)
    return plays.yards_allowed_by_position(data.read("plays"), data.read("rosters"))


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays into drives, with starting yard line, length and outcome."""
    return plays.drive_summaries(read_dataset(spark, data_dir, "plays"))


def situation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rate and yards per play by season, team and down, with all subtotals."""
    return plays.situation_cube(read_dataset(spark, data_dir, "plays"))


def approx_active_players(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write weekly HyperLogLog sketches and use them to estimate distinct players per week, season and overall."""
    sketches = summaries.weekly_player_sketches(read_dataset(spark, data_dir, "plays"))
    stored_sketches = Table(
        spark, path or new_folder(spark, "weekly_player_sketches")
    ).replace(sketches)
    return summaries.active_players(stored_sketches)


def approx_yardage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-tail yardage of runs and completed passes per season and down."""
    return summaries.yardage_quantiles(read_dataset(spark, data_dir, "plays"))


def frequent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent player ids for each role in the play feed."""
    return summaries.frequent_players(read_dataset(spark, data_dir, "plays"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams per season by point margin, adjusted for opponent strength."""
    return ratings.team_strength(read_dataset(spark, data_dir, "games"))


def passing_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank centrality in the graph of completed passes."""
    return ratings.passing_network_rank(read_dataset(spark, data_dir, "plays"))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week Elo ratings for all teams across seasons."""
    return elo.elo_ratings(read_dataset(spark, data_dir, "games"))


def division_title_odds(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON, week: int = 6
) -> DataFrame:
    """Estimate each team's probability of winning its division as of the end of the given week."""
    data = DataFolder(spark, data_dir)
    return odds.simulate_title_odds(
        data.read("games"), data.read("teams"), season, week
    )


def team_stat_log(
    spark: SparkSession, data_dir: str, team_id: int | None = None
) -> DataFrame:
    """Return per-game yards, turnovers and opponent stats from fact_team_game, for one team or all teams."""
    return teams.build_stat_log(build_team_game_facts(spark, data_dir), team_id)


def schedule_lookup(
    spark: SparkSession, data_dir: str, searches: Sequence[Mapping] = EXAMPLE_SCHEDULES
) -> DataFrame:
    """Return the dim_game rows matching each search by season and date range, with team names."""
    dim_game = load_game_dimension(spark, data_dir)
    dim_team = load_team_dimension(spark, data_dir)
    return union_by_name(
        lookups.find_games(dim_game, dim_team, **criteria).select(
            lit(search_no).alias("search_no"), "*"
        )
        for search_no, criteria in enumerate(searches, start=1)
    )


def injury_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often listed players played that week, and their yards versus baseline, per injury and status."""
    return injuries.compute_injury_impact(
        *map(
            DataFolder(spark, data_dir).read,
            ("stored_injuries", "stored_player_games", "games"),
        )
    )
