"""Entry points for running data quality checks against a data folder."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yardbook.operators.player_stats import required_play_columns
from yardbook.operators.plays import BALL_HANDLER_COLUMNS
from yardbook.operators.rows import union_by_name
from yardbook.plans.transform import CURRENT_SEASON
from yardbook.quality import audits, identities, plays
from yardbook.scratch import new_folder
from yardbook.sources.feeds import DataFolder, read_dataset
from yardbook.sources.table import Table

# Expected foreign keys, as (source dataset, source columns, referenced dataset, referenced column).
FOREIGN_KEYS = (
    ("plays", BALL_HANDLER_COLUMNS, "rosters", "player_id"),
    ("injuries", ("player_id",), "rosters", "player_id"),
    ("stored_player_games", ("player_id",), "rosters", "player_id"),
    ("plays", ("game_id",), "games", "game_id"),
    ("stored_player_games", ("game_id",), "games", "game_id"),
    ("plays", ("posteam_id", "defteam_id"), "teams", "team_id"),
)


def quarantine_bad_plays(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Split the play feed into valid and quarantined rows, and return the quarantined rows with their reasons."""
    target = Table(spark, path or new_folder(spark, "screened_plays"))
    _, quarantined = plays.split_plays(read_dataset(spark, data_dir, "plays"), target)
    return quarantined.select("feed_id", "game_id", "play_no", "reasons")


def profile_play_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the play columns used by the aggregation, per season, to detect drift in the feed."""
    return plays.profile_columns(
        read_dataset(spark, data_dir, "plays"), required_play_columns()
    )


def missing_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of play numbers missing from each game so they can be requested again."""
    return plays.find_missing_plays(read_dataset(spark, data_dir, "plays"))


def play_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns the provider changed in each corrected play, and the delay since the original."""
    return plays.find_corrected_plays(read_dataset(spark, data_dir, "plays"))


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the played games per week that are stored, awaiting load or undelivered."""
    return audits.schedule_coverage(
        *map(
            DataFolder(spark, data_dir).read, ("games", "plays", "stored_player_games")
        )
    )


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, unparseable numbers and values that would cause the warehouse to reject a batch."""
    checks = {
        "rosters": audits.roster_violations,
        "stat_lines": audits.stat_line_violations,
    }
    return union_by_name(
        check(read_dataset(spark, data_dir, source)).select(
            lit(source).alias("source"), "*"
        )
        for source, check in checks.items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no matching player, game or team."""
    read_cached = cache(DataFolder(spark, data_dir).read)
    return union_by_name(
        audits.find_orphan_keys(
            read_cached(source), columns, read_cached(target), target_key
        ).select(lit(source).alias("source"), "*")
        for source, columns, target, target_key in FOREIGN_KEYS
    )


def reconcile_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored player-game facts and statistics recomputed from the plays."""
    data_folder = DataFolder(spark, data_dir)
    return audits.reconcile(
        data_folder.read("stored_player_games"), data_folder.read("plays")
    )


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose roster entries conflict within a season."""
    return identities.find_roster_conflicts(read_dataset(spark, data_dir, "rosters"))


def merge_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each player ID to a canonical person ID."""
    return identities.resolve_player_identities(
        read_dataset(spark, data_dir, "rosters")
    )
