"""Warehouse jobs that run on a data folder. Each writes to its own warehouse and returns the stored result."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, substring_index

from yardbook.errors import BatchRejectedError, MissingColumnsError, TableExistsError
from yardbook.operators import rosters
from yardbook.plans.transform import (
    CURRENT_SEASON,
    curate_injuries,
    curate_player_games,
)
from yardbook.quality.identities import resolve_player_identities
from yardbook.scratch import new_folder
from yardbook.session import create_literal_df
from yardbook.sources.database import configured_or_embedded
from yardbook.sources.feeds import DataFolder, read_dataset
from yardbook.sources.table import Table
from yardbook.warehouse import (
    clustering,
    consolidation,
    corrections,
    dimensions,
    facts,
    staging,
)
from yardbook.warehouse.spec import CREATED_AT, UPDATED_AT
from yardbook.warehouse.tables import (
    DIM_DATE,
    DIM_GAME,
    DIM_PLAYER,
    DIM_TEAM,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    FACT_TEAM_GAME,
    META_RUN_STATE,
    STG_INJURIES,
    STG_PLAYER_GAME,
    STG_PLAYERS,
)
from yardbook.warehouse.workspace import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
    take_over,
)

log = logging.getLogger(__name__)

# The season loaded by each recurring job.
JOB_SEASONS = {"pbp_load": 2025, "pbp_backfill": 2023, "archive_import": 2022}

# An export of the staging tables, followed by a second write in each mode.
DATABASE_WRITES = (
    (STG_PLAYERS, "replace"),
    (STG_PLAYER_GAME, "replace"),
    (STG_INJURIES, "replace"),
    (STG_PLAYER_GAME, "replace"),
    (STG_INJURIES, "append"),
    (STG_PLAYERS, "fail"),
)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the eleven tables, seed them with the existing data and return a table listing."""
    warehouse = create_empty_warehouse(spark)
    take_over(warehouse, data_dir)
    return warehouse.describe()


def prepare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the players from all rosters for staging."""
    return staging.prepare_players(
        rosters.player_dimension(read_dataset(spark, data_dir, "rosters"))
    )


def prepare_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform scorers' stat lines to two key columns and thirteen integer measures."""
    return staging.prepare_player_games(read_dataset(spark, data_dir, "stat_lines"))


def prepare_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the injury reports from all seasons for staging."""
    return staging.prepare_injuries(
        curate_injuries(read_dataset(spark, data_dir, "injuries"))
    )


def stage_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the player staging table with the cleaned players."""
    return create_empty_warehouse(spark, STG_PLAYERS).stage(
        STG_PLAYERS, prepare_players(spark, data_dir)
    )


def stage_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the player-game staging table with the conformed stat lines."""
    return create_empty_warehouse(spark, STG_PLAYER_GAME).stage(
        STG_PLAYER_GAME, prepare_player_games(spark, data_dir)
    )


def stage_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the injury staging table with the cleaned reports."""
    return create_empty_warehouse(spark, STG_INJURIES).stage(
        STG_INJURIES, prepare_injuries(spark, data_dir)
    )


def stage_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging tables to the configured database and return the outcome of each write."""
    batches = {
        STG_PLAYERS: prepare_players(spark, data_dir),
        STG_PLAYER_GAME: prepare_player_games(spark, data_dir),
        STG_INJURIES: prepare_injuries(spark, data_dir),
    }
    outcomes = []
    with configured_or_embedded(spark) as database:
        for write_no, (spec, mode) in enumerate(DATABASE_WRITES, start=1):
            try:
                database.write(batches[spec], spec.name, mode)
                status = "written"
            except TableExistsError as error:
                log.warning("%s", error)
                status = "refused"
            outcomes.append(
                (write_no, spec.name, mode, status, database.count(spec.name))
            )
    return create_literal_df(
        spark,
        outcomes,
        "write_no int, table_name string, mode string, status string, n_rows bigint",
    )


def apply_stat_corrections(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert scorers' stat lines into fact_player_game, quarantining invalid ones, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    quarantine = Table(spark, f"{warehouse.root}/quarantined_stat_lines")
    corrections.upsert_stat_lines(
        warehouse, read_dataset(spark, data_dir, "stat_lines"), quarantine, now
    )
    return warehouse.read(FACT_PLAYER_GAME)


def purge_repeated_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the placeholder-id rows and rerun duplicates that the legacy loader left in fact_player_injury."""
    return corrections.repair_injuries(create_seeded_warehouse(spark, data_dir))


def score_fantasy_points(
    spark: SparkSession,
    data_dir: str,
    weights: corrections.Weights = corrections.STANDARD_SCORING,
) -> DataFrame:
    """Compute fantasy points for every row in fact_player_game."""
    scored = corrections.recompute_fantasy_points(
        create_seeded_warehouse(spark, data_dir), weights, AS_OF
    )
    return scored.select(*FACT_PLAYER_GAME.key, "fantasy_points")


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate dim_date for the schedule's date range."""
    days = dimensions.build_calendar(read_dataset(spark, data_dir, "games"))
    return create_empty_warehouse(spark, DIM_DATE).replace(DIM_DATE, days)


def load_team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate dim_team from the team list."""
    warehouse = create_empty_warehouse(spark, DIM_TEAM)
    warehouse.publish(
        dimensions.merge_teams(warehouse, read_dataset(spark, data_dir, "teams"), AS_OF)
    )
    return warehouse.read(DIM_TEAM)


def load_game_dimension(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Populate dim_game from the schedule and the plays."""
    warehouse = create_empty_warehouse(spark, DIM_GAME)
    data = DataFolder(spark, data_dir)
    warehouse.publish(
        dimensions.merge_games(warehouse, data.read("games"), data.read("plays"), now)
    )
    return warehouse.read(DIM_GAME)


def build_team_game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate fact_team_game and return it without its audit columns."""
    data = DataFolder(spark, data_dir)
    team_games = FACT_TEAM_GAME.as_new_rows(
        facts.team_game_facts(data.read("games"), data.read("plays")), AS_OF
    )
    return (
        create_empty_warehouse(spark, FACT_TEAM_GAME)
        .replace(FACT_TEAM_GAME, team_games)
        .drop(CREATED_AT, UPDATED_AT)
    )


def player_game_teams_and_fumbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team, opponent and fumble count per game."""
    return facts.player_teams_and_fumbles(read_dataset(spark, data_dir, "plays"))


def player_snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's offensive snaps per game."""
    return facts.snap_counts(read_dataset(spark, data_dir, "plays"))


def fill_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's height, weight and current team."""
    return dimensions.build_player_profiles(read_dataset(spark, data_dir, "rosters"))


def player_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each player's position and team."""
    history = dimensions.build_player_history(read_dataset(spark, data_dir, "rosters"))
    return Table(spark, path or new_folder(spark, "player_history")).replace(history)


def cluster_fact_tables(
    spark: SparkSession, data_dir: str, n_files: int = 64
) -> DataFrame:
    """Cluster the fact tables for reads by player, game or date, and return each player-game row with its file name."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    clustering.cluster_facts(warehouse, n_files)
    return warehouse.read(FACT_PLAYER_GAME).withColumn(
        "file_name", substring_index(input_file_name(), "/", -2)
    )


def consolidate_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person one canonical id across the warehouse and return a career summary per id."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    consolidation.consolidate_ids(
        warehouse, resolve_player_identities(read_dataset(spark, data_dir, "rosters"))
    )
    return consolidation.build_career_summaries(warehouse)
