"""Run the ingest, transform and load jobs against a data directory, each in its own scratch directories.

Pass `path` to write a job's output there instead, overwriting the output of any previous run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.operators import player_stats, rosters
from yardbook.operators.plays import get_latest_plays_with_counts
from yardbook.operators.rows import union_by_name
from yardbook.plans import enrich, transform
from yardbook.plans.transform import CURRENT_SEASON, build_curated_season
from yardbook.scratch import new_folder
from yardbook.session import run_concurrently, create_literal_df
from yardbook.sources.feeds import DataFolder, read_dataset
from yardbook.sources.table import Table
from yardbook.warehouse.tables import DIM_PLAYER, FACT_PLAYER_GAME
from yardbook.warehouse.workspace import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)

RECENT_SEASONS = (2024, 2025)


def player_game_stats(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the curated statistics for each player and game. This is the main job."""
    stats = player_stats.player_game_stats(read_dataset(spark, data_dir, "plays"))
    return Table(spark, path or new_folder(spark, "player_game")).replace(stats)


def passing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing statistics per passer and game."""
    return player_stats.aggregate_role_stats(
        read_dataset(spark, data_dir, "plays"), player_stats.PASSING
    )


def rushing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rushing statistics per rusher and game."""
    return player_stats.aggregate_role_stats(
        read_dataset(spark, data_dir, "plays"), player_stats.RUSHING
    )


def receiving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receiving statistics for each player and game with at least one reception."""
    return player_stats.aggregate_role_stats(
        read_dataset(spark, data_dir, "plays"), player_stats.RECEIVING
    )


def attach_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key for each player and game."""
    stats = transform.curate_player_games(read_dataset(spark, data_dir, "plays"))
    return stats.select(*player_stats.PLAYER_GAME_KEY, "date_key")


def player_dimension(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the curated player records from all rosters."""
    players = rosters.player_dimension(read_dataset(spark, data_dir, "rosters"))
    return Table(spark, path or new_folder(spark, "players")).replace(players)


def curate_injuries(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the curated injury reports for all seasons."""
    reports = transform.curate_injuries(read_dataset(spark, data_dir, "injuries"))
    return Table(spark, path or new_folder(spark, "injuries")).replace(reports)


def latest_play_versions(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the latest version of each play, dropping duplicate deliveries and superseded versions."""
    latest_plays = get_latest_plays_with_counts(read_dataset(spark, data_dir, "plays"))
    return Table(spark, path or new_folder(spark, "current_plays")).replace(
        latest_plays
    )


def enrich_players(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return dim_player enriched with height, weight and current team from the rosters."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.publish(
        enrich.enrich_stored_players(
            warehouse, read_dataset(spark, data_dir, "rosters"), now
        )
    )
    return warehouse.read(DIM_PLAYER)


def enrich_player_games(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return fact_player_game enriched with team, opponent, snaps and fumbles from the plays."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    warehouse.publish(
        enrich.enrich_stored_player_games(
            warehouse, read_dataset(spark, data_dir, "plays"), now
        )
    )
    return warehouse.read(FACT_PLAYER_GAME)
