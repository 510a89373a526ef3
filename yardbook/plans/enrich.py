"""Populate the star schema tables and columns that the load job leaves empty. Run after loading."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import to_utc
from yardbook.operators.player_stats import PLAYER_GAME_KEY
from yardbook.scratch import materialize
from yardbook.session import run_concurrently
from yardbook.warehouse import dimensions, facts
from yardbook.warehouse.spec import TableSpec
from yardbook.warehouse.store import TableChange, Warehouse
from yardbook.warehouse.tables import (
    DIM_DATE,
    DIM_PLAYER,
    FACT_PLAYER_GAME,
    FACT_TEAM_GAME,
)


def enrich(
    warehouse: Warehouse,
    plays: DataFrame,
    rosters: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    now: datetime | None = None,
) -> list[TableChange]:
    """Upsert the date, team and game dimensions and the team facts, and enrich the player and player-game rows.

    Nothing is published unless the changes to all tables are staged successfully.
    """
    now = to_utc(now)
    staged_changes = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.draft_upsert(
                DIM_DATE, dimensions.build_calendar(games), now
            ),
            lambda: dimensions.merge_teams(warehouse, teams, now),
            lambda: dimensions.merge_games(warehouse, games, plays, now),
            lambda: enrich_stored_players(warehouse, rosters, now),
            lambda: warehouse.draft_upsert(
                FACT_TEAM_GAME, materialize(facts.team_game_facts(games, plays)), now
            ),
            lambda: enrich_stored_player_games(warehouse, plays, now),
        ],
    )
    return [warehouse.publish(change) for change in staged_changes]


def enrich_stored_players(
    warehouse: Warehouse, rosters: DataFrame, now: datetime
) -> TableChange:
    """Stage an update that sets height, weight and current team on existing players."""
    return _update_existing_rows(
        warehouse, DIM_PLAYER, dimensions.build_player_profiles(rosters), now
    )


def enrich_stored_player_games(
    warehouse: Warehouse, plays: DataFrame, now: datetime
) -> TableChange:
    """Stage an update that sets team, opponent, fumbles and snaps on existing player-game rows."""
    snaps = (
        facts.snap_counts(plays)
        .groupBy(*PLAYER_GAME_KEY)
        .agg(F.sum("snaps").alias("snaps"))
    )
    updates = facts.player_teams_and_fumbles(plays).join(
        snaps, list(PLAYER_GAME_KEY), "full"
    )
    return _update_existing_rows(warehouse, FACT_PLAYER_GAME, updates, now)


def _update_existing_rows(
    warehouse: Warehouse, spec: TableSpec, updates: DataFrame, now: datetime
) -> TableChange:
    """Stage an update of existing rows only, keeping the current value wherever the new value is null."""
    matched_updates = materialize(
        updates.join(warehouse.read(spec), list(spec.key), "left_semi")
    )
    return warehouse.draft_upsert(
        spec, matched_updates, now, keep_if_null=updates.columns
    )
