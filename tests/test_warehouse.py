"""Tests for warehouse creation and table merges."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import bag, create_df, utc
from yardbook.errors import TableExistsError
from yardbook.operators.rosters import player_dimension
from yardbook.sources.table import Table
from yardbook.warehouse import corrections, dimensions, staging
from yardbook.warehouse.tables import (
    ALL_TABLES,
    DIM_GAME,
    DIM_TEAM,
    FACT_PLAYER_GAME,
    STG_INJURIES,
)

T0, T1 = utc(2025, 1, 1), utc(2025, 2, 1)
ROSTERS_SCHEMA = "row_id bigint, player_id string, first_name string, last_name string, position string, birth_date date"
STAT_LINES_SCHEMA = (
    "game_id string, player_id string, rushing_yards bigint, date_key int"
)
INJURY_REPORTS_SCHEMA = (
    "player_id string, season string, week string, injury_type string, status string"
)


def overwrite_table(warehouse, spec, rows) -> None:
    warehouse.replace(spec, create_df(warehouse.spark, spec.schema(), rows))


def test_create_preserves_existing_rows_unless_reset(warehouse):
    overwrite_table(warehouse, DIM_TEAM, [{"team_id": 1}])
    assert warehouse.create().read(DIM_TEAM).count() == 1
    assert warehouse.create(reset=True).read(DIM_TEAM).count() == 0
    assert warehouse.tables() == list(ALL_TABLES)


def test_table_properties_store_key_defaults_and_max_lengths(warehouse):
    properties = warehouse.table(DIM_TEAM).current().properties
    assert (properties["key"], properties["defaults"]) == (["team_id"], {"active": 1})
    assert properties["max_lengths"]["abbreviation"] == 10


def test_staging_respects_write_mode_and_empty_batch_clears_table(spark, warehouse):
    batch_df = create_df(spark, "player_id string, week double", [("a", 3.5)])
    warehouse.stage(STG_INJURIES, batch_df, "fail")
    assert bag(
        warehouse.stage(STG_INJURIES, batch_df.select("week", "player_id"), "append")
    ) == bag([("a", 3.5)] * 2)
    with pytest.raises(TableExistsError):
        warehouse.stage(STG_INJURIES, batch_df, "fail")
    assert warehouse.stage(STG_INJURIES, batch_df.limit(0)).count() == 0


def test_legacy_key_normalization_converts_missing_ids_to_strings(spark):
    ids_df = create_df(spark, "a string, b double", [(None, math.nan)])
    assert bag(staging.normalize_keys(ids_df, ["a", "b"], legacy=True)) == bag(
        [("None", "nan")]
    )
    assert staging.normalize_keys(ids_df, ["b"]).count() == 0


def test_upsert_quarantines_raw_invalid_lines_and_keeps_latest_valid_line(
    spark, warehouse, tmp_path
):
    raw_rows = [
        (1, "G1", "a", "5"),
        (2, "G1", "a", "6.9"),
        (3, "G1", "a", "99999999999"),
        (4, None, "b" * 21, "junk"),
    ]
    lines_df = create_df(
        spark,
        "line_id bigint, game_id string, player_id string, rushing_yards string",
        raw_rows,
    )
    quarantine = Table(spark, str(tmp_path / "quarantine"))
    corrections.upsert_stat_lines(warehouse, lines_df, quarantine)
    assert bag(warehouse.read(FACT_PLAYER_GAME), "player_id", "rush_yards") == bag(
        [("a", 6)]
    )
    assert bag(quarantine.read()) == bag(
        [
            (*raw_rows[2], "oversized_rush_yards"),
            (*raw_rows[3], "no_game_id,oversized_player_id"),
        ]
    )


def test_recompute_fantasy_points_applies_weights_and_preserves_measures(warehouse):
    yards = {"a": 33, "b": None, "c": 10**6}
    overwrite_table(
        warehouse,
        FACT_PLAYER_GAME,
        [{"game_id": "G", "player_id": p, "rec_yards": n} for p, n in yards.items()],
    )
    assert bag(
        corrections.recompute_fantasy_points(warehouse, {"rec_yards": -0.07}),
        "rec_yards",
        "fantasy_points",
    ) == bag([(33, Decimal("-2.31")), (None, Decimal(0)), (10**6, None)])
    with pytest.raises(ValueError, match="style"):
        corrections.recompute_fantasy_points(warehouse, {"style": 1})


def test_game_dimension_merge_is_idempotent(spark, warehouse):
    game_rows = [("G1", 99_999, "v" * 200), ("G" * 21, 2024, None)]
    play_rows = [("G1", 1, 1, None), ("G2", 7, 300, None)]
    games_df = create_df(spark, "game_id string, season int, venue string", game_rows)
    plays_df = create_df(
        spark, "game_id string, season int, week int, game_date date", play_rows
    )
    for now in (T0, T1):
        warehouse.publish(dimensions.merge_games(warehouse, games_df, plays_df, now))
        assert bag(
            warehouse.read(DIM_GAME), "game_id", "season", "week", "venue", "created_at"
        ) == bag([("G1", None, None, "v" * 128, T0), ("G2", 7, None, None, T0)])
