"""Test the transform, load and refresh jobs, including failure handling."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import bag, create_df, utc
from yardbook.errors import StorageError
from yardbook.operators.player_stats import player_game_stats
from yardbook.plans.refresh import build_player_games, refresh_player_games
from yardbook.sources import schemas
from yardbook.sources.table import Table
from yardbook.warehouse.tables import LOADED_TABLES

T0, T1 = utc(2026, 1, 1), utc(2026, 1, 2)


def run(game_id: str, yards: int, **overrides) -> dict:
    return {
        "game_id": game_id,
        "rush_attempt": 1,
        "rusher_player_id": "a",
        "rushing_yards": yards,
        **overrides,
    }


@pytest.fixture
def feeds(spark) -> dict:
    return {
        "plays": create_df(
            spark,
            schemas.PLAYS_SCHEMA,
            [run("2025_01", 7, game_date=date(2025, 10, 26))],
        ),
        "rosters": create_df(
            spark, schemas.ROSTERS_SCHEMA, [{"row_id": 1, "player_id": "a"}]
        ),
        "injuries": create_df(
            spark, schemas.INJURIES_SCHEMA, [{"player_id": "a", "status": "Out"}]
        ),
    }


def get_row_counts(warehouse) -> list[int]:
    return [warehouse.read(spec).count() for spec in LOADED_TABLES]


def test_refresh_recomputes_changed_games_and_advances_watermark_on_success(
    spark, tmp_path, monkeypatch
):
    deliveries = [
        ("2023_01", 1, 1),
        ("2024_01", 2, 1),
        ("2024_02", 4, 1),
        ("2024_02", 8, 5),
        ("2025_01", 16, 6),
    ]
    plays_df = create_df(
        spark,
        schemas.PLAYS_SCHEMA,
        [
            run(game, yards, received_at=utc(2026, 1, day))
            for game, yards, day in deliveries
        ],
    )
    table = Table(spark, str(tmp_path / "stats"))
    build_player_games(table, plays_df, utc(2026, 1, 5))
    initial_snapshot = table.current()

    def raise_storage_error(*args):
        raise StorageError("no space left")

    with monkeypatch.context() as patch, pytest.raises(StorageError):
        patch.setattr(table, "write", raise_storage_error)
        refresh_player_games(table, plays_df)
    assert table.current() == initial_snapshot

    assert bag(
        refresh_player_games(table, plays_df), "game_id", "rushing_yards", "refreshed"
    ) == bag(
        [
            ("2023_01", 1, False),
            ("2024_01", 2, False),
            ("2024_02", 12, True),
            ("2025_01", 16, True),
        ]
    )
    assert [
        segment.part
        for segment in table.current().segments
        if segment in initial_snapshot.segments
    ] == ["2023"]
    rerun_df = refresh_player_games(table, plays_df)
    assert rerun_df.filter("refreshed").count() == 0
    assert bag(rerun_df.drop("refreshed")) == bag(player_game_stats(plays_df))
