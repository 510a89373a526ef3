"""End-to-end CLI tests, from an empty directory to a queryable warehouse."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.datasets import HOT_PLAYER_ID
from tests.support import assert_same_table, bag, run_sql, settings
from yardbook.cli import Home, main
from yardbook.definitions import load_definition
from yardbook.operators.player_stats import player_game_stats
from yardbook.sources.database import SETTING_PREFIX, configured_or_embedded
from yardbook.warehouse.tables import FACT_PLAYER_GAME, FACT_TEAM_GAME, STG_PLAYERS


@pytest.fixture
def yardbook(spark, tmp_path):
    def run(*args: object) -> int:
        return main([*map(str, args), "--home", str(tmp_path)], spark)

    return run


def test_season_pipeline_from_ingestion_to_reports(
    spark, yardbook, sample_dir, tmp_path, capsys
):
    assert yardbook("load") == 2
    for feed in ("plays", "rosters", "injuries"):
        assert (
            yardbook("land", feed, f"{sample_dir}/{feed}.parquet", "--seasons", 2025)
            == 0
        )
    assert yardbook("transform") == 0
    assert yardbook("load") == 3
    for command in (
        ["create"],
        ["load"],
        ["enrich", sample_dir],
        ["score", "--weight", "receptions=0.5"],
        ["refresh"],
    ):
        assert yardbook(*command) == 0

    warehouse = Home(spark, str(tmp_path)).warehouse
    assert warehouse.describe().filter("n_rows = 0").count() == 0
    team_games_df = warehouse.read(FACT_TEAM_GAME).drop("created_at", "updated_at")
    assert_same_table(
        team_games_df.toArrow(),
        run_sql(load_definition("build_team_game_facts"), sample_dir),
    )
    stat_line = (
        warehouse.read(FACT_PLAYER_GAME)
        .filter(f"player_id = '{HOT_PLAYER_ID}' AND pass_yards > 200")
        .first()
    )
    assert (
        stat_line["snaps"] > 0
        and stat_line["team_id"] is not None
        and stat_line["fantasy_points"] != 0
    )

    reports = [
        ["leaders", "--top", 100],
        ["game-log", HOT_PLAYER_ID],
        ["box-score", stat_line["game_id"]],
        ["between", 20250101, 20261231, "--rows", 5000],
        ["find", "--position", "qb", "--rows", 500],
    ]
    for report in reports:
        capsys.readouterr()
        assert yardbook(*report) == 0
        assert HOT_PLAYER_ID in capsys.readouterr().out

    assert yardbook("consolidate") == yardbook("cluster", "--files", 4) == 0
    for report in (
        ["team-log", stat_line["team_id"]],
        ["schedule", "--first", "2025-10-01"],
        ["game-log", HOT_PLAYER_ID],
    ):
        assert yardbook(*report, "--rows", 500) == 0
        assert stat_line["game_id"] in capsys.readouterr().out

    assert yardbook("export") == 3
    with configured_or_embedded(spark) as database, settings(
        spark, {f"{SETTING_PREFIX}url": database.options["url"]}
    ):
        assert yardbook("export") == 0
        assert database.count(STG_PLAYERS.name) == warehouse.read(STG_PLAYERS).count()


def test_imports_and_repairs_existing_warehouse(yardbook, sample_dir, capsys):
    commands = [
        ["create", "--take-over", sample_dir],
        ["repair"],
        ["correct", f"{sample_dir}/stat_lines.parquet"],
        ["backfill", sample_dir, "--seasons", 2022, 2023],
        ["injuries", HOT_PLAYER_ID],
        ["unused"],
    ]
    assert [yardbook(*command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert (
        "2022 missing_input\n2023 loaded\n" in stdout
        and "fact_player_injury/data-" in stdout
    )


def test_query_and_stream_commands_write_to_output_path(
    spark, yardbook, sample_dir, tmp_path
):
    assert (
        yardbook(
            "query",
            "yardage_leaders",
            sample_dir,
            "--set",
            "k=3",
            "--out",
            tmp_path / "top",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert (
        yardbook("stream", "injury-status", sample_dir, "--out", tmp_path / "status")
        == 0
    )
    stream_output = spark.read.parquet(str(tmp_path / "status")).toArrow()
    assert_same_table(
        stream_output, run_sql(load_definition("stream_injury_status"), sample_dir)
    )


def test_import_into_populated_warehouse_requires_reset(
    spark, yardbook, sample_dir, tmp_path
):
    warehouse = Home(spark, str(tmp_path)).warehouse
    assert yardbook("create", "--take-over", sample_dir) == 0
    n_imported = warehouse.read(FACT_PLAYER_GAME).count()
    assert yardbook("correct", f"{sample_dir}/stat_lines.parquet") == 0
    corrected_rows = bag(warehouse.read(FACT_PLAYER_GAME))
    assert corrected_rows.total() > n_imported

    assert yardbook("create", "--take-over", sample_dir) == 3
    assert yardbook("create", "--take-over", tmp_path / "nowhere", "--reset") == 2
    assert bag(warehouse.read(FACT_PLAYER_GAME)) == corrected_rows
    assert yardbook("create", "--take-over", sample_dir, "--reset") == 0
    assert warehouse.read(FACT_PLAYER_GAME).count() == n_imported


def test_refresh_handles_late_arriving_and_reingested_seasons(
    spark, yardbook, sample_dir, tmp_path, capsys
):
    home = Home(spark, str(tmp_path))
    full_path = f"{sample_dir}/plays.parquet"
    subset_path = tmp_path / "fewer.parquet"
    pq.write_table(
        run_sql("FROM plays WHERE week > 6 AND play_no < 50", sample_dir), subset_path
    )
    for source_path, season in (
        (full_path, 2025),
        (full_path, 2024),
        (subset_path, 2024),
    ):
        assert (
            yardbook("land", "plays", source_path, "--seasons", season)
            == yardbook("refresh")
            == 0
        )
        expected_df = player_game_stats(home.raw.read("plays"))
        assert bag(home.refreshed.read(), *expected_df.columns) == bag(expected_df)
    capsys.readouterr()
    assert yardbook("refresh") == 0 and "true" not in capsys.readouterr().out


def test_batch_jobs_read_streamed_plays_and_deduplicate_against_batch_input(
    spark, yardbook, sample_dir, tmp_path
):
    home = Home(spark, str(tmp_path))
    plays_df = spark.read.parquet(f"{sample_dir}/plays.parquet").distinct()
    expected_df = player_game_stats(plays_df.filter("season = 2025"))
    plays_df.filter("week < 4").write.parquet(str(tmp_path / "early"))
    for ingest_command in (
        ["stream", "land-plays", sample_dir],
        ["land", "plays", tmp_path / "early", "--seasons", 2025],
    ):
        assert yardbook(*ingest_command) == yardbook("transform") == 0
        assert bag(
            home.curated.read_season("player_game", 2025), *expected_df.columns
        ) == bag(expected_df)
    assert yardbook("refresh") == 0
    assert bag(expected_df) <= bag(home.refreshed.read(), *expected_df.columns)
