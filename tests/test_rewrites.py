"""Test the file layout of fact tables and the jobs that rewrite entire tables."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, bag, create_df, run_sql, settings, utc
from yardbook.warehouse import clustering, consolidation, queries
from yardbook.warehouse.tables import DIM_PLAYER, FACT_PLAYER_GAME, FACT_PLAYER_INJURY


def get_file_min_max(df, column: str) -> list[tuple]:
    """Return the column's (min, max) from the Parquet statistics of each input file's first row group."""
    footers = (
        pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()
    )
    statistics = (
        footer.row_group(0).column(footer.schema.names.index(column)).statistics
        for footer in footers
    )
    return [(stats.min, stats.max) for stats in statistics]


def assert_clustered(df: pd.DataFrame) -> None:
    rows_per_file = df["file_name"].value_counts()
    assert 48 <= len(rows_per_file) <= 80 and rows_per_file.max() <= len(df) / 32
    for column in clustering.CLUSTERING_COLUMNS:
        non_null_df = df.dropna(subset=column)
        values = np.sort(non_null_df[column].unique())
        ranges = non_null_df.groupby("file_name")[column].agg(["min", "max"])
        n_covered = np.searchsorted(values, ranges["max"], "right") - np.searchsorted(
            values, ranges["min"]
        )
        assert n_covered.sum() / len(values) / len(rows_per_file) < 0.4, column


def test_read_game_prunes_other_season_partitions(spark, warehouse):
    rows = [
        {"game_id": game_id, "player_id": "a"}
        for game_id in ("2023_01", "2024_01", "2024_02", "cup")
    ]
    warehouse.replace(
        FACT_PLAYER_GAME, create_df(spark, FACT_PLAYER_GAME.schema(), rows)
    )
    for game_id, partition in (("2024_02", "=2024/"), ("cup", "=other/")):
        game_df = warehouse.read_game(FACT_PLAYER_GAME, game_id)
        assert bag(game_df, "game_id") == bag([(game_id,)]) and all(
            partition in file for file in game_df.inputFiles()
        )
    assert warehouse.read_game(FACT_PLAYER_GAME, "2021_01").count() == 0


@pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])
def test_clustering_preserves_rows_and_enables_data_skipping(spark, request, data):
    data_dir = request.getfixturevalue(data)
    player_games = queries.cluster_fact_tables(spark, data_dir).toArrow()
    assert_same_table(
        player_games.drop_columns("file_name"),
        run_sql("FROM stored_player_games", data_dir),
    )
    assert_clustered(player_games.to_pandas())


def test_clustering_handles_uncorrelated_columns_hot_key_and_duplicate_reports(
    spark, warehouse
):
    df = spark.range(3000).selectExpr(
        "concat(2021 + id % 5, '_', id) AS game_id",
        "if(id % 3 = 0, 'hot', string(pmod(hash(id), 500))) AS player_id",
        "20000000 + pmod(hash(id, 1), 300) AS date_key",
    )
    warehouse.replace(
        FACT_PLAYER_GAME, FACT_PLAYER_GAME.as_new_rows(df, utc(2026, 1, 1))
    )
    injuries_df = warehouse.replace(
        FACT_PLAYER_INJURY, FACT_PLAYER_INJURY.as_new_rows(df, utc(2026, 1, 1))
    )
    clustering.cluster_facts(warehouse, 64)
    assert_clustered(
        warehouse.read(FACT_PLAYER_GAME)
        .selectExpr("*", "input_file_name() AS file_name")
        .toPandas()
    )
    assert bag(warehouse.read(FACT_PLAYER_INJURY)) == bag(injuries_df)
    ranges = get_file_min_max(warehouse.read(FACT_PLAYER_INJURY), "player_id")
    assert (
        sum(min_id <= "250" <= max_id for min_id, max_id in ranges) <= 2
        and ranges.count(("hot", "hot")) > 15
    )


def test_consolidate_ids_keeps_latest_row_archives_others_and_is_idempotent(
    spark, warehouse
):
    id_map_df = create_df(
        spark,
        "player_id string, person_id string, n_ids bigint",
        [(name, "a", 3) for name in "abc"],
    )
    update_times = {"a": None, "b": utc(2025, 1, 1), "c": utc(2025, 1, 1), "z": None}
    rows = [
        {
            "player_id": name,
            "full_name": name,
            "game_id": "G",
            "rec_yards": 10**i,
            "updated_at": updated_at,
        }
        for i, (name, updated_at) in enumerate(update_times.items())
    ]
    non_conflicting_row = {"player_id": "c", "game_id": "H", "rush_yards": 5}
    tables = {
        DIM_PLAYER: rows,
        FACT_PLAYER_GAME: [*rows, non_conflicting_row],
        FACT_PLAYER_INJURY: [*rows, {}] * 2,
    }
    for spec, table_rows in tables.items():
        warehouse.replace(spec, create_df(spark, spec.schema(), table_rows))
    for _ in range(2):
        consolidation.consolidate_ids(warehouse, id_map_df)
        assert bag(consolidation.build_career_summaries(warehouse)) == bag(
            [("a", "b", None, 2, 6, 15), ("z", "z", None, 1, 2, 1000)]
        )
        displaced_df = consolidation.get_displaced_rows_table(
            warehouse, FACT_PLAYER_GAME
        ).read()
        assert bag(displaced_df, "former_player_id", "rec_yards") == bag(
            [("a", 1), ("c", 100)]
        )
        assert warehouse.read(FACT_PLAYER_INJURY).count() == 10
