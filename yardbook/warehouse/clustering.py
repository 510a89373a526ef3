"""Cluster the fact tables so that queries filtering by player, game or date skip most files.

No index is maintained. Rows are distributed so that each file covers a narrow range of every
clustering column, which lets filtered scans skip data using Parquet's min/max statistics.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from yardbook.session import run_concurrently
from yardbook.warehouse.store import Warehouse
from yardbook.warehouse.tables import FACT_PLAYER_GAME, FACT_PLAYER_INJURY

CLUSTERING_COLUMNS = ("player_id", "game_id", "date_key")

# Sample size for choosing file boundaries. Sampling affects only the layout, never which rows are written.
SAMPLE_ROWS_PER_FILE = 200
MAX_SAMPLE_ROWS = 1_000_000


def cluster_facts(warehouse: Warehouse, n_files: int) -> None:
    """Rewrite the player-game and injury fact tables into about `n_files` files each, leaving the data unchanged."""
    if n_files < 1:
        raise ValueError("a table needs at least one file")

    def cluster_player_games() -> None:
        spec = FACT_PLAYER_GAME
        player_games = warehouse.read(FACT_PLAYER_GAME)
        warehouse.table(spec).replace(
            cluster_rows(
                player_games, spec.part(), CLUSTERING_COLUMNS, spec.key, n_files
            ),
            spec.part(),
            spec.key,
        )

    def cluster_injuries() -> None:
        # The row id lets duplicates of one report span several files.
        reports = warehouse.read(FACT_PLAYER_INJURY).withColumn(
            "_row", monotonically_increasing_id()
        )
        by_player = reports.repartitionByRange(n_files, "player_id", "_row").drop(
            "_row"
        )
        warehouse.table(FACT_PLAYER_INJURY).replace(
            by_player, order=["player_id", "season", "week"]
        )

    run_concurrently(warehouse.spark, [cluster_player_games, cluster_injuries])


def cluster_rows(
    df: DataFrame,
    partition_expr: Column,
    columns: Sequence[str],
    key: Sequence[str],
    n_files: int,
) -> DataFrame:
    """Repartition into about `n_files` equal partitions, clustered by `columns`, each with one `partition_expr` value.

    Each table partition gets a proportional share of the files and is bisected until every cell maps to
    one file. Each split uses the column that maximizes data skipping, so correlated columns share split
    points. The unique `key` breaks ties, which lets a hot value span files. The data is shuffled once.
    """
    fraction = min(SAMPLE_ROWS_PER_FILE * n_files, MAX_SAMPLE_ROWS) / max(1, df.count())
    sample_columns = list(dict.fromkeys([*key, *columns]))
    sample = (
        df.select(*sample_columns, partition_expr.alias("_part"))
        .sample(min(1.0, fraction), seed=0)
        .toArrow()
    )
    if not sample.num_rows:
        return df
    ranks = (
        sample.select(sample_columns)
        .to_pandas()
        .apply(lambda values: pd.factorize(values, sort=True)[0])
    )
    cell_ids, partition_values = pd.factorize(sample["_part"].to_pandas(), sort=True)
    files_per_cell = (
        np.bincount(cell_ids).astype(float)
        * min(n_files, len(cell_ids))
        / len(cell_ids)
    )
    files_per_cell = np.maximum(1, files_per_cell.round().astype(int))

    assigned_df = df.withColumn(
        "_cell",
        greatest(
            array_position(lit(list(partition_values)), partition_expr) - 1, lit(0)
        ).cast("int"),
    )
    while files_per_cell.max() > 1:
        sort_orders = [list(dict.fromkeys([column, *key])) for column in columns]
        candidates = (
            (sort_order, *_bisect_cells(ranks[sort_order], cell_ids, files_per_cell))
            for sort_order in sort_orders
        )
        sort_order, cell_ids, split_indices = min(
            candidates,
            key=lambda candidate: _estimate_read_cost(
                ranks[list(columns)], candidate[1]
            ),
        )
        split_rows = dict(
            zip(
                split_indices,
                sample.select(sort_order)
                .take(list(split_indices.values()))
                .to_pylist(),
            )
        )
        split_schema = ArrayType(StructType([df.schema[name] for name in sort_order]))
        split_by_cell = from_json(
            lit(
                json.dumps(
                    [split_rows.get(cell) for cell in range(len(files_per_cell))]
                )
            ),
            split_schema,
        )
        in_upper_half = (struct(*sort_order) >= split_by_cell[col("_cell")]).eqNullSafe(
            True
        )
        assigned_df = assigned_df.withColumn(
            "_cell", 2 * col("_cell") + in_upper_half.cast("int")
        )
        files_per_cell = np.stack(
            [files_per_cell - files_per_cell // 2, files_per_cell // 2], axis=1
        ).reshape(-1)
    file_by_cell = from_json(
        lit(json.dumps((files_per_cell.cumsum() - 1).tolist())), "array<int>"
    )
    return assigned_df.repartitionById(
        int(files_per_cell.sum()), file_by_cell[col("_cell")]
    ).drop("_cell")


def _bisect_cells(
    ranks: pd.DataFrame, cell_ids: np.ndarray, files_per_cell: np.ndarray
) -> tuple[np.ndarray, dict[int, int]]:
    """Split each multi-file cell in rank order; return the new cell ids and the index of each upper half's first row."""
    sorted_indices = np.lexsort([*ranks.to_numpy().T[::-1], cell_ids])
    cell_sizes = np.bincount(cell_ids, minlength=len(files_per_cell))
    split_positions = cell_sizes.cumsum() - cell_sizes * (
        files_per_cell // 2
    ) // np.maximum(files_per_cell, 1)
    new_cell_ids = np.empty_like(cell_ids)
    new_cell_ids[sorted_indices] = 2 * cell_ids[sorted_indices] + (
        np.arange(len(cell_ids)) >= split_positions[cell_ids[sorted_indices]]
    )
    return new_cell_ids, {
        cell: int(sorted_indices[split_positions[cell]])
        for cell in np.flatnonzero(files_per_cell > 1).tolist()
    }


def _estimate_read_cost(ranks: pd.DataFrame, cell_ids: np.ndarray) -> float:
    """Estimate the cells scanned by a point lookup on each column and return the sum of squares. Nulls have rank -1."""
    by_cell = ranks.where(ranks >= 0).groupby(cell_ids)
    return (
        ((by_cell.max() - by_cell.min() + 1).sum() / (ranks.max() + 1).clip(lower=1))
        ** 2
    ).sum()
