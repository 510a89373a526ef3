"""Initialize warehouses from a data directory without modifying the source data."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from yardbook.errors import TableExistsError
from yardbook.operators.columns import select_required
from yardbook.scratch import new_folder
from yardbook.session import run_concurrently
from yardbook.sources.feeds import DataFolder
from yardbook.warehouse.spec import TableSpec
from yardbook.warehouse.store import Warehouse
from yardbook.warehouse.tables import (
    ALL_TABLES,
    DIM_PLAYER,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    META_RUN_STATE,
    STAGING_TABLES,
)

# As-of timestamp for the built-in queries, fixed so that their results are reproducible.
AS_OF = datetime(2026, 1, 15, tzinfo=timezone.utc)

# Maps each table to the dataset in the data directory that holds its rows from previous loads.
STORED_DATASETS = {
    DIM_PLAYER: "stored_players",
    FACT_PLAYER_GAME: "stored_player_games",
    FACT_PLAYER_INJURY: "stored_injuries",
    META_RUN_STATE: "stored_run_state",
}


def take_over(warehouse: Warehouse, data_dir: str, reset: bool = False) -> None:
    """Create the warehouse and copy in the stored datasets from `data_dir`, without deduplicating.

    Raises TableExistsError if any of the four target tables has rows, unless `reset` is true, which
    truncates all tables. Nothing is truncated until all four source datasets have been found.
    """
    data_folder = DataFolder(warehouse.spark, data_dir)
    source_dfs = {
        spec: select_required(data_folder.read(dataset), spec.columns)
        for spec, dataset in STORED_DATASETS.items()
    }
    warehouse.create(reset)
    if non_empty_tables := [
        spec.name for spec in source_dfs if not warehouse.read(spec).isEmpty()
    ]:
        raise TableExistsError(
            f"taking over would replace the rows of {', '.join(non_empty_tables)}; reset the warehouse to allow it"
        )
    run_concurrently(
        warehouse.spark,
        (
            partial(warehouse.replace, spec, spec.typed(df))
            for spec, df in source_dfs.items()
        ),
    )


def create_empty_warehouse(spark: SparkSession, *specs: TableSpec) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory with the given tables (all by default)."""
    return Warehouse(spark, new_folder(spark, "warehouse")).create(
        specs=specs or ALL_TABLES
    )


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse ready for loading, seeded with the stored datasets, which are read in place."""
    warehouse = create_empty_warehouse(spark, *STAGING_TABLES)
    data_folder = DataFolder(spark, data_dir)
    for spec, dataset in STORED_DATASETS.items():
        warehouse.adopt(spec, data_folder.path(dataset))
    return warehouse
