"""Consolidate duplicate player ids into one canonical id per person across the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc_nulls_last, lit

from yardbook.functions.numbers import add_counts
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.rows import union_by_name
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize
from yardbook.session import run_concurrently
from yardbook.sources.table import Table
from yardbook.warehouse.spec import UPDATED_AT, TableSpec
from yardbook.warehouse.store import Warehouse
from yardbook.warehouse.tables import DIM_PLAYER, FACT_PLAYER_GAME, FACT_PLAYER_INJURY

PLAYER_TABLES = (DIM_PLAYER, FACT_PLAYER_GAME, FACT_PLAYER_INJURY)
FORMER_ID_COLUMN = "former_player_id"


def get_id_mapping_table(warehouse: Warehouse) -> Table:
    """Return the table mapping `player_id` to the canonical `person_id` for people with multiple ids."""
    return Table(warehouse.spark, f"{warehouse.root}/player_id_map")


def get_displaced_rows_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the archive of rows removed as key duplicates during consolidation, with their former ids."""
    return Table(warehouse.spark, f"{warehouse.root}/displaced_{spec.name}")


def consolidate_ids(warehouse: Warehouse, identities: DataFrame) -> None:
    """Replace each player id with its `person_id` from `identities` in the player dimension and both player fact tables.

    Rows that then share a key are deduplicated, keeping the most recently updated, with ties broken by the
    smallest former id. The others are archived before their table is published. All injury reports are
    retained. The operation is idempotent.
    """
    ids = get_id_mapping_table(warehouse).replace(
        identities.filter(col("n_ids") > 1).select("player_id", "person_id")
    )
    run_concurrently(
        warehouse.spark,
        (partial(_remap_player_ids, warehouse, spec, ids) for spec in PLAYER_TABLES),
    )


def build_career_summaries(warehouse: Warehouse) -> DataFrame:
    """Return the name, position, game count, injury report count and total yards for each id in any player table."""
    players, player_games, injuries = map(warehouse.read, PLAYER_TABLES)
    source_dfs = [
        players.select("player_id", "full_name", "position"),
        player_games.select(
            "player_id",
            add_counts("pass_yards", "rush_yards", "rec_yards").alias("yards"),
        ),
        drop_null_keys(injuries, ["player_id"]).select(
            "player_id", lit(True).alias("injured")
        ),
    ]
    return (
        union_by_name(source_dfs)
        .groupBy("player_id")
        .agg(
            *(F.max(name).alias(name) for name in ("full_name", "position")),
            count("yards").alias("n_player_games"),
            count("injured").alias("n_injuries"),
            coalesce(F.sum("yards"), lit(0)).alias("total_yards"),
        )
    )


def _remap_player_ids(warehouse: Warehouse, spec: TableSpec, ids: DataFrame) -> None:
    remapped = lookup_join(warehouse.read(spec), ids, ["player_id"]).withColumns(
        {
            FORMER_ID_COLUMN: col("player_id"),
            "player_id": coalesce("person_id", "player_id"),
        }
    )
    if spec.key:
        remapped = materialize(remapped)
        matched_rows = drop_null_keys(remapped, ["person_id"])
        # Spark also applies the rank filter before the shuffle, so no single task receives all of a person's rows.
        row_number = F.row_number().over(
            Window.partitionBy(*spec.key).orderBy(
                desc_nulls_last(UPDATED_AT), FORMER_ID_COLUMN
            )
        )
        latest_rows = materialize(
            matched_rows.withColumn("place", row_number).filter(col("place") == 1)
        )
        displaced_rows = matched_rows.join(
            latest_rows, [*spec.key, FORMER_ID_COLUMN], "left_anti"
        ).select(*spec.columns, FORMER_ID_COLUMN)
        archive = get_displaced_rows_table(warehouse, spec)
        archive.replace(
            archive.read().unionByName(displaced_rows).distinct()
            if archive.exists()
            else displaced_rows
        )
        remapped = union_by_name(
            [remapped.filter(col("person_id").isNull()), latest_rows]
        )
    warehouse.replace(spec, remapped.select(*spec.columns))
