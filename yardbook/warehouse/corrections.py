"""Updates to already loaded facts: late stat corrections, data repairs and fantasy scoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from yardbook.functions.dates import to_utc
from yardbook.functions.text import true_condition_names, nulls_last_sort_keys
from yardbook.operators.columns import cast_keys_to_string
from yardbook.operators.rows import replicate_rows
from yardbook.scratch import materialize
from yardbook.sources.table import Table
from yardbook.warehouse.merges import merge_player_games
from yardbook.warehouse.spec import CREATED_AT, UPDATED_AT
from yardbook.warehouse.staging import normalize_measures
from yardbook.warehouse.store import TableChange, Warehouse
from yardbook.warehouse.tables import (
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    MEASURES,
    STG_INJURIES,
    STG_PLAYER_GAME,
)

# Values that the legacy loader wrote in place of a null player id.
PLACEHOLDER_IDS = ("None", "nan")

# Points per unit of each measure, using point-per-reception (PPR) scoring.
STANDARD_SCORING = {
    "pass_yards": "0.04",
    "pass_tds": 4,
    "interception": -2,
    "rush_yards": "0.1",
    "rush_tds": 6,
    "receptions": 1,
    "rec_yards": "0.1",
    "rec_tds": 6,
    "fumbles": -2,
}

Weights = Mapping[str, Decimal | float | int | str]


def upsert_stat_lines(
    warehouse: Warehouse,
    stat_lines: DataFrame,
    quarantine: Table,
    now: datetime | None = None,
) -> TableChange:
    """Upsert manually entered stat lines into the player-game facts, keeping the last line per player and game.

    Unlike in a regular load, an invalid line does not fail the batch. `quarantine` is overwritten with
    the invalid lines in their raw form, along with their rejection `reasons`.
    """
    key = FACT_PLAYER_GAME.key
    violations = {f"no_{name}": col(name).isNull() for name in key}
    violations |= {
        f"oversized_{name}": condition
        for name, condition in STG_PLAYER_GAME.violations(
            STG_PLAYER_GAME.columns
        ).items()
    }
    reasons = true_condition_names(violations)
    # Materialize before splitting valid from invalid lines, or every check would parse its measure again.
    parsed = materialize(
        normalize_measures(
            cast_keys_to_string(
                stat_lines.withColumn("as_typed", struct(*stat_lines.columns)), key
            )
        )
    )
    quarantine.replace(
        parsed.filter(reasons != "").select("as_typed.*", reasons.alias("reasons"))
    )
    valid_lines = parsed.filter(reasons == "").select(
        "line_id", *STG_PLAYER_GAME.columns
    )
    return warehouse.publish(merge_player_games(warehouse, valid_lines, to_utc(now)))


def remove_invalid_and_reloaded_injuries(injuries: DataFrame) -> DataFrame:
    """Drop injury rows with null or placeholder player ids, and duplicates added by later loads.

    Duplicates within a report's first load came from the source, so they are all retained.
    """
    report_columns = STG_INJURIES.columns
    load_counts = (
        injuries.filter(~col("player_id").isin(*PLACEHOLDER_IDS))
        .groupBy(*report_columns, CREATED_AT)
        .count()
    )
    first_loads = load_counts.groupBy(*report_columns).agg(
        F.min(struct(*nulls_last_sort_keys(CREATED_AT), "count")).alias("load")
    )
    return replicate_rows(
        first_loads.select(*report_columns, f"load.{CREATED_AT}", "load.count"), "count"
    ).drop("copy_no")


def repair_injuries(warehouse: Warehouse) -> DataFrame:
    """Clean the injury table with `remove_invalid_and_reloaded_injuries`, then publish and return it."""
    return warehouse.replace(
        FACT_PLAYER_INJURY,
        remove_invalid_and_reloaded_injuries(warehouse.read(FACT_PLAYER_INJURY)),
    )


def fantasy_points(weights: Weights) -> Column:
    """Return the exact weighted sum of a row's measures, treating nulls as 0. The result is null on overflow."""
    if unknown := sorted(set(weights) - set(MEASURES)):
        raise ValueError(f"no such measures: {', '.join(unknown)}")
    terms = (
        coalesce(name, lit(0)) * lit(Decimal(str(weight)))
        for name, weight in weights.items()
    )
    return sum(terms, lit(0)).try_cast(FACT_PLAYER_GAME["fantasy_points"].type)


def recompute_fantasy_points(
    warehouse: Warehouse,
    weights: Weights = STANDARD_SCORING,
    now: datetime | None = None,
) -> DataFrame:
    """Recompute fantasy points for the player-game facts, then publish and return the table."""
    points = fantasy_points(weights)
    updated_at = when(
        points.eqNullSafe(col("fantasy_points")), col(UPDATED_AT)
    ).otherwise(lit(to_utc(now)))
    scored = warehouse.read(FACT_PLAYER_GAME).withColumns(
        {"fantasy_points": points, UPDATED_AT: updated_at}
    )
    return warehouse.replace(FACT_PLAYER_GAME, scored)
