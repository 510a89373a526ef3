"""Deduplicate roster entries into player records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by

from yardbook.functions.text import full_name
from yardbook.operators.columns import drop_null_keys, require_columns
from yardbook.operators.rows import last_per_key

PLAYER_COLUMNS = ("player_id", "first_name", "last_name", "position", "birth_date")


def player_dimension(rosters: DataFrame) -> DataFrame:
    """Return distinct player records with a full name. An id appears more than once if its attributes differ.

    If the rosters include their source order as `row_id`, each record keeps the `row_id` of its
    first occurrence. The load applies records in that order, so entries A, B, A resolve to B.
    """
    require_columns(rosters, PLAYER_COLUMNS)
    if "row_id" not in rosters.columns:
        return (
            rosters.select(*PLAYER_COLUMNS)
            .distinct()
            .withColumn("full_name", full_name())
        )
    first_seen = rosters.groupBy(*PLAYER_COLUMNS).agg(F.min("row_id").alias("row_id"))
    return first_seen.select(*PLAYER_COLUMNS, full_name().alias("full_name"), "row_id")


def deduplicate_roster_entries(
    rosters: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the entry that a season load would keep for each season and player, including `extra_columns`."""
    require_columns(rosters, [*PLAYER_COLUMNS, "row_id"])
    key = ["season", "player_id"]
    first_seen_aggs = [
        F.min("row_id").alias("row_id"),
        *(min_by(name, "row_id").alias(name) for name in extra_columns),
    ]
    distinct_entries = (
        drop_null_keys(rosters, key)
        .groupBy("season", *PLAYER_COLUMNS)
        .agg(*first_seen_aggs)
    )
    return last_per_key(distinct_entries, key, ["row_id"])


def get_latest_roster_entries(rosters: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from the latest entry for each player and season."""
    key = ["player_id", "season"]
    return (
        drop_null_keys(rosters, key)
        .groupBy(*key)
        .agg(*(max_by(name, "row_id").alias(name) for name in columns))
    )
