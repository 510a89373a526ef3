"""Detect conflicting roster entries for a player ID, and resolve multiple IDs that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, nullif

from yardbook.functions.text import normalize_label
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.graph import connected_components
from yardbook.operators.rosters import PLAYER_COLUMNS
from yardbook.operators.skew import lookup_join


def find_roster_conflicts(rosters: DataFrame) -> DataFrame:
    """Return players with conflicting entries within a season, and whether the load keeps their last entry.

    The load keeps the variant whose first occurrence is latest, so entries A, B, A resolve to B.
    """
    player_season_key = ["season", "player_id"]
    return (
        drop_null_keys(rosters, player_season_key)
        .groupBy("season", *PLAYER_COLUMNS)
        .agg(
            count("*").alias("entries"),
            F.min("row_id").alias("first_row"),
            F.max("row_id").alias("last_row"),
        )
        .groupBy(*player_season_key)
        .agg(
            F.sum("entries").alias("n_entries"),
            count("*").alias("n_variants"),
            F.max("first_row").alias("winning_row_id"),
            (max_by("last_row", "first_row") == F.max("last_row")).alias(
                "last_entry_wins"
            ),
        )
        .filter(col("n_variants") > 1)
    )


def resolve_player_identities(rosters: DataFrame) -> DataFrame:
    """Map each player ID to the person's canonical (smallest) ID, with the number of IDs that person has.

    IDs belong to the same person if they are linked, directly or transitively, by a shared registry code
    or by matching names and birth dates.
    """
    entries = drop_null_keys(rosters, ["player_id"])
    code_edges = _build_identity_edges(
        entries, {"code": _null_if_empty(col("registry_code"))}
    )
    normalized_names = {
        name: _null_if_empty(normalize_label(name))
        for name in ("first_name", "last_name")
    }
    name_edges = _build_identity_edges(
        entries, {**normalized_names, "birth_date": col("birth_date")}
    )
    components = connected_components(code_edges.unionByName(name_edges)).toDF(
        "player_id", "person_id"
    )
    components_with_size = lookup_join(
        components,
        components.groupBy("person_id").agg(count("*").alias("n_ids")),
        ["person_id"],
    )
    return (
        entries.select("player_id")
        .distinct()
        .join(components_with_size, "player_id", "left")
        .select(
            "player_id",
            coalesce("person_id", "player_id").alias("person_id"),
            coalesce("n_ids", lit(1)).alias("n_ids"),
        )
    )


def _build_identity_edges(
    entries: DataFrame, match_keys: dict[str, Column]
) -> DataFrame:
    """Link each ID to the smallest ID with the same match keys, connecting each group without generating all pairs."""
    key_columns = list(match_keys)
    candidates = drop_null_keys(entries.withColumns(match_keys), key_columns).select(
        *key_columns, col("player_id").alias("a")
    )
    id_ranges = candidates.groupBy(*key_columns).agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    return lookup_join(
        candidates, id_ranges.filter(col("b") != col("highest")), key_columns, "inner"
    ).select("a", "b")


def _null_if_empty(column: Column) -> Column:
    return nullif(column, lit(""))
