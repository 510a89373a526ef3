"""Clean curated data and conform it to the schemas of the three staging tables.

`legacy=True` reproduces the legacy loader's bugs in this step, for migrations that need to
compare results before and after the fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from yardbook.functions.text import UNKNOWN_POSITION
from yardbook.operators.columns import (
    add_missing_columns,
    drop_null_keys,
    cast_keys_to_string,
    coerce_counts,
    coerce_doubles,
    require_columns,
    resolve_aliases,
)
from yardbook.operators.player_stats import PLAYER_GAME_KEY
from yardbook.warehouse.tables import STAGED_MEASURES, STG_PLAYERS

TEXT_DEFAULTS = {
    "first_name": "",
    "last_name": "",
    "full_name": "",
    "position": UNKNOWN_POSITION,
}

# Source column aliases for measures. The legacy loader handled only the first, so it lost rushing yards.
MEASURE_ALIASES = {"pass_completions": "completions", "rushing_yards": "rush_yards"}


def normalize_keys(
    df: DataFrame, keys: Sequence[str], legacy: bool = False
) -> DataFrame:
    """Cast keys to strings and drop rows with a null key. Legacy mode fills in a placeholder ID instead."""
    require_columns(df, keys)
    if not legacy:
        return drop_null_keys(cast_keys_to_string(df, keys), keys)
    dtypes = dict(df.dtypes)
    placeholder_ids = {
        key: "nan" if dtypes[key] in ("float", "double") else "None" for key in keys
    }
    return cast_keys_to_string(df, keys).fillna(placeholder_ids)


def with_text_defaults(players_df: DataFrame) -> DataFrame:
    """Fill null names with an empty string and null positions with `UNKNOWN_POSITION`."""
    return players_df.withColumns(
        {
            name: coalesce(col(name).cast("string"), lit(default))
            for name, default in TEXT_DEFAULTS.items()
        }
    )


def with_all_measures(player_games_df: DataFrame) -> DataFrame:
    """Add any of the thirteen measure columns that are missing, defaulting to 0."""
    return add_missing_columns(
        player_games_df, {name: lit(0) for name in STAGED_MEASURES}
    )


def normalize_measures(player_games_df: DataFrame) -> DataFrame:
    """Ensure all thirteen measures are present as non-null integers under their staging column names."""
    return coerce_counts(
        with_all_measures(resolve_aliases(player_games_df, MEASURE_ALIASES)),
        STAGED_MEASURES,
    )


def prepare_players(players_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Prepare players for staging without deduplicating. Keep `birth_date` and `row_id` (source order) if present."""
    require_columns(players_df, TEXT_DEFAULTS)
    cleaned_df = with_text_defaults(normalize_keys(players_df, ["player_id"], legacy))
    return cleaned_df.select(
        *_get_existing_columns(players_df, *STG_PLAYERS.columns, "row_id")
    )


def prepare_player_games(player_games_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Prepare player-game stats for staging: two keys, thirteen measures, and `line_id` and `date_key` if present."""
    if legacy:
        player_games_df = player_games_df.drop("rushing_yards", "date_key")
    cleaned_df = normalize_measures(
        normalize_keys(player_games_df, PLAYER_GAME_KEY, legacy)
    )
    return cleaned_df.select(
        *_get_existing_columns(player_games_df, "line_id"),
        *PLAYER_GAME_KEY,
        *STAGED_MEASURES,
        *_get_existing_columns(player_games_df, "date_key"),
    )


def prepare_injuries(injuries_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Prepare injury reports for staging with a string ID and numeric season and week. Other columns pass through."""
    return coerce_doubles(
        normalize_keys(injuries_df, ["player_id"], legacy),
        _get_existing_columns(injuries_df, "season", "week"),
    )


def _get_existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]
