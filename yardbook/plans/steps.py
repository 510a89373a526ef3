"""Run individual steps of the feed-to-warehouse pipeline against a data folder.

Use these to inspect a single step's output when debugging an unexpected value in a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from yardbook.functions import dates, text
from yardbook.functions.numbers import is_set
from yardbook.operators import columns, player_stats
from yardbook.operators.player_stats import PLAYER_GAME_KEY, ROLES
from yardbook.operators.rosters import PLAYER_COLUMNS
from yardbook.operators.rows import last_per_key, union_by_name
from yardbook.plans.load import JOB_NAME
from yardbook.plans.transform import (
    CURRENT_SEASON,
    INJURY_COLUMNS,
    curate_injuries,
    curate_player_games,
)
from yardbook.scratch import new_folder
from yardbook.session import create_literal_df
from yardbook.sources.feeds import DataFolder, read_dataset, collect_seasons
from yardbook.sources.seasons import SeasonStore
from yardbook.warehouse import merges, staging
from yardbook.warehouse.queries import prepare_injuries, prepare_players, upsert_players
from yardbook.warehouse.spec import CREATED_AT, UPDATED_AT
from yardbook.warehouse.tables import (
    DIM_PLAYER,
    FACT_PLAYER_INJURY,
    LOADED_TABLES,
    MEASURES,
    STAGED_MEASURES,
    STG_INJURIES,
)
from yardbook.warehouse.workspace import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)


def scan_parquet(
    spark: SparkSession, data_dir: str, dataset: str = "rosters"
) -> DataFrame:
    """Read a full dataset using the schema stored in its files."""
    return read_dataset(spark, data_dir, dataset)


def scan_season(
    spark: SparkSession,
    data_dir: str,
    feed: str = "injuries",
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Read one season of a feed."""
    return DataFolder(spark, data_dir).read_season(feed, season)


def scan_optional(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("plays", "rosters"),
    optional: Sequence[str] = ("injuries", "stat_lines"),
) -> DataFrame:
    """Count the rows in each input. A missing optional input gets a null count; a missing required input raises."""
    data_folder = DataFolder(spark, data_dir)

    def count_rows(name: str) -> DataFrame:
        if name in optional and not data_folder.has(name):
            return create_literal_df(
                spark, [(name, None)], "dataset string, n_rows bigint"
            )
        return data_folder.read(name).select(
            lit(name).alias("dataset"), count("*").alias("n_rows")
        )

    return union_by_name(map(count_rows, (*required, *optional)))


def downcast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the play feed's double columns to float, as the landing step does."""
    plays = read_dataset(spark, data_dir, "plays")
    return columns.downcast_doubles(
        plays.select(
            "feed_id", *(name for name, dtype in plays.dtypes if dtype == "double")
        )
    )


def write_curated(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Write one season of the curated player-game dataset and read it back."""
    curated = SeasonStore(spark, new_folder(spark, "curated"))
    plays = DataFolder(spark, data_dir).read_season("plays", season)
    curated.write_season("player_game", season, curate_player_games(plays))
    return curated.read_season("player_game", season)


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each season's cleaned injury reports to one staging table and read it back."""
    warehouse = create_empty_warehouse(spark, STG_INJURIES)
    data_folder = DataFolder(spark, data_dir)
    for season in sorted(
        collect_seasons(data_folder.read("injuries"), "injuries") | {CURRENT_SEASON}
    ):
        batch = staging.prepare_injuries(
            curate_injuries(data_folder.read_season("injuries", season))
        )
        warehouse.stage(STG_INJURIES, batch, "append")
    return warehouse.read(STG_INJURIES)


def project_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five roster columns required by the player dimension."""
    return columns.select_required(
        read_dataset(spark, data_dir, "rosters"), PLAYER_COLUMNS
    )


def project_available(
    spark: SparkSession, data_dir: str, dataset: str = "stored_injuries"
) -> DataFrame:
    """Select whichever of the five injury report columns exist in a dataset."""
    return columns.select_available(
        read_dataset(spark, data_dir, dataset), INJURY_COLUMNS
    )


def filter_flag(
    spark: SparkSession, data_dir: str, flag: str = "complete_pass"
) -> DataFrame:
    """Return the plays where `flag` is exactly 1."""
    return (
        read_dataset(spark, data_dir, "plays")
        .filter(is_set(flag))
        .select("feed_id", "game_id", "play_no")
    )


def rename_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing, rushing and receiving plays with columns renamed to each role's measures."""
    return player_stats.select_all_role_plays(read_dataset(spark, data_dir, "plays"))


def combine_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three per-role aggregates into player-game statistics, to cross-check the single-pass aggregation."""
    plays = read_dataset(spark, data_dir, "plays")
    return player_stats.combine_role_stats(
        player_stats.aggregate_role_stats(plays, role) for role in ROLES
    )


def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the play columns used by the aggregation, filling numeric nulls and NaNs with 0."""
    return (
        read_dataset(spark, data_dir, "plays")
        .select("feed_id", *player_stats.required_play_columns())
        .fillna(0)
    )


def total_touchdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute total touchdowns for each stored player-game row."""
    player_games = player_stats.with_total_touchdowns(
        read_dataset(spark, data_dir, "stored_player_games")
    )
    return player_games.select(*PLAYER_GAME_KEY, "total_tds")


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster entry's full name, or null if the first or last name is null."""
    return read_dataset(spark, data_dir, "rosters").select(
        "row_id", text.full_name().alias("full_name")
    )


def keys_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each roster entry's player and team IDs to string."""
    keys = ["player_id", "team_id"]
    return columns.cast_keys_to_string(
        read_dataset(spark, data_dir, "rosters"), keys
    ).select("row_id", *keys)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stat lines with a null game or player ID."""
    return columns.drop_null_keys(
        read_dataset(spark, data_dir, "stat_lines"), PLAYER_GAME_KEY
    )


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the stored players' null names and positions with the staging defaults."""
    players = staging.with_text_defaults(
        read_dataset(spark, data_dir, "stored_players")
    )
    return players.select("player_id", *staging.TEXT_DEFAULTS)


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the stat line measures to their staging column names."""
    return columns.resolve_aliases(
        read_dataset(spark, data_dir, "stat_lines"), staging.MEASURE_ALIASES
    )


def add_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stat lines with all thirteen measures, defaulting missing columns to 0."""
    return staging.with_all_measures(resolve_aliases(spark, data_dir)).select(
        "line_id", *STAGED_MEASURES
    )


def coerce_measure(
    spark: SparkSession, data_dir: str, measure: str = "pass_yards"
) -> DataFrame:
    """Return each stat line's raw `measure` value alongside the integer it is coerced to for staging."""
    stat_lines = read_dataset(spark, data_dir, "stat_lines").select(
        "line_id", col(measure).alias("as_typed"), measure
    )
    return columns.coerce_counts(stat_lines, [measure])


def coerce_nullable_number(
    spark: SparkSession, data_dir: str, name: str = "week"
) -> DataFrame:
    """Return each injury report's raw week or season alongside the number it is coerced to for staging."""
    reports = read_dataset(spark, data_dir, "injuries").select(
        "player_id", col(name).alias("as_typed"), name
    )
    return columns.coerce_doubles(reports, [name])


def coalesce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce null measures to 0 in each stored player-game row, as a merge does."""
    player_games = merges.as_stored_measures(
        read_dataset(spark, data_dir, "stored_player_games")
    )
    return player_games.select(*PLAYER_GAME_KEY, *MEASURES)


def last_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stat lines by player and game, keeping the highest `line_id`."""
    return last_per_key(drop_null_keys(spark, data_dir), PLAYER_GAME_KEY, ["line_id"])


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged players to new dim_player rows, using defaults for missing columns."""
    return DIM_PLAYER.as_new_rows(prepare_players(spark, data_dir), AS_OF)


def conform_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate, round and clamp staged injury reports to fit the target table's column types."""
    return FACT_PLAYER_INJURY.squeeze(prepare_injuries(spark, data_dir))


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's created and updated timestamps after upserting the current season's rosters."""
    return upsert_players(spark, data_dir).select("player_id", CREATED_AT, UPDATED_AT)


def date_key_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player-game row's date key and parsed date, which is null for invalid keys."""
    player_games = read_dataset(spark, data_dir, "stored_player_games")
    return player_games.select(
        *PLAYER_GAME_KEY, "date_key", dates.from_date_key("date_key").alias("game_date")
    )


def last_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last game date that a load of all plays would record."""
    return merges.run_of(
        JOB_NAME, player_stats.game_date_keys(read_dataset(spark, data_dir, "plays"))
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the four tables modified by a load."""
    return create_seeded_warehouse(spark, data_dir).row_counts(LOADED_TABLES)
