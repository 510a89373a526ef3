"""Validation and drift checks for the play feed."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnan,
    lit,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from yardbook.functions.numbers import is_set, nan_to_null
from yardbook.functions.text import differing_fields, true_condition_names
from yardbook.operators import running
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.player_stats import (
    PASSING,
    RECEIVING,
    ROLES,
    RUSHING,
    required_play_columns,
)
from yardbook.operators.plays import PLAY_KEY
from yardbook.operators.rows import union_by_name
from yardbook.session import create_empty_df
from yardbook.sources.schemas import PLAYS_SCHEMA
from yardbook.sources.seasons import SeasonStore
from yardbook.sources.table import Table

log = logging.getLogger(__name__)

MAX_YARDS_GAINED = 99
SOUND, QUARANTINED = "sound", "quarantined"


def violated_rules() -> Column:
    """Return the comma-separated names of the rules a play violates, or an empty string for a valid play."""
    return true_condition_names(
        {
            "no_game": col("game_id").isNull(),
            "bad_flag": _any(~col(role.flag).isin(0, 1) for role in ROLES),
            "no_player": _any(
                is_set(role.flag) & col(role.player).isNull() for role in ROLES
            ),
            "no_yards": _any(
                is_set(role.flag) & nan_to_null(role.yards).isNull()
                for role in (RUSHING, RECEIVING)
            ),
            "yards_range": _any(
                F.abs(nan_to_null(role.yards)) > MAX_YARDS_GAINED for role in ROLES
            ),
            "pass_and_rush": is_set(PASSING.flag) & is_set(RUSHING.flag),
        }
    )


def split_plays(plays: DataFrame, target: Table) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined plays, with `reasons`, to separate partitions in one pass and return both."""
    validated = plays.withColumn("reasons", violated_rules())
    target.replace(validated, when(col("reasons") == "", SOUND).otherwise(QUARANTINED))
    return target.read_part(SOUND), target.read_part(QUARANTINED)


def find_missing_plays(plays: DataFrame) -> DataFrame:
    """Return the gaps in each game's play numbers, from 1 up to the highest number received."""
    play_keys = (
        drop_null_keys(plays, ["game_id"]).filter(col("play_no") >= 1).select(*PLAY_KEY)
    )
    with_previous = running.with_running_aggregates(
        play_keys.distinct(),
        ["game_id"],
        ["play_no"],
        {"before": running.previous_values("play_no", 1)},
        weigh_by=play_keys,
    )
    expected_play_no = coalesce(get("before", 0), lit(0)) + 1
    return with_previous.filter(col("play_no") > expected_play_no).select(
        "game_id",
        expected_play_no.alias("first_play_no"),
        (col("play_no") - 1).alias("last_play_no"),
        (col("play_no") - expected_play_no).alias("n_plays"),
    )


def find_corrected_plays(plays: DataFrame) -> DataFrame:
    """Compare the first and last versions of each play that has multiple versions.

    Reports which of the aggregation's input columns changed, and the delay in seconds.
    """
    compare_columns = [name for name in required_play_columns() if name not in PLAY_KEY]
    version = struct("feed_id", "received_at", *compare_columns)
    delay_seconds = unix_seconds("current.received_at") - unix_seconds(
        "original.received_at"
    )
    return (
        drop_null_keys(plays, PLAY_KEY)
        .groupBy(*PLAY_KEY)
        .agg(
            min_by(version, "feed_id").alias("original"),
            max_by(version, "feed_id").alias("current"),
        )
        .filter(col("original.feed_id") != col("current.feed_id"))
        .select(
            *PLAY_KEY,
            col("original.feed_id").alias("original_feed_id"),
            col("current.feed_id").alias("current_feed_id"),
            differing_fields("original", "current", compare_columns).alias("changed"),
            delay_seconds.alias("seconds_later"),
        )
    )


def season_coverage(raw: SeasonStore) -> DataFrame:
    """Summarize each season of raw plays, using the feed's declared schema to tolerate schema drift.

    Logs a warning for missing columns. `has_air_yards` distinguishes a missing column from an all-null one.
    """
    schema_df = create_empty_df(raw.spark, StructType.fromDDL(PLAYS_SCHEMA))
    missing_by_season = raw.absent_columns("plays", expected=schema_df.columns)
    for season, missing_columns in missing_by_season.items():
        if missing_columns:
            log.warning(
                "the plays of %d lack these columns: %s",
                season,
                ", ".join(missing_columns),
            )
    seasons_with_air_yards = [
        season
        for season, missing_columns in missing_by_season.items()
        if "air_yards" not in missing_columns
    ]
    return (
        union_by_name([schema_df, raw.read("plays")])
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("game_id").alias("n_games"),
            *(
                F.sum(nan_to_null(name)).alias(name)
                for name in ("passing_yards", "air_yards")
            ),
        )
        .withColumn("has_air_yards", col("season").isin(seasons_with_air_yards))
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: str = "season"
) -> DataFrame:
    """Compute row, null, NaN and distinct counts per column and group, plus min and max for numeric columns."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes[name] == "string"]
    numeric_columns = [name for name in columns if name not in string_columns]
    profiles = []
    if string_columns:
        profiles.append(
            _profile(
                df.withColumn("count", lit(1)), string_columns, group_by, numeric=False
            )
        )
    if numeric_columns:
        # Flag and yardage combinations have low cardinality, so pre-aggregating leaves far fewer rows to unpivot.
        combination_counts = df.groupBy(
            group_by,
            *(col(name).cast("double").alias(name) for name in numeric_columns),
        ).count()
        profiles.append(
            _profile(combination_counts, numeric_columns, group_by, numeric=True)
        )
    return union_by_name(profiles)


def _profile(
    counts_df: DataFrame, columns: list[str], group_by: str, numeric: bool
) -> DataFrame:
    value = col("value")
    is_nan = isnan(value) if numeric else lit(False)
    numeric_value = nan_to_null(value) if numeric else lit(None).cast("double")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        counts_df.unpivot([group_by, "count"], columns, "column_name", "value")
        .groupBy(group_by, "column_name", "value")
        .agg(F.sum("count").alias("count"))
        .groupBy(group_by, "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(is_nan).alias("n_nan"),
            count_if(value.isNotNull() & ~is_nan).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
