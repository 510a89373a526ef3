"""Reports that aggregate the play feed directly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    max_by,
    min_by,
    when,
)

from yardbook.functions.numbers import is_set, zero_if_missing
from yardbook.functions.text import UNKNOWN_POSITION
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.player_stats import ROLES, expand_roles, value_for_role
from yardbook.operators.plays import get_latest_plays
from yardbook.operators.rosters import get_latest_roster_entries
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize

DRIVE_ENDING_KICKS = ("punt", "field_goal")


def _yards_gained() -> Column:
    return zero_if_missing("passing_yards") + zero_if_missing("rushing_yards")


def passer_receiver_pairs(plays: DataFrame) -> DataFrame:
    """Compute targets, receptions, yards and share of the passer's targets per passer, receiver and season."""
    passer_key = ["season", "passer_player_id"]
    is_complete = is_set("complete_pass")
    pair_stats = materialize(
        drop_null_keys(
            plays.filter(is_set("pass_attempt")), [*passer_key, "receiver_player_id"]
        )
        .groupBy(*passer_key, "receiver_player_id")
        .agg(
            count("*").alias("targets"),
            count_if(is_complete).alias("receptions"),
            F.sum(zero_if_missing(when(is_complete, col("receiving_yards")))).alias(
                "rec_yards"
            ),
        )
    )
    passer_totals = pair_stats.groupBy(*passer_key).agg(
        F.sum("targets").alias("all_targets")
    )
    target_share = col("targets") / col("all_targets")
    return (
        lookup_join(pair_stats, passer_totals, passer_key)
        .withColumn("target_share", target_share)
        .drop("all_targets")
    )


def yards_allowed_by_position(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    """Sum the yards each defence allows per season, by the offensive player's role and roster position."""
    defence_key = ["season", "defteam_id"]
    player_yards = (
        expand_roles(drop_null_keys(plays, defence_key))
        .groupBy(*defence_key, "role_no", "player_id")
        .agg(
            count("*").alias("n_plays"),
            F.sum(
                zero_if_missing(
                    value_for_role(ROLES, (col(role.yards) for role in ROLES))
                )
            ).alias("yards"),
        )
    )
    return (
        lookup_join(
            player_yards,
            get_latest_roster_entries(rosters, ["position"]),
            ["player_id", "season"],
        )
        .groupBy(
            *defence_key,
            value_for_role(ROLES, (lit(role.name) for role in ROLES)).alias("role"),
            coalesce("position", lit(UNKNOWN_POSITION)).alias("position"),
        )
        .agg(F.sum("n_plays").alias("n_plays"), F.sum("yards").alias("yards"))
    )


def drive_summaries(plays: DataFrame) -> DataFrame:
    """Summarize each drive's team, starting yard line, length and outcome, using the latest version of each play."""
    derived_columns = {
        "yards": _yards_gained(),
        "seconds": coalesce("play_seconds", lit(0)),
        "snap_no": when(col("down").isNotNull(), col("play_no")),
        "touchdown": is_set("pass_touchdown") | is_set("rush_touchdown"),
        "turnover": is_set("interception") | is_set("fumble_lost"),
        **{kick: col("play_type") == kick for kick in DRIVE_ENDING_KICKS},
    }
    latest_plays = get_latest_plays(
        plays.withColumns(derived_columns),
        ["drive", "posteam_id", "yardline_100", *derived_columns],
    )
    outcome = coalesce(
        *(when(bool_or(event), event) for event in ("touchdown", "turnover")),
        *(when(max_by(kick, "play_no"), kick) for kick in DRIVE_ENDING_KICKS),
        lit("other"),
    )
    return (
        drop_null_keys(latest_plays, ["drive"])
        .groupBy("game_id", "drive")
        .agg(
            min_by("posteam_id", "snap_no").alias("posteam_id"),
            min_by("yardline_100", "snap_no").alias("start_yardline"),
            count("*").alias("n_plays"),
            F.sum("yards").alias("yards"),
            F.sum("seconds").alias("seconds"),
            outcome.alias("outcome"),
        )
    )


def situation_cube(plays: DataFrame) -> DataFrame:
    """Compute pass rate and yards per play by season, team and down, with all subtotals.

    `rolled_up` is a bitmask of the aggregated dimensions: 4 for season, 2 for team, 1 for down. Plays
    are pre-aggregated per game, so the cube's eightfold expansion applies to far fewer rows.
    """
    dimensions = ["season", "posteam_id", "down"]
    game_totals = (
        plays.filter(col("play_type").isin("pass", "run"))
        .groupBy(*dimensions, "game_id")
        .agg(
            count("*").alias("plays"),
            count_if(col("play_type") == "pass").alias("passes"),
            F.sum(_yards_gained()).alias("yards"),
        )
    )
    cube = game_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("plays").alias("n_plays"),
        count_distinct("game_id").alias("n_games"),
        (F.sum("passes") / F.sum("plays")).alias("pass_rate"),
        (F.sum("yards") / F.sum("plays")).alias("yards_per_play"),
    )
    return cube.select(
        "rolled_up", *dimensions, "n_plays", "n_games", "pass_rate", "yards_per_play"
    )
