"""Fixed-size summaries of the play feed: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
)

from yardbook.functions.numbers import is_set, nan_to_null
from yardbook.functions.text import parse_lineup
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.plays import BALL_HANDLER_COLUMNS

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per week.
_SKETCH_PRECISION = 14
# Bounds the relative rank error at 1/5,000.
_QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def weekly_player_sketches(plays: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of lineup player ids for each season and week."""
    return (
        drop_null_keys(plays, ["season", "week"])
        .select("season", "week", explode(parse_lineup()).alias("player_id"))
        .groupBy("season", "week")
        .agg(hll_sketch_agg("player_id", _SKETCH_PRECISION).alias("sketch"))
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct player counts per week, per season and overall by merging the weekly sketches."""
    level = (
        when(grouping("season") == 1, "all")
        .when(grouping("week") == 1, "season")
        .otherwise("week")
    )
    return (
        sketches.rollup("season", "week")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_players"),
        )
        .select("level", "season", "week", "approx_players")
    )


def yardage_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate median and upper-tail yardage of runs and completed passes per season and down."""
    play_yards = plays.select(
        "season",
        "down",
        when(is_set("rush_attempt"), nan_to_null("rushing_yards")).alias("rush"),
        when(is_set("complete_pass"), nan_to_null("passing_yards")).alias("pass"),
    ).unpivot(["season", "down"], ["rush", "pass"], "kind", "yards")
    estimates = percentile_approx("yards", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        drop_null_keys(play_yards, ["yards"])
        .groupBy("season", "down", "kind")
        .agg(
            count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def frequent_players(plays: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find hot keys that could skew a job: player ids accounting for at least 1/`one_in` of a role's rows.

    Partial aggregation reduces the feed to its distinct ids, so exact counts are cheap enough to use.
    """
    player_ids = plays.select(
        *(
            col(name).alias(name.removesuffix("_player_id"))
            for name in BALL_HANDLER_COLUMNS
        )
    )
    counts = (
        drop_null_keys(
            player_ids.unpivot([], player_ids.columns, "role", "player_id"),
            ["player_id"],
        )
        .groupBy("role", "player_id")
        .agg(count("*").alias("approx_rows"))
    )
    role_totals = counts.groupBy("role").agg(F.sum("approx_rows").alias("role_rows"))
    return counts.join(broadcast(role_totals), "role").filter(
        col("approx_rows") * one_in >= col("role_rows")
    )
