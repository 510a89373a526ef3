"""Aggregate plays into one row of statistics per player and game."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, explode, lit, when

from yardbook.functions.dates import to_date_key
from yardbook.functions.numbers import add_counts, clamp, is_set, zero_if_missing
from yardbook.operators.columns import drop_null_keys, require_columns
from yardbook.operators.skew import lookup_join

PLAYER_GAME_KEY = ("game_id", "player_id")


@dataclass(frozen=True)
class Role:
    """A role in which a player is credited with a play.

    The role applies to the player in the `player` column when the play's `flag` is exactly 1.
    `count` names the measure that counts these plays, and `sums` maps each other measure to its source column.
    """

    name: str
    flag: str
    player: str
    yards: str
    count: str
    sums: Mapping[str, str]


# The three roles, with their source columns in the feed and their output measures.
PASSING = Role(
    name="pass",
    flag="pass_attempt",
    player="passer_player_id",
    yards="passing_yards",
    count="pass_attempts",
    sums={
        "completions": "complete_pass",
        "pass_yards": "passing_yards",
        "pass_tds": "pass_touchdown",
        "interception": "interception",
    },
)
RUSHING = Role(
    name="rush",
    flag="rush_attempt",
    player="rusher_player_id",
    yards="rushing_yards",
    count="rush_attempts",
    sums={"rushing_yards": "rushing_yards", "rush_tds": "rush_touchdown"},
)
RECEIVING = Role(
    name="catch",
    flag="complete_pass",
    player="receiver_player_id",
    yards="receiving_yards",
    count="receptions",
    sums={"rec_yards": "receiving_yards", "rec_tds": "pass_touchdown"},
)
ROLES = (PASSING, RUSHING, RECEIVING)


def required_play_columns(roles: Sequence[Role] = ROLES) -> list[str]:
    """Return the play columns required to aggregate the given roles."""
    names = (
        name for role in roles for name in (role.player, role.flag, *role.sums.values())
    )
    return list(dict.fromkeys(["game_id", *names]))


def value_for_role(roles: Sequence[Role], values: Iterable[Column]) -> Column:
    """Select the value for each row's role in the output of `expand_roles`. `values` must be in role order."""
    return coalesce(
        *(
            when(col("role_no") == i, value)
            for i, value in zip(range(len(roles)), values)
        )
    )


def expand_roles(plays: DataFrame, roles: Sequence[Role] = ROLES) -> DataFrame:
    """Explode each play into one row per role whose flag is set, adding `role_no` and a nullable `player_id`."""
    return (
        plays.withColumn("role_no", explode(lit(list(range(len(roles))))))
        .filter(value_for_role(roles, (is_set(role.flag) for role in roles)))
        .withColumn(
            "player_id", value_for_role(roles, (col(role.player) for role in roles))
        )
    )


def select_role_plays(plays: DataFrame, role: Role) -> DataFrame:
    """Select the plays for a role, renaming the source columns to the role's measure names."""
    require_columns(plays, required_play_columns([role]))
    return plays.filter(is_set(role.flag)).select(
        "game_id",
        col(role.player).alias("player_id"),
        *(col(source).alias(measure) for measure, source in role.sums.items()),
    )


def select_all_role_plays(plays: DataFrame) -> DataFrame:
    """Return the `select_role_plays` rows for all three roles in one scan. Other roles' measures are null."""
    require_columns(plays, required_play_columns())
    measures = (
        when(col("role_no") == i, col(source)).alias(measure)
        for i, role in enumerate(ROLES)
        for measure, source in role.sums.items()
    )
    role_name = value_for_role(ROLES, (lit(role.name) for role in ROLES))
    return expand_roles(plays).select(
        "game_id", "player_id", role_name.alias("role"), *measures
    )


def aggregate_role_stats(plays: DataFrame, role: Role) -> DataFrame:
    """Aggregate one role's statistics per player and game. Sums ignore null and NaN."""
    return (
        drop_null_keys(select_role_plays(plays, role), PLAYER_GAME_KEY)
        .groupBy(*PLAYER_GAME_KEY)
        .agg(
            F.count("*").alias(role.count),
            *(_sum_as_bigint(col(name)).alias(name) for name in role.sums),
        )
    )


def combine_role_stats(role_stats: Iterable[DataFrame]) -> DataFrame:
    """Full outer join the per-role statistics, filling in 0 for roles that a player did not have."""
    joined = reduce(
        lambda left, right: left.join(right, list(PLAYER_GAME_KEY), "full"), role_stats
    )
    return with_total_touchdowns(joined.fillna(0))


def player_game_stats(plays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate passing, rushing and receiving statistics per player and game, from batch or streaming input.

    Equivalent to `combine_role_stats` over the three roles, but needs only one scan, one shuffle of
    partial sums and no join. `extra_aggs` are additional aggregates over each player-game's plays.
    """
    require_columns(plays, required_play_columns())
    measures = []
    for i, role in enumerate(ROLES):
        in_role = col("role_no") == i
        measures.append(count_if(in_role).alias(role.count))
        measures += [
            _sum_as_bigint(when(in_role, col(source))).alias(name)
            for name, source in role.sums.items()
        ]
    stats = (
        drop_null_keys(expand_roles(plays), PLAYER_GAME_KEY)
        .groupBy(*PLAYER_GAME_KEY)
        .agg(*measures, *extra_aggs)
    )
    return with_total_touchdowns(stats)


def with_total_touchdowns(stats: DataFrame) -> DataFrame:
    """Sum the `*_tds` columns, if any, into `total_tds`. A touchdown pass counts for both passer and receiver."""
    td_columns = [
        name for name in stats.columns if name.endswith("_tds") and name != "total_tds"
    ]
    return (
        stats.withColumn("total_tds", add_counts(*td_columns)) if td_columns else stats
    )


def with_date_key(stats: DataFrame, plays: DataFrame) -> DataFrame:
    """Add `date_key` from the latest game_date across all plays of each game, or null if there is none."""
    if "game_date" not in plays.columns:
        return stats.withColumn("date_key", lit(None).cast("int"))
    latest_date = F.max(col("game_date").try_cast("date"))
    return lookup_join(
        stats,
        plays.groupBy("game_id").agg(to_date_key(latest_date).alias("date_key")),
        ["game_id"],
    )


def game_date_keys(plays: DataFrame, *group_columns: str) -> DataFrame:
    """Return each game's `date_key` without computing player statistics. Games with no statistics are excluded."""
    has_stats = reduce(
        operator.or_,
        (is_set(role.flag) & col(role.player).isNotNull() for role in ROLES),
    )
    game_date = col("game_date") if "game_date" in plays.columns else lit(None)
    return (
        drop_null_keys(plays, ["game_id"])
        .groupBy(*group_columns, "game_id")
        .agg(
            to_date_key(F.max(game_date.try_cast("date"))).alias("date_key"),
            bool_or(has_stats).alias("has_line"),
        )
        .filter("has_line")
        .drop("has_line")
    )


def _sum_as_bigint(value: Column) -> Column:
    return clamp(F.sum(zero_if_missing(value)), "bigint")
