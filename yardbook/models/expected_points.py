"""Expected points and expected points added (Carter and Machol, "Operations Research on Football", 1971).

A situation's expected points (EP) is the expected value of the game's next score, counting opponent
scores as negative. A play's expected points added (EPA) is the points scored, or the EP of the
resulting situation for a non-scoring play, minus the EP before the play.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    struct,
    when,
)

from yardbook.models.regression import fit_mean, predict
from yardbook.models.situations import DISTANCE, DOWNS, FIELD_POSITION, SECONDS_LEFT
from yardbook.operators import running
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import filter_played_games
from yardbook.operators.player_stats import ROLES, expand_roles, value_for_role
from yardbook.operators.plays import get_latest_plays
from yardbook.scratch import materialize

SITUATION_COLUMNS = ("down", "ydstogo", "yardline_100", "game_seconds_remaining")
# A touchdown plus a two-point conversion. A larger change between snaps indicates a gap in the feed.
MAX_POINTS_PER_SCORE = 8

_LATE_GAME_FACTOR = f"greatest(1 - {SECONDS_LEFT} / 300, 0)"
FEATURES = (
    *DOWNS,
    DISTANCE,
    FIELD_POSITION,
    f"pow({FIELD_POSITION}, 2)",
    f"pow({FIELD_POSITION}, 3)",
    f"if(down <=> 4, {FIELD_POSITION}, 0)",
    _LATE_GAME_FACTOR,
    f"{_LATE_GAME_FACTOR} * {FIELD_POSITION}",
)


def build_snap_examples(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the latest version of each snap, with its outcome from the offense's perspective.

    Only plays that have a down and belong to a played game are included.

    `points` is the change in score differential up to the next snap or the final score, so a
    touchdown includes its extra point. `next_score` is the first nonzero change from this snap
    onward, or 0. `following` is the next snap's situation, and `side` is 1 for home and -1 for away.

    A change too large for a single score indicates a gap in the feed. The missing outcomes are
    unknown, so `points` is null on the snap before the gap, and `next_score` is null on every snap
    whose next score falls in the gap.
    """
    role_cols = [name for role in ROLES for name in (role.flag, role.player)]
    latest_plays = get_latest_plays(
        plays, ["posteam_id", "score_differential", *SITUATION_COLUMNS, *role_cols]
    )
    offense_team = col("posteam_id")
    side = when(offense_team == col("home_team_id"), 1).when(
        offense_team == col("away_team_id"), -1
    )
    plays_with_lead = latest_plays.join(filter_played_games(games), "game_id").select(
        "game_id",
        "play_no",
        "season",
        *SITUATION_COLUMNS,
        *role_cols,
        side.alias("side"),
        (side * col("score_differential").cast("bigint")).alias("home_lead"),
        (col("home_score").cast("bigint") - col("away_score")).alias("final_lead"),
    )

    def with_lookahead(
        df: DataFrame, output_col: str, aggregate: running.RunningAggregate
    ) -> DataFrame:
        weights = drop_null_keys(plays, ["game_id"])
        return running.with_running_aggregates(
            df,
            ["game_id"],
            [desc("play_no")],
            {output_col: aggregate},
            weigh_by=weights,
        )

    next_snap = running.previous_values(
        struct(*SITUATION_COLUMNS, "side", "home_lead"), 1
    )
    with_next_snap = (
        with_lookahead(
            drop_null_keys(plays_with_lead, ["down", "home_lead"]),
            "following",
            next_snap,
        )
        .withColumn("following", get("following", 0))
        .withColumn(
            "swing", coalesce("following.home_lead", "final_lead") - col("home_lead")
        )
    )
    with_next_score = with_lookahead(
        with_next_snap,
        "next_swing",
        running.last_non_null(when(col("swing") != 0, col("swing"))),
    )
    outcome_cols = {
        "points": _offense_score_change(col("swing")),
        "next_score": _offense_score_change(coalesce("next_swing", lit(0))),
    }
    return materialize(
        with_next_score.withColumns(outcome_cols).drop(
            "home_lead", "final_lead", "swing", "next_swing"
        )
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the expected points model on the output of `build_snap_examples`, skipping rows with a null `next_score`."""
    return fit_mean(drop_null_keys(train_df, ["next_score"]), FEATURES, "next_score")


def with_points_added(model: PipelineModel, snaps: DataFrame) -> DataFrame:
    """Add `expected_points` and `points_added` to the output of `build_snap_examples`.

    `points_added` is null on the snap before a gap in the feed.
    """
    next_situations = predict(model, snaps, "expected_points").select(
        struct("*").alias("snap"), "following.*"
    )
    next_snap_ep = when(
        col("side").isNotNull(), col("worth") * col("side") * col("snap.side")
    ).otherwise(0)
    ep_after = when(col("snap.points") == 0, next_snap_ep).otherwise(col("snap.points"))
    epa = ep_after - col("snap.expected_points")
    return predict(model, next_situations, "worth").select(
        "snap.*", epa.alias("points_added")
    )


def aggregate_player_points_added(snaps_with_epa: DataFrame) -> DataFrame:
    """Aggregate EPA by season, player and role. A completion is credited to both the passer and the receiver.

    `n_plays` counts plays with an EPA, and `n_unvalued` counts those without one because they precede a feed gap.
    """
    return (
        drop_null_keys(expand_roles(snaps_with_epa), ["player_id"])
        .groupBy(
            "season",
            "player_id",
            value_for_role(ROLES, (lit(role.name) for role in ROLES)).alias("role"),
        )
        .agg(
            count("points_added").alias("n_plays"),
            count_if(col("points_added").isNull()).alias("n_unvalued"),
            coalesce(F.sum("points_added"), lit(0.0)).alias("points_added"),
            avg("points_added").alias("points_added_per_play"),
            avg((col("points_added") > 0).cast("int")).alias("success_rate"),
        )
    )


def _offense_score_change(home_lead_change: Column) -> Column:
    return when(
        F.abs(home_lead_change) <= MAX_POINTS_PER_SCORE, col("side") * home_lead_change
    )
