"""Pass completion probability model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yardbook.functions.numbers import is_set, nan_to_null
from yardbook.models.regression import fit_probability
from yardbook.models.situations import (
    DISTANCE,
    DOWNS,
    FIELD_POSITION,
    fill_and_clamp_sql,
)

_DEPTH = f"({fill_and_clamp_sql('air_yards', 0, -20, 70)} / 10)"

# Model pass depth as a linear spline with knots at the line of scrimmage and at 10 and 20 yards.
FEATURES = (
    _DEPTH,
    *(f"greatest({_DEPTH} - {knot}, 0)" for knot in (0, 1, 2)),
    *DOWNS,
    DISTANCE,
    FIELD_POSITION,
)


def build_pass_examples(plays: DataFrame) -> DataFrame:
    """Return deduplicated feed messages for passes with a known depth and outcome, with a 0/1 `completed` label."""
    is_valid_pass = (
        is_set("pass_attempt")
        & col("complete_pass").isin(0, 1)
        & nan_to_null("air_yards").isNotNull()
    )
    completed = col("complete_pass").cast("int").alias("completed")
    situation_cols = ("air_yards", "down", "ydstogo", "yardline_100")
    return (
        plays.filter(is_valid_pass)
        .select("feed_id", "season", *situation_cols, completed)
        .distinct()
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the completion probability model on the output of `build_pass_examples`."""
    return fit_probability(train_df, FEATURES, "completed")
