"""Predict whether a recently active player plays within a week of an injury report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, explode, sequence, split, unix_micros

from yardbook.functions.dates import micros, period_index
from yardbook.functions.text import normalize_label
from yardbook.models.regression import fit_probability
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.skew import lookup_join

WEEK = timedelta(hours=168)
WEEKS_BACK = 2

FEATURES = (
    *(
        f"startswith(status, '{status}') <=> true"
        for status in ("out", "doubtful", "questionable")
    ),
    *(f"practice_status <=> '{practice}'" for practice in ("absent", "limited")),
)


def build_availability_examples(reports: DataFrame, plays: DataFrame) -> DataFrame:
    """Build one example per player and report time, for players who appeared in the preceding two weeks.

    The `played` label is 1 if the player appears in the week after the report.

    An interval of at least a week contains an appearance if and only if it contains the first or
    last appearance of some calendar week. Each report can therefore be joined to four weekly
    aggregates instead of to individual plays.
    """
    weekly_appearances = (
        drop_null_keys(plays, ["played_at"])
        .select(
            period_index("played_at", WEEK).alias("week_no"),
            "played_at",
            "offense_players",
        )
        .withColumn("player_id", explode(split("offense_players", ";")))
        .groupBy("player_id", "week_no")
        .agg(F.min("played_at").alias("first_at"), F.max("played_at").alias("last_at"))
    )
    report_keys = ["player_id", "reported_at"]
    status_cols = ["status", "practice_status"]
    week_no = period_index("reported_at", WEEK)
    report_weeks = (
        drop_null_keys(reports, report_keys)
        .groupBy(*report_keys)
        .agg(*(F.min(normalize_label(name)).alias(name) for name in status_cols))
        .withColumn("week_no", explode(sequence(week_no - WEEKS_BACK, week_no + 1)))
    )

    def has_appearance_between(from_micros: int, to_micros: int) -> Column:
        first_offset, last_offset = (
            unix_micros(name) - unix_micros("reported_at")
            for name in ("first_at", "last_at")
        )
        return bool_or(
            first_offset.between(from_micros, to_micros)
            | last_offset.between(from_micros, to_micros)
        )

    return (
        lookup_join(report_weeks, weekly_appearances, ["player_id", "week_no"], "inner")
        .groupBy(*report_keys, *status_cols)
        .agg(
            has_appearance_between(-micros(WEEKS_BACK * WEEK), 0).alias("in_use"),
            has_appearance_between(1, micros(WEEK)).cast("int").alias("played"),
        )
        .filter("in_use")
        .drop("in_use")
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the availability model on the output of `build_availability_examples`."""
    return fit_probability(train_df, FEATURES, "played")
