"""Forecast a player's rushing plus receiving yards in a game from their earlier games.

The model predicts the residual from the player's historical mean. It shrinks toward the league
average when the history is short, and adjusts for recent form and the number of touches.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from yardbook.functions.numbers import add_counts
from yardbook.models.regression import fit_mean, predict
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.skew import lookup_join

RECENT_GAME_DAYS = 4

FEATURES = (
    "1 / (n_history + 1)",
    "mean_yards / (n_history + 1)",
    "mean_touches / (n_history + 1)",
    "recent_yards - mean_yards",
)


def build_history_features(player_games: DataFrame) -> DataFrame:
    """Build features for each player-game row using only that player's games on earlier dates.

    Rows with no date or no earlier games are dropped. Stats are pre-aggregated by player and date,
    so a window partition has at most one row per game day.
    """
    player_date_keys = ["player_id", "date_key"]
    games = drop_null_keys(player_games, ["date_key"]).withColumn(
        "yards", add_counts("rush_yards", "rec_yards")
    )
    daily_totals = games.groupBy(*player_date_keys).agg(
        count("*").alias("n"),
        F.sum("yards").alias("yards"),
        F.sum(add_counts("rush_attempts", "receptions")).alias("touches"),
    )
    player_window = Window.partitionBy("player_id").orderBy("date_key")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = player_window.rowsBetween(-RECENT_GAME_DAYS, -1)
    history_features = daily_totals.select(
        *player_date_keys,
        F.sum("n").over(history_window).alias("n_history"),
        (F.sum("yards").over(history_window) / F.sum("n").over(history_window)).alias(
            "mean_yards"
        ),
        (F.sum("touches").over(history_window) / F.sum("n").over(history_window)).alias(
            "mean_touches"
        ),
        (F.sum("yards").over(recent_window) / F.sum("n").over(recent_window)).alias(
            "recent_yards"
        ),
    )
    return lookup_join(
        games.select("game_id", *player_date_keys, "yards"),
        drop_null_keys(history_features, ["n_history"]),
        player_date_keys,
        "inner",
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the residual from `mean_yards` on the output of `build_history_features`.

    The returned pipeline adds the mean back, so its `prediction` is the forecast in yards.
    """
    residual_model = fit_mean(
        train_df.withColumn("departure", col("yards") - col("mean_yards")),
        FEATURES,
        "departure",
    )
    add_mean_sql = "SELECT * EXCEPT (prediction), mean_yards + prediction AS prediction FROM __THIS__"
    return PipelineModel(
        [*residual_model.stages, SQLTransformer(statement=add_mean_sql)]
    )


def with_forecast(model: PipelineModel, games: DataFrame) -> DataFrame:
    """Add a `forecast` column to the output of `build_history_features`."""
    return predict(model, games, "forecast")
