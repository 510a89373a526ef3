"""Entry points that run the models on a data directory.

Each supervised model is saved as a new version under `model_path`, or in a scratch directory by default.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yardbook.functions.dates import to_utc
from yardbook.models import (
    availability,
    completions,
    expected_points,
    forecasts,
    profiles,
    wins,
)
from yardbook.models.regression import predict
from yardbook.models.store import save_model
from yardbook.plans.transform import CURRENT_SEASON
from yardbook.scratch import materialize, new_folder
from yardbook.sources.feeds import DataFolder, read_dataset

log = logging.getLogger(__name__)

LAST_OFF_SEASON = datetime(2025, 7, 1, tzinfo=timezone.utc)


def completion_probability(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the completion probability of each pass in `season`, training on earlier seasons."""
    passes = completions.build_pass_examples(read_dataset(spark, data_dir, "plays"))
    model = _save_and_return_model(
        spark, completions.fit(passes.filter(col("season") < season)), model_path
    )
    predictions = predict(model, passes.filter(col("season") == season), "probability")
    return predictions.select("feed_id", "completed", "probability")


def win_probability(
    spark: SparkSession,
    data_dir: str,
    season: int = CURRENT_SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the offense's win probability at each play in `season`, training on earlier seasons."""
    data = DataFolder(spark, data_dir)
    plays = wins.build_win_examples(data.read("plays"), data.read("games"))
    model = _save_and_return_model(
        spark, wins.fit(plays.filter(col("season") < season)), model_path
    )
    predictions = predict(model, plays.filter(col("season") == season), "probability")
    return predictions.select("feed_id", "game_id", "won", "probability")


def forecast_player_yards(
    spark: SparkSession,
    data_dir: str,
    from_date_key: int = 20240701,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast rushing plus receiving yards for games on or after `from_date_key`, training on earlier games."""
    games = materialize(
        forecasts.build_history_features(
            read_dataset(spark, data_dir, "stored_player_games")
        )
    )
    model = _save_and_return_model(
        spark, forecasts.fit(games.filter(col("date_key") < from_date_key)), model_path
    )
    predictions = forecasts.with_forecast(
        model, games.filter(col("date_key") >= from_date_key)
    )
    return predictions.select("game_id", "player_id", "n_history", "yards", "forecast")


def injury_availability(
    spark: SparkSession,
    data_dir: str,
    from_time: datetime = LAST_OFF_SEASON,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that a player plays within a week of an injury report.

    Trains on reports before `from_time` and scores the rest.
    """
    data = DataFolder(spark, data_dir)
    examples = materialize(
        availability.build_availability_examples(
            data.read("injuries"), data.read("plays")
        )
    )
    is_training = col("reported_at") < lit(to_utc(from_time))
    model = _save_and_return_model(
        spark, availability.fit(examples.filter(is_training)), model_path
    )
    predictions = predict(model, examples.filter(~is_training), "probability")
    return predictions.select("player_id", "reported_at", "played", "probability")


def expected_points_added(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute expected points added (EPA) by season, player and role."""
    data = DataFolder(spark, data_dir)
    snaps = expected_points.build_snap_examples(data.read("plays"), data.read("games"))
    if n_unlabelled := snaps.filter(col("next_score").isNull()).count():
        log.warning(
            "%d snaps lead up to a hole in the feed and are not learned from",
            n_unlabelled,
        )
    model = _save_and_return_model(spark, expected_points.fit(snaps), model_path)
    return expected_points.aggregate_player_points_added(
        expected_points.with_points_added(model, snaps)
    )


def similar_players(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the k players most similar to each player by per-game production."""
    return profiles.find_similar_players(
        read_dataset(spark, data_dir, "stored_player_games"), k
    )


def player_style_clusters(
    spark: SparkSession, data_dir: str, n_styles: int = 5
) -> DataFrame:
    """Cluster players into usage styles by their passes, carries and catches per game."""
    return profiles.cluster_player_styles(
        read_dataset(spark, data_dir, "stored_player_games"), n_styles
    )


def _save_and_return_model(
    spark: SparkSession, model: PipelineModel, path: str | None
) -> PipelineModel:
    version_path = save_model(spark, model, path or new_folder(spark, "model"))
    log.info("saved the model at %s", version_path)
    return model
