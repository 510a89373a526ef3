"""Player similarity search and clustering based on per-game averages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, lit, stddev_pop

from yardbook.operators.neighbours import nearest_neighbours
from yardbook.scratch import materialize

MIN_GAMES = 3
PRODUCTION_MEASURES = (
    "pass_yards",
    "rush_yards",
    "rec_yards",
    "pass_attempts",
    "rush_attempts",
    "receptions",
)
USAGE_MEASURES = {
    "passes": "pass_attempts",
    "carries": "rush_attempts",
    "catches": "receptions",
}


def per_game_means(player_games: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Average each measure per player, treating nulls as 0, for players with at least `MIN_GAMES` games."""
    mean_exprs = (
        avg(coalesce(measure, lit(0))).alias(name) for name, measure in measures.items()
    )
    player_means = player_games.groupBy("player_id").agg(
        count("*").alias("n_games"), *mean_exprs
    )
    return player_means.filter(col("n_games") >= MIN_GAMES).drop("n_games")


def find_similar_players(player_games: DataFrame, k: int = 5) -> DataFrame:
    """Find each player's exact k nearest neighbours by per-game production."""
    profiles = per_game_means(
        player_games, {name: name for name in PRODUCTION_MEASURES}
    )
    vectors = profiles.select(
        col("player_id").alias("id"), array(*PRODUCTION_MEASURES).alias("vector")
    )
    return nearest_neighbours(vectors, k).withColumnsRenamed(
        {"id": "player_id", "neighbour": "similar_player_id"}
    )


def cluster_player_styles(player_games: DataFrame, n_styles: int = 5) -> DataFrame:
    """Return each player's usage and k-means `cluster`, fitted on passes, carries and catches scaled to unit variance."""
    usage = materialize(per_game_means(player_games, USAGE_MEASURES))
    stddevs = usage.select(
        *(stddev_pop(name).alias(name) for name in USAGE_MEASURES)
    ).first()
    if not any(stddevs):
        return usage.withColumn("cluster", lit(0))
    scaled = usage.withColumn(
        "features",
        array_to_vector(
            array(*(col(name) / (stddevs[name] or 1) for name in USAGE_MEASURES))
        ),
    )
    # Use tol=0: after scaling, one extreme outlier can shrink all other distances below any fixed tolerance.
    model = KMeans(
        k=n_styles, predictionCol="cluster", initSteps=4, maxIter=30, tol=0.0, seed=0
    ).fit(scaled)
    return model.transform(scaled).drop("features")
