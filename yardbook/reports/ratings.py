"""Iterative graph ratings, where each team's or player's rating depends on those of its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from yardbook.functions.numbers import is_set
from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import explode_game_teams
from yardbook.operators.graph import propagate
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize


def team_strength(games: DataFrame, iterations: int = 20) -> DataFrame:
    """Rate each team per season by point margin, adjusted for opponent strength.

    A rating is the sum of (margin + opponent rating) over the team's games, divided by (n_games + 1).
    The extra game shrinks ratings based on few games toward 0 and makes the iteration converge.
    """
    matchups = materialize(
        explode_game_teams(drop_null_keys(games, ["season"]))
        .groupBy(
            struct("season", "team_id").alias("target"),
            struct("season", col("opponent_team_id").alias("team_id")).alias("source"),
        )
        .agg(count("*").alias("meetings"), F.sum("margin").alias("margin"))
    )
    team_stats = matchups.groupBy("target").agg(
        F.sum("meetings").alias("n_games"),
        (F.sum("margin") / F.sum("meetings")).alias("mean_margin"),
    )
    divisor = col("n_games") + 1
    edges = lookup_join(matchups, team_stats, ["target"]).withColumns(
        {"weight": col("meetings") / divisor, "bias": col("margin") / divisor}
    )
    ratings = team_stats.withColumnRenamed("target", "node").join(
        propagate(edges, 0.0, iterations), "node"
    )
    return ratings.select(
        "node.*", "n_games", "mean_margin", col("value").alias("rating")
    )


def passing_network_rank(
    plays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the undirected graph of completed passes. The mean score is 1."""
    passer = col("passer_player_id")
    receiver = col("receiver_player_id")
    bidirectional_edges = [
        struct(src.alias("source"), dst.alias("target"))
        for src, dst in ((passer, receiver), (receiver, passer))
    ]
    pass_counts = materialize(
        plays.filter(is_set("complete_pass") & (passer != receiver))
        .select(inline(array(*bidirectional_edges)))
        .groupBy("source", "target")
        .agg(count("*").alias("passes"))
    )
    degrees = pass_counts.groupBy("source").agg(
        count("*").alias("n_partners"), F.sum("passes").alias("all_passes")
    )
    edges = lookup_join(pass_counts, degrees, ["source"]).withColumns(
        {"weight": damping * col("passes") / col("all_passes"), "bias": lit(0.0)}
    )
    scores = propagate(edges, 1.0, iterations, constant=1 - damping)
    return (
        degrees.withColumnRenamed("source", "node")
        .join(scores, "node")
        .withColumnsRenamed(
            {"node": "player_id", "all_passes": "weight", "value": "score"}
        )
    )
