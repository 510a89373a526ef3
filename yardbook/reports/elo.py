"""Week-by-week Elo ratings.

Weeks must be processed in order, each as one distributed step over one row per team. A step reads the
ratings only once, so several weeks are chained into one query plan before the ratings are materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    signum,
    struct,
    when,
)

from yardbook.operators.columns import drop_null_keys
from yardbook.operators.games import explode_game_teams
from yardbook.operators.rows import union_by_name
from yardbook.operators.skew import lookup_join
from yardbook.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# The rating difference at which the stronger team's expected score is ten times the weaker team's.
ELO_SCALE = 400.0
WEEKS_PER_PLAN = 4

_WEEK_KEY = ["season", "week"]
_MATCHUP_KEY = ["team_id", "opponent_team_id"]
_RATING_CHANGE_SCHEMA = (
    "struct<season: int, week: int, rating_before: double, rating_after: double>"
)


def expected_score(rating: Column, opponent_rating: Column) -> Column:
    """Return the Elo expected score: the team's win probability, counting a tie as half a win."""
    return 1 / (1 + F.pow(10.0, (opponent_rating - rating) / ELO_SCALE))


def elo_ratings(games: DataFrame) -> DataFrame:
    """Return each team's rating before and after each week it played. Ratings carry over between seasons."""
    rating_changes = union_by_name(_iter_rating_checkpoints(games)).select(
        "team_id", inline("moves")
    )
    return rating_changes.select(*_WEEK_KEY, "team_id", "rating_before", "rating_after")


def final_ratings(games: DataFrame) -> DataFrame:
    """Return the final `rating` of each team that played in the given games."""
    *_, last_checkpoint = _iter_rating_checkpoints(games)
    return last_checkpoint.select("team_id", "rating")


def _iter_rating_checkpoints(games: DataFrame) -> Iterator[DataFrame]:
    """Yield the initial ratings, then each team's `rating` and rating changes (`moves`) per batch of weeks."""
    matchups = (
        explode_game_teams(drop_null_keys(games, _WEEK_KEY))
        .groupBy(*_WEEK_KEY, *_MATCHUP_KEY)
        .agg(
            count("*").alias("n_games"),
            F.sum((signum("margin") + 1) / 2).alias("score"),
        )
    )
    # Cluster by week so that a filter on one week skips the other weeks' files.
    matchups = materialize(
        matchups.repartitionByRange(*_WEEK_KEY, *_MATCHUP_KEY).sortWithinPartitions(
            *_WEEK_KEY
        )
    )
    empty_changes = array().cast(f"array<{_RATING_CHANGE_SCHEMA}>")
    ratings = (
        matchups.select("team_id")
        .distinct()
        .withColumns({"rating": lit(INITIAL_RATING), "moves": empty_changes})
    )
    yield ratings
    for week_batch in batched(
        sorted(matchups.select(*_WEEK_KEY).distinct().collect()), WEEKS_PER_PLAN
    ):
        ratings = ratings.withColumn("moves", empty_changes)
        for season, week in week_batch:
            ratings = _update_ratings_for_week(
                ratings,
                matchups.filter((col("season") == season) & (col("week") == week)),
            )
        ratings = materialize(ratings)
        yield ratings


def _update_ratings_for_week(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one week's Elo updates, reading the opponent's rating from a two-row window per matchup."""
    matchup_window = Window.partitionBy(
        least(*_MATCHUP_KEY), greatest(*_MATCHUP_KEY)
    ).orderBy("team_id")
    opponent_rating = coalesce(
        lag("rating").over(matchup_window), lead("rating").over(matchup_window)
    )
    rating_delta = K_FACTOR * (
        col("score") - col("n_games") * expected_score(col("rating"), opponent_rating)
    )
    updated_ratings = (
        lookup_join(ratings, matchups, ["team_id"])
        .withColumn("gain", rating_delta)
        .groupBy("team_id", "rating", "moves", *_WEEK_KEY)
        .agg((col("rating") + F.sum("gain")).alias("after"))
    )
    rating_changes = array_append(
        "moves", struct(*_WEEK_KEY, "rating", "after").cast(_RATING_CHANGE_SCHEMA)
    )
    return updated_ratings.select(
        "team_id",
        coalesce("after", "rating").alias("rating"),
        when(col("after").isNull(), col("moves"))
        .otherwise(rating_changes)
        .alias("moves"),
    )
