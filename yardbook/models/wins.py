"""Win probability model for the team in possession."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from yardbook.models.regression import fit_probability
from yardbook.models.situations import FIELD_POSITION, SECONDS_LEFT, fill_and_clamp_sql
from yardbook.operators.skew import lookup_join

# Bucket into whole minutes and ten-yard zones to bound the number of distinct feature vectors.
_MINUTES_LEFT = f"ceil({SECONDS_LEFT} / 60)"
_ZONE = f"(round({FIELD_POSITION} * 5) / 5)"
_LEAD = f"({fill_and_clamp_sql('score_differential', 0, -35, 35)} / 7)"
# Scale the lead by the standard deviation of future scoring, which grows with the square root of the time left.
_URGENCY = f"sqrt(30 / ({_MINUTES_LEFT} + 2))"

FEATURES = (
    _LEAD,
    f"{_LEAD} * {_URGENCY}",
    f"{_ZONE} * {_URGENCY}",
    f"if(is_home, 0.5, -0.5) * {_MINUTES_LEFT} / 60",
)


def build_win_examples(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return deduplicated feed messages for games with a winner. `won` is 1 if the team in possession won."""
    messages = plays.select(
        "feed_id",
        "game_id",
        "posteam_id",
        "score_differential",
        "game_seconds_remaining",
        "yardline_100",
    )
    home_won = (col("home_score") > col("away_score")).alias("home_won")
    games_with_winner = games.filter(col("home_score") != col("away_score"))
    game_results = games_with_winner.select(
        "game_id", "season", "home_team_id", "away_team_id", home_won
    )
    is_home, is_away = (
        (col("posteam_id") == col(f"{side}_team_id")).eqNullSafe(True)
        for side in ("home", "away")
    )
    won = (is_home == col("home_won")).cast("int")
    return (
        lookup_join(messages, game_results, ["game_id"], "inner")
        .filter(is_home != is_away)
        .select(*messages.columns, "season", is_home.alias("is_home"), won.alias("won"))
        .distinct()
    )


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit the win probability model on the output of `build_win_examples`."""
    return fit_probability(train_df, FEATURES, "won")
