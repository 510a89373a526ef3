"""Monte Carlo simulation of division title odds, based on results to date and Elo ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    signum,
    struct,
    when,
    xxhash64,
)

from yardbook.operators.columns import drop_null_keys
from yardbook.operators.skew import lookup_join
from yardbook.reports.elo import INITIAL_RATING, expected_score, final_ratings
from yardbook.scratch import materialize
from yardbook.session import n_tasks

# The standard error of an estimated probability is at most 0.5 / sqrt(trials), here 0.006.
N_TRIALS = 7000
# Target outcomes (a team's win total in one trial) per task. The task count scales with the number of teams.
OUTCOMES_PER_TASK = 400_000
# A lane is a bucket of one division's trials. Assigning several to each task balances the load.
LANES_PER_TASK = 20

_DIVISION_KEY = ["conference", "division"]


def simulate_title_odds(
    games: DataFrame, teams: DataFrame, season: int, week: int, n_trials: int = N_TRIALS
) -> DataFrame:
    """Return each team's regular-season `wins` through `week`, final `expected_wins` and `title_chance`.

    Remaining games are simulated `n_trials` times with ratings fixed as of that week; teams tied on wins
    share the title. Each random draw is a hash of game and trial, so it is the same for both teams and
    deterministic across task retries.
    """
    is_through_week = (col("season") < season) | (
        (col("season") == season) & (col("week") <= week)
    )
    regular_season_games = drop_null_keys(games, ["week"]).filter(
        (col("season") == season) & (col("game_type") == "REG")
    )
    win_intervals = materialize(
        _build_win_intervals(
            regular_season_games, final_ratings(games.filter(is_through_week)), week
        )
    )
    team_records = materialize(
        win_intervals.groupBy("team_id")
        .agg(
            F.sum("won").alias("wins"),
            F.sum(col("won") + col("high") - col("low")).alias("expected_wins"),
        )
        .join(teams.select("team_id", *_DIVISION_KEY), "team_id", "left")
    )

    # Adding a row of wins to date keeps each team in every trial, even if it has no games remaining.
    simulation_inputs = win_intervals.filter(col("high") > col("low")).unionByName(
        team_records.select("team_id", col("wins").alias("won")),
        allowMissingColumns=True,
    )
    title_probabilities = _estimate_title_probabilities(
        simulation_inputs, team_records.select("team_id", *_DIVISION_KEY), n_trials
    )
    return team_records.join(title_probabilities, "team_id", "left").select(
        "team_id",
        *_DIVISION_KEY,
        "wins",
        "expected_wins",
        coalesce("title_chance", lit(0.0)).alias("title_chance"),
    )


def _estimate_title_probabilities(
    simulation_inputs: DataFrame, members: DataFrame, n_trials: int
) -> DataFrame:
    """Estimate the `title_chance` of each team that wins its division in at least one trial.

    The task that simulates a lane also determines its winners, so outcomes are neither shuffled nor materialized.
    """
    division_sizes = members.groupBy(*_DIVISION_KEY).count()
    n_lanes = least(
        ceil(col("count") * n_trials * LANES_PER_TASK / OUTCOMES_PER_TASK),
        lit(n_trials),
    )
    partitioning_columns = {
        "division_no": monotonically_increasing_id(),
        "n_lanes": n_lanes.cast("int"),
    }
    divisions = materialize(division_sizes.withColumns(partitioning_columns))
    n_partitions = max(
        n_tasks(simulation_inputs.sparkSession),
        members.count() * n_trials // OUTCOMES_PER_TASK + 1,
    )

    uniform_draw = shiftrightunsigned(xxhash64("game_id", "trial"), 11) / 2.0**53
    is_simulated_win = (
        (col("low") <= uniform_draw) & (uniform_draw < col("high"))
    ).eqNullSafe(True)
    outcomes = (
        lookup_join(
            simulation_inputs,
            lookup_join(members, divisions, _DIVISION_KEY).select(
                "team_id", *partitioning_columns
            ),
            ["team_id"],
        )
        .withColumn("lane", explode(sequence(lit(1), "n_lanes")))
        .repartition(n_partitions, "division_no", "lane")
        .withColumn("trial", explode(sequence("lane", lit(n_trials), "n_lanes")))
        .groupBy("trial", "division_no", "lane", "team_id")
        .agg(F.sum(col("won") + is_simulated_win.cast("int")).alias("total"))
    )
    division_trial_window = Window.partitionBy("trial", "division_no", "lane")
    division_winners = (
        outcomes.withColumn("most", F.max("total").over(division_trial_window))
        .filter(col("total") == col("most"))
        .withColumn("n_level", count("*").over(division_trial_window))
    )
    return division_winners.groupBy("team_id").agg(
        (F.sum(1 / col("n_level")) / n_trials).alias("title_chance")
    )


def _build_win_intervals(games: DataFrame, ratings: DataFrame, week: int) -> DataFrame:
    """Return one row per game and team: the result (`won`), or the winning interval [`low`, `high`) after `week`."""
    games = games.filter(col("home_team_id") != col("away_team_id"))
    for side in ("home", "away"):
        games = lookup_join(
            games, ratings.toDF(f"{side}_team_id", side), [f"{side}_team_id"]
        ).fillna({side: INITIAL_RATING})
    is_remaining = col("week") > week
    zero = lit(0.0)
    home_win_probability = when(
        is_remaining, expected_score(col("home"), col("away"))
    ).otherwise(zero)
    home_result = when(
        ~is_remaining,
        (signum(col("home_score").cast("bigint") - col("away_score")) + 1) / 2,
    )
    interval_schema = "struct<team_id: bigint, won: double, low: double, high: double>"
    home = struct(
        "home_team_id", coalesce(home_result, zero), zero, home_win_probability
    )
    away = struct(
        "away_team_id",
        coalesce(1 - home_result, zero),
        home_win_probability,
        is_remaining.cast("double"),
    )
    return games.select(
        "game_id", inline(array(home.cast(interval_schema), away.cast(interval_schema)))
    )
