"""Tests that the title odds simulation scales to more teams by adding tasks, with bounded memory per task."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan, create_df
from yardbook.reports import odds
from yardbook.scratch import materialize

GAMES_SCHEMA = (
    "game_id string, season int, week int, game_type string, "
    "home_team_id bigint, away_team_id bigint, home_score int, away_score int"
)
TEAMS_SCHEMA = "team_id bigint, conference string, division string"


def test_outcomes_are_not_materialized_and_odds_are_independent_of_partitioning(
    spark, monkeypatch
):
    games_df = create_df(
        spark,
        GAMES_SCHEMA,
        [(f"G{i}", 2025, 2, "REG", i, (i + 5) % 12, None, None) for i in range(12)],
    )
    division_keys = [("East", None), (None, "East"), ("East", "East")]
    teams_df = create_df(
        spark, TEAMS_SCHEMA, [(i, *division_keys[i % 3]) for i in range(9)]
    )
    materialized_dfs = []
    monkeypatch.setattr(
        odds,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    baseline = (
        odds.simulate_title_odds(games_df, teams_df, 2025, 1, n_trials=500)
        .toPandas()
        .set_index("team_id")
    )
    assert max(df.count() for df in materialized_dfs) == 24
    division_totals = baseline.groupby(["conference", "division"], dropna=False)[
        "title_chance"
    ].sum()
    assert list(division_totals) == pytest.approx([1] * 4)

    monkeypatch.setattr(odds, "OUTCOMES_PER_TASK", 200)
    parallel_df = odds.simulate_title_odds(games_df, teams_df, 2025, 1, n_trials=500)
    assert {
        row.team_id: row.title_chance for row in parallel_df.collect()
    } == pytest.approx(dict(baseline["title_chance"]))
    (n_partitions,) = set(
        re.findall(r"lane#\d+, (\d+)\)", get_executed_plan(parallel_df))
    )
    assert int(n_partitions) >= 12 * 500 / 200
