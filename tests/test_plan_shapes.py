"""Test that query plans scale to large data: pruned scans, few shuffles and no per-row Python execution."""

from __future__ import annotations

import re

import pytest

from tests.support import get_executed_plan, settings
from yardbook.operators.player_stats import required_play_columns, player_game_stats
from yardbook.quality import audits
from yardbook.reports import lookups, plays, summaries
from yardbook.reports import queries as reports
from yardbook.scratch import materialize
from yardbook.sources.feeds import DataFolder
from yardbook.warehouse import facts


@pytest.fixture
def data(spark, sample_dir):
    """Yield the sample data with automatic broadcast joins disabled to simulate large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        },
    ):
        yield DataFolder(spark, sample_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_player_game_aggregation_scans_required_columns_once_and_shuffles_once(data):
    plan = get_executed_plan(player_game_stats(data.read_season("plays", 2025)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert sorted(re.findall(r"(\w+):", read_schema)) == sorted(
        [*required_play_columns(), "season"]
    )
    assert len(required_play_columns()) == 13 and "EqualTo(season,2025)" in plan
    assert count_shuffles(plan) == 1 and not re.search("Join|Sort|Python", plan)


def test_yardage_leaders_avoid_global_sort(data):
    plan = get_executed_plan(lookups.yardage_leaders(data.read("stored_player_games")))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


def test_lookups_push_down_filters(data):
    stats_df = data.read("stored_player_games")
    box_score_df = lookups.box_scores(stats_df, data.read("stored_players"), "G1")
    assert "EqualTo(game_id,G1)" in get_executed_plan(box_score_df, final=False)
    assert "LessThanOrEqual(date_key,20230101)" in get_executed_plan(
        lookups.games_between(stats_df, 20220101, 20230101)
    )


def test_team_logs_and_schedule_lookups_push_down_filters(data):
    team_log_plan = get_executed_plan(
        reports.team_stat_log(data.spark, data.root, team_id=7), final=False
    )
    assert (
        "EqualTo(team_id,7)" in team_log_plan
        and "EqualTo(opponent_team_id,7)" in team_log_plan
    )
    schedule_df = reports.schedule_lookup(
        data.spark, data.root, [{"season": 2024, "first": "2024-12-22"}]
    )
    plan = get_executed_plan(schedule_df, final=False)
    assert (
        "EqualTo(season,2024)" in plan
        and "GreaterThanOrEqual(game_date,2024-12-22)" in plan
    )


def test_reconcile_scans_plays_once_and_joins_only_shared_games(data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        audits,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    join_plan = get_executed_plan(
        audits.reconcile(data.read("stored_player_games"), data.read("plays")),
        final=False,
    )
    assert "".join([*plans, join_plan]).count("plays.parquet") == 1
    assert join_plan.index("FullOuter") < join_plan.index("LeftSemi")


def test_position_leaders_apply_window_group_limit_before_shuffle(data):
    leaders_df = lookups.position_leaders(
        *map(data.read, ("stored_player_games", "stored_players", "games"))
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(leaders_df))


@pytest.mark.parametrize(
    "report",
    [
        plays.drive_summaries,
        plays.passer_receiver_pairs,
        plays.situation_cube,
        summaries.frequent_players,
        facts.snap_counts,
        facts.player_teams_and_fumbles,
    ],
)
def test_reports_scan_plays_at_most_once_and_avoid_expensive_operators(data, report):
    plan = get_executed_plan(report(data.read("plays")))
    assert plan.count("plays.parquet") <= 1
    assert not re.search("Window|Python|Cartesian|NestedLoop|SinglePartition", plan)
