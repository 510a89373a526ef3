"""Tests for reports and audits using small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import bag, create_df, utc
from yardbook.quality import audits
from yardbook.quality import plays as play_checks
from yardbook.reports import careers, injuries, lookups, odds, plays, teams
from yardbook.sources import schemas
from yardbook.warehouse import dimensions, facts
from yardbook.warehouse.tables import (
    DIM_GAME,
    DIM_PLAYER,
    DIM_TEAM,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    FACT_TEAM_GAME,
    MEASURES,
)

GAMES_SCHEMA = """game_id string, season int, week int, game_type string, game_date date,
    home_team_id bigint, away_team_id bigint, home_score int, away_score int"""
RESULT_COLUMNS = "home_team_id away_team_id home_score away_score"


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that fills unlisted columns from `defaults`, or with null if there is none."""

    def build_df(schema, columns: str, rows: list[tuple], **defaults):
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        return create_df(
            spark, schema if isinstance(schema, str) else schema.schema(), records
        )

    return build_df


def feed(spark, rows: list[dict], **defaults):
    """Create a plays DataFrame for one game, numbering the plays in input order."""
    records = [
        {"game_id": "G", "feed_id": i, "play_no": i, **defaults, **row}
        for i, row in enumerate(rows, 1)
    ]
    return create_df(spark, schemas.PLAYS_SCHEMA, records)


def test_milestone_crossed_twice_is_counted_once(spark):
    passes = [{"passing_yards": yards} for yards in (990, 10, -5, math.nan, 20, 2000)]
    plays_df = feed(
        spark, passes, pass_attempt=1, passer_player_id="a", played_at=utc(2025, 1, 1)
    )
    milestones = bag(
        careers.passing_milestones(plays_df), "milestone", "attempt_no", "career_yards"
    )
    assert milestones == bag([(1000, 2, 1000), (3000, 6, 3015)])


def test_teams_tied_on_record_and_point_differential_share_rank(table):
    results = [
        (1, 5, 10, 3, "REG"),
        (2, 5, 7, 0, "REG"),
        (3, 5, 4, 3, "REG"),
        (4, 5, 0, 0, "REG"),
    ]
    results.append((5, 1, 9, 0, "POST"))
    teams_df = table(
        DIM_TEAM, "team_id", [(1,), (2,), (3,), (4,)], conference="C", division="D"
    )
    standings_df = teams.division_standings(
        table(GAMES_SCHEMA, f"{RESULT_COLUMNS} game_type", results, season=2024),
        teams_df,
    )
    assert bag(standings_df, "team_id", "win_pct", "point_diff", "place") == bag(
        [
            (1, 1.0, 7, 1),
            (2, 1.0, 7, 1),
            (3, 1.0, 1, 3),
            (4, 0.5, 0, 4),
            (5, 0.125, -15, 1),
        ]
    )


def test_ties_share_rank_in_position_leaders_but_not_yardage_leaders(table):
    yards = [("a", None, 90), ("b", 0, 50), ("c", 0, 50), ("d", 1, 0)]
    stats_df = table(
        FACT_PLAYER_GAME, "player_id pass_yards rush_yards", yards, game_id="G"
    )
    games_df = table(GAMES_SCHEMA, "game_id season", [("G", 2024)])
    players_df = table(DIM_PLAYER, "player_id", [])
    assert bag(
        lookups.position_leaders(stats_df, players_df, games_df, places=2),
        "position",
        "place",
        "player_id",
    ) == bag([("UNK", 1, "a"), ("UNK", 2, "b"), ("UNK", 2, "c")])
    assert bag(lookups.yardage_leaders(stats_df), "place", "player_id") == bag(
        enumerate("dbca", 1)
    )


def test_status_at_kickoff_uses_inclusive_168_hour_lookback(spark, table):
    kickoff = utc(2025, 1, 8, 12)
    times = {
        "a": utc(2025, 1, 1, 12),
        "b": utc(2025, 1, 1, 11, 59, 59, 999_999),
        "c": kickoff,
        "d": utc(2025, 1, 9),
    }
    reports_df = table(
        schemas.INJURIES_SCHEMA,
        "player_id reported_at",
        list(times.items()),
        status="Out",
    )
    plays_df = feed(
        spark,
        [{"rusher_player_id": player_id} for player_id in times],
        played_at=kickoff,
    )
    statuses = bag(
        injuries.status_at_kickoff(plays_df, reports_df), "player_id", "status"
    )
    assert statuses == bag([("a", "Out"), ("b", None), ("c", "Out"), ("d", None)])


def test_drive_outcome_precedence_is_touchdown_then_turnover_then_final_kick(spark):
    drives = [
        [{"interception": 1}, {"rush_touchdown": 1}, {"play_type": "punt"}],
        [{"fumble_lost": 1}, {"play_type": "field_goal"}],
        [{"pass_touchdown": 2}, {"play_type": "punt"}],
        [{"play_type": "punt"}, {"play_type": "no_play"}],
    ]
    plays_df = feed(
        spark,
        [{"drive": i, **play} for i, drive in enumerate(drives) for play in drive],
    )
    outcomes = bag(plays.drive_summaries(plays_df), "drive", "outcome")
    assert outcomes == bag(enumerate(["touchdown", "turnover", "punt", "other"]))


def test_quarantine_reasons_follow_rule_order(spark):
    invalid_play = {
        "game_id": None,
        "pass_attempt": 1,
        "rush_attempt": 1,
        "complete_pass": 2,
        "passing_yards": 100,
    }
    sack = {
        "pass_attempt": 1,
        "passer_player_id": "a",
        "passing_yards": math.nan,
        "rushing_yards": -99,
    }
    plays_df = feed(spark, [invalid_play, sack, {"rush_attempt": math.nan}])
    assert bag(plays_df.select("feed_id", play_checks.violated_rules())) == bag(
        [
            (1, "no_game,bad_flag,no_player,no_yards,yards_range,pass_and_rush"),
            (2, ""),
            (3, "bad_flag"),
        ]
    )


def test_reconcile_classifies_mismatches_for_games_in_both_sources(spark, table):
    carries = [
        ("G", "same", 5),
        ("G", "other", 5),
        ("G", "new", 3),
        ("unstored", "x", 1),
    ]
    plays_df = table(
        schemas.PLAYS_SCHEMA,
        "game_id rusher_player_id rushing_yards",
        carries,
        rush_attempt=1,
    )
    stat_lines = [
        ("G", "same", 5, 0),
        ("G", "other", 9, None),
        ("G", "gone", 2, 0),
        ("unplayed", "x", 1, 0),
    ]
    default_measures = dict.fromkeys(MEASURES, 0) | {"rush_attempts": 1}
    stored_df = table(
        FACT_PLAYER_GAME,
        "game_id player_id rush_yards pass_tds",
        stat_lines,
        **default_measures,
    )
    assert bag(audits.reconcile(stored_df, plays_df).drop("game_id")) == bag(
        [
            ("other", "differs", "pass_tds,rush_yards", -4),
            ("new", "only_plays", None, 3),
            ("gone", "only_stored", None, -2),
        ]
    )


def test_builds_team_stat_log_from_team_game_facts(spark, table):
    schedule = [
        ("G", date(2024, 11, 3), 1, 2, 7, 7),
        ("A", None, 2, 1, 3, 0),
        ("H", date(2023, 11, 5), 1, 3, 6, 0),
    ]
    play_rows = [
        {
            "posteam_id": 1,
            "pass_attempt": 1,
            "passing_yards": 30,
            "rushing_yards": 99,
            "play_seconds": 8,
        },
        {
            "posteam_id": 2,
            "rush_attempt": 1,
            "rushing_yards": -4,
            "interception": 1,
            "fumble_lost": 1,
        },
    ]
    facts_df = facts.team_game_facts(
        table(GAMES_SCHEMA, f"game_id game_date {RESULT_COLUMNS}", schedule),
        feed(spark, play_rows),
    )
    log_df = teams.build_stat_log(FACT_TEAM_GAME.typed(facts_df), team_id=1)
    assert bag(
        log_df,
        "game_no",
        "game_id",
        "win_flag",
        "total_yards",
        "turnovers",
        "yards_allowed",
        "takeaways",
    ) == bag(
        [
            (1, "H", 1, None, None, None, None),
            (2, "G", 0, 30, 0, -4, 1),
            (3, "A", 0, None, None, None, None),
        ]
    )


def test_player_profile_uses_latest_valid_value_per_column(table):
    rows = [(9, 2023, 70, 200, 1), (2, 2024, 72, 0, 2), (3, 2024, math.nan, None, None)]
    rosters_df = table(
        schemas.ROSTERS_SCHEMA,
        "row_id season height_in weight_lb team_id",
        rows,
        player_id="a",
    )
    assert bag(dimensions.build_player_profiles(rosters_df)) == bag(
        [("a", 183, 91, 2, 2024)]
    )


def test_find_games_uses_inclusive_date_range_and_keeps_unmatched_teams(table):
    game_dates = [
        ("A", date(2024, 12, 21)),
        ("B", date(2024, 12, 22)),
        ("C", date(2025, 1, 5)),
        ("D", None),
    ]
    games_df = table(
        DIM_GAME,
        "game_id game_date",
        game_dates,
        season=2024,
        home_team_id=1,
        away_team_id=9,
    )
    teams_df = table(DIM_TEAM, "team_id team_name", [(1, "Owls")])
    result_df = lookups.find_games(
        games_df, teams_df, first="2024-12-22", last=date(2025, 1, 5)
    )
    assert bag(result_df, "game_id", "home_team_name", "away_team_name") == bag(
        [("B", "Owls", None), ("C", "Owls", None)]
    )
    assert [
        lookups.find_games(games_df, teams_df, season).count()
        for season in (2023, 2024)
    ] == [0, 4]


def test_injury_impact_uses_weeks_without_reports_as_baseline(table):
    games_df = table(
        GAMES_SCHEMA,
        "game_id week",
        [("A", 1), ("B", 1), ("C", 2), ("D", 3), ("E", 3)],
        season=2024,
    )
    yards = [
        ("A", "a", 10),
        ("B", "a", 20),
        ("C", "a", 90),
        ("D", "a", 8),
        ("E", "a", None),
        ("D", "b", 50),
    ]
    stats_df = table(FACT_PLAYER_GAME, "game_id player_id rec_yards", yards)
    report_rows = [
        ("a", 3, " Knee"),
        ("a", 3, "KNEE"),
        ("a", 4, "knee"),
        ("a", 4, None),
        ("b", 3, "knee"),
    ]
    reports_df = table(
        FACT_PLAYER_INJURY,
        "player_id week injury_type",
        report_rows,
        season=2024,
        status="Out",
    )
    assert bag(injuries.compute_injury_impact(reports_df, stats_df, games_df)) == bag(
        [("knee", "out", 2, 1, 4.0, 40.0), (None, "out", 1, 0, None, None)]
    )


def test_title_odds_simulate_remaining_games(table):
    schedule = [
        ("A", 1, 1, 2, 7, 0),
        ("B", 1, 3, 4, 3, 3),
        ("C", 2, 2, 1, 50, 0),
        ("D", 1, 5, 6, None, None),
    ]
    games_df = table(
        GAMES_SCHEMA,
        f"game_id week {RESULT_COLUMNS}",
        schedule,
        season=2025,
        game_type="REG",
    )
    teams_df = table(DIM_TEAM, "team_id division", [(1, "X"), (2, "X"), (6, "Y")])
    actual = {
        row.team_id: row[3:]
        for row in odds.simulate_title_odds(games_df, teams_df, 2025, 1).collect()
    }
    win_prob = 1 / (1 + 10 ** (-20 / 400))
    assert actual[1][:2] == pytest.approx((1, 1 + win_prob)) and actual[1][2] + actual[
        2
    ][2] == pytest.approx(1)
    assert actual[2][2] == pytest.approx((1 - win_prob) / 2, abs=0.01)
    assert [actual[team_id] for team_id in (3, 4, 5, 6)] == [
        (0.5, 0.5, 0.5),
        (0.5, 0.5, 0.5),
        (0, 0, 0),
        (0, 0, 1),
    ]
