"""Test the aggregation of plays into player-game stats."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import bag, create_df
from yardbook.errors import MissingColumnsError
from yardbook.operators.player_stats import (
    ROLES,
    combine_role_stats,
    player_game_stats,
    aggregate_role_stats,
    with_date_key,
    with_total_touchdowns,
)

PLAYS_SCHEMA = """
    game_id string, pass_attempt double, complete_pass double, rush_attempt double,
    passer_player_id string, rusher_player_id string, receiver_player_id string,
    passing_yards double, rushing_yards double, receiving_yards double,
    pass_touchdown double, rush_touchdown double, interception double
"""
TWO_GAMES = [
    ("G1", 1, 1, 0, "QB1", None, "WR1", 20, None, 20, 0, 0, 0),
    ("G1", 1, 1, 0, "QB1", None, "WR1", 15, None, 15, 1, 0, 0),
    ("G1", 1, 0, 0, "QB1", None, "WR2", None, None, None, 0, 0, 1),
    ("G1", 1, 1, 0, "QB1", None, "RB1", -2, None, -2, 0, 0, 0),
    ("G1", 0, 0, 1, None, "RB1", None, None, 7, None, 0, 1, 0),
    ("G1", 0, 0, 1, None, "QB1", None, None, -1, None, 0, 0, 0),
    ("G1", 1, 0, 0, None, None, None, None, None, None, 0, 0, 0),
    ("G1", *[None] * 12),
    ("G2", 1, 0, 0, "QB2", None, "WR1", None, None, None, 0, 0, 0),
    ("G2", 0, 0, 1, None, "RB1", None, None, math.nan, None, 0, 0, 0),
    ("G2", 0, 0, 1, None, "RB1", None, None, 4, None, 0, 0, 0),
    ("G2", 2, 0, 0, "QB2", None, None, None, None, None, 0, 0, 0),
    (None, 0, 0, 1, None, "RB1", None, None, 9, None, 0, 0, 0),
]


def test_player_game_stats_match_hand_computed_values(spark):
    assert bag(player_game_stats(create_df(spark, PLAYS_SCHEMA, TWO_GAMES))) == bag(
        [
            ("G1", "QB1", 4, 3, 33, 1, 1, 1, -1, 0, 0, 0, 0, 1),
            ("G1", "RB1", 0, 0, 0, 0, 0, 1, 7, 1, 1, -2, 0, 1),
            ("G1", "WR1", 0, 0, 0, 0, 0, 0, 0, 0, 2, 35, 1, 1),
            ("G2", "QB2", 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
            ("G2", "RB1", 0, 0, 0, 0, 0, 2, 4, 0, 0, 0, 0, 0),
        ]
    )


@pytest.mark.parametrize("plays", [TWO_GAMES[:4], []], ids=["no runs", "no plays"])
def test_output_schema_is_independent_of_input_rows(spark, plays):
    stats_df = player_game_stats(create_df(spark, PLAYS_SCHEMA, plays))
    assert (
        stats_df.toArrow().schema
        == player_game_stats(create_df(spark, PLAYS_SCHEMA, TWO_GAMES)).toArrow().schema
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="rush_touchdown"):
        player_game_stats(create_df(spark, PLAYS_SCHEMA).drop("rush_touchdown"))


def reference_player_stats(plays: list[tuple]) -> list[tuple]:
    totals = defaultdict(lambda: [0.0] * 11)
    for (
        game,
        pass_attempt,
        completed,
        rush_attempt,
        passer,
        rusher,
        receiver,
        *yards,
        pass_td,
        rush_td,
        intercepted,
    ) in plays:
        roles = [
            (pass_attempt, passer, 0, [1, completed, yards[0], pass_td, intercepted]),
            (rush_attempt, rusher, 5, [1, yards[1], rush_td]),
            (completed, receiver, 8, [1, yards[2], pass_td]),
        ]
        for flag, player, offset, values in roles:
            if flag == 1 and game is not None and player is not None:
                for i, value in enumerate(values, offset):
                    totals[game, player][i] += (
                        0 if value is None or math.isnan(value) else value
                    )
    int_totals = {key: [int(value) for value in stats] for key, stats in totals.items()}
    return [
        (*key, *stats, stats[3] + stats[7] + stats[10])
        for key, stats in int_totals.items()
    ]


FLAG_STRATEGY = st.sampled_from([1.0, 0.0, 2.0, math.nan, None])
ID_STRATEGY = st.sampled_from(["a", "A", "a ", None])
YARDS_STRATEGY = st.sampled_from([7.0, -2.5, 0.75, math.nan, None])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            ID_STRATEGY,
            *[FLAG_STRATEGY] * 3,
            *[ID_STRATEGY] * 3,
            *[YARDS_STRATEGY] * 3,
            *[FLAG_STRATEGY] * 3,
        ),
        min_size=20,
        max_size=60,
    )
)
def test_single_pass_and_per_role_aggregations_match_reference(spark, plays):
    plays_df = create_df(spark, PLAYS_SCHEMA, plays)
    expected = bag(reference_player_stats(plays))
    assert bag(player_game_stats(plays_df)) == expected
    assert (
        bag(combine_role_stats(aggregate_role_stats(plays_df, role) for role in ROLES))
        == expected
    )


def test_total_touchdowns_excludes_existing_total(spark):
    stats_df = create_df(
        spark, "pass_tds int, rec_tds int, total_tds int", [(2, None, 9)]
    )
    assert bag(with_total_touchdowns(stats_df), "total_tds") == bag([(2,)])
    assert with_total_touchdowns(create_df(spark, "yards int")).columns == ["yards"]


def test_date_key_is_latest_play_date_or_null(spark):
    stats_df = create_df(spark, "game_id string", [("G1",), ("G2",)])
    game_dates = [
        ("G1", date(2024, 9, 8)),
        ("G1", date(2024, 9, 9)),
        ("G1", None),
        ("G2", None),
    ]
    plays_df = create_df(spark, "game_id string, game_date date", game_dates)
    assert bag(with_date_key(stats_df, plays_df)) == bag(
        [("G1", 20240909), ("G2", None)]
    )
    assert bag(with_date_key(stats_df, plays_df.drop("game_date"))) == bag(
        [("G1", None), ("G2", None)]
    )
