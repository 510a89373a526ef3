"""Test connected components, propagation, Elo ratings and nearest neighbours against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.support import bag, create_df, collect_as_dicts, run_sql, settings
from yardbook.operators.graph import connected_components, propagate
from yardbook.operators.neighbours import nearest_neighbours
from yardbook.operators.skew import HOT_KEY_SETTING
from yardbook.reports import queries
from yardbook.reports.elo import elo_ratings

GAMES_SCHEMA = "season int, week int, home_team_id bigint, away_team_id bigint, home_score int, away_score int"


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(10_000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    ring = nodes[390:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*ring, ring[0]]),
    ]
    degenerate_edges = [(-1, -1), (-2, None), (None, None), edges[0], edges[1][::-1]]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges + degenerate_edges)
    )
    assert bag(components_df) == bag(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


@pytest.mark.parametrize(
    "hot_key_rows", [1000, 10], ids=["no hub", "hub spread over tasks"]
)
def test_propagation_matches_matrix_iteration(spark, hot_key_rows):
    rng = np.random.default_rng(3)
    pairs = {(0, node) for node in range(40)} | {
        tuple(map(int, pair)) for pair in rng.integers(40, size=(80, 2))
    }
    edges = [
        (source, target, rng.uniform(0, 0.3), rng.normal())
        for source, target in sorted(pairs)
    ]
    weights, biases = np.zeros((40, 40)), np.zeros(40)
    for source, target, weight, bias in edges:
        weights[target, source] = weight
        biases[target] += bias
    expected = np.full(40, 2.0)
    for _ in range(12):
        expected = 0.5 + biases + weights @ expected
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        edges_df = create_df(
            spark, "source int, target int, weight double, bias double", edges
        )
        actual = dict(
            propagate(edges_df, start=2.0, iterations=12, constant=0.5).collect()
        )
    assert actual == pytest.approx(dict(enumerate(expected)))


def reference_elo(games: list[tuple]) -> dict:
    valid_games = sorted(
        game for game in games if None not in game and game[2] != game[3]
    )
    ratings, history = defaultdict(lambda: 1500.0), {}
    for week, week_games in groupby(valid_games, key=lambda game: game[:2]):
        deltas = defaultdict(float)
        for *_, home, away, home_score, away_score in week_games:
            score = 0.5 if home_score == away_score else float(home_score > away_score)
            residual = score - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            deltas[home] += 20 * residual
            deltas[away] -= 20 * residual
        for team, delta in deltas.items():
            history[(*week, team, "before")] = ratings[team]
            ratings[team] += delta
            history[(*week, team, "after")] = ratings[team]
    return history


def assert_elo(ratings_df, games: list[tuple]) -> None:
    rows = ratings_df.collect()
    expected = reference_elo(games)
    assert 2 * len(rows) == len(expected)
    history = {
        (*row[:3], suffix): row[f"rating_{suffix}"]
        for row in rows
        for suffix in ("before", "after")
    }
    assert history == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "leagues",
    [[(range(1, 9), 40), (range(20, 23), 8)], [(range(30), 900)]],
    ids=["two leagues", "all connected"],
)
def test_elo_ratings_match_reference(spark, leagues):
    rng = random.Random(4)
    weeks = [(2023, 2), (2023, 10), (2024, 1), (2024, 2), (2024, 3), (2025, 1)]
    games = [
        (
            *rng.choice(weeks),
            *rng.sample(teams, 2),
            rng.randint(0, 3),
            rng.randint(0, 3),
        )
        for teams, n_games in leagues
        for _ in range(n_games)
    ]
    games += [games[0], (2023, 2, 5, 5, 1, 0), (None, 2, 1, 20, 1, 0)]
    games += [(2023, 2, 1, None, 1, 0), (2023, 2, 1, 2, 1, None)]
    assert_elo(elo_ratings(create_df(spark, GAMES_SCHEMA, games)), games)


def test_elo_ratings_match_reference_on_full_schedule(spark, rough_dir):
    games = run_sql(
        "SELECT season, week, home_team_id, away_team_id, home_score, away_score FROM games",
        rough_dir,
    )
    assert_elo(
        queries.elo_ratings(spark, rough_dir),
        [tuple(game.values()) for game in games.to_pylist()],
    )


def generate_clustered_points() -> np.ndarray:
    rng = np.random.default_rng(5)
    gaussian_points = rng.normal(size=(300, 3)) * [50, 5, 1]
    grid_points = rng.integers(3, size=(150, 3))
    return np.vstack(
        [gaussian_points, grid_points, np.zeros((200, 3)), [[1e4, 0, 0], [0, -1e3, 7]]]
    )


@pytest.mark.parametrize(
    "points",
    [generate_clustered_points(), np.zeros((9, 2)), np.eye(3), np.ones((1, 2))],
    ids=[
        "clusters, copies and outliers",
        "copies only",
        "fewer than k others",
        "alone",
    ],
)
def test_nearest_neighbours_are_exact(spark, points):
    df = create_df(spark, "id int, vector array<double>", enumerate(points.tolist()))
    actual = defaultdict(list)
    for row in sorted(
        collect_as_dicts(nearest_neighbours(df, k=5, points_per_cell=25)),
        key=lambda row: row["place"],
    ):
        actual[row["id"]].append(row)
    for point_id, vector in enumerate(points):
        distances = np.linalg.norm(points - vector, axis=1)
        expected = np.sort(np.delete(distances, point_id))[:5].tolist()
        neighbours = [row["neighbour"] for row in actual[point_id]]
        assert len(set(neighbours) - {point_id}) == len(expected)
        assert [row["place"] for row in actual[point_id]] == list(
            range(1, len(expected) + 1)
        )
        assert [row["distance"] for row in actual[point_id]] == pytest.approx(expected)
        assert distances[neighbours].tolist() == pytest.approx(expected)
