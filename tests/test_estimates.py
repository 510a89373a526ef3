"""Test approximate aggregates against exact results, and models against simple baselines on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.support import assert_same_table, bag, create_df, run_sql, utc
from yardbook.definitions import load_definition
from yardbook.models import (
    availability,
    completions,
    expected_points,
    forecasts,
    profiles,
    queries,
)
from yardbook.models.regression import predict
from yardbook.models.store import load_model
from yardbook.reports import queries as reports
from yardbook.sources import schemas
from yardbook.sources.feeds import DataFolder
from yardbook.warehouse.tables import FACT_PLAYER_GAME

parametrize_data_dirs = pytest.mark.parametrize("data", ["sample_dir", "rough_dir"])


@parametrize_data_dirs
def test_approx_player_counts_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimated = {
        tuple(row[:3]): row[3]
        for row in reports.approx_active_players(spark, data_dir).collect()
    }
    exact = [
        tuple(row.values())
        for row in run_sql(load_definition("active_players"), data_dir).to_pylist()
    ]
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.03, abs=2
    )


@parametrize_data_dirs
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = [
        tuple(row.values())
        for row in run_sql(load_definition("sorted_gains"), data_dir).to_pylist()
    ]
    estimates = {
        tuple(row[:3]): row
        for row in reports.approx_yardage_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *group_key, values in groups:
        row = estimates[tuple(group_key)]
        assert row["n_values"] == len(values)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = np.flatnonzero(np.array(values) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


@parametrize_data_dirs
@pytest.mark.parametrize(
    ("query", "baseline", "truth", "estimate", "tolerance"),
    [
        (
            queries.completion_probability,
            "completion_baseline",
            "completed",
            "probability",
            1.02,
        ),
        (queries.win_probability, "win_baseline", "won", "probability", 1.02),
        (queries.forecast_player_yards, "yards_baseline", "yards", "forecast", 1.02),
        (
            queries.injury_availability,
            "availability_baseline",
            "played",
            "probability",
            1.05,
        ),
    ],
)
def test_model_scores_expected_rows_within_tolerance_of_baseline_mse(
    spark, request, data, query, baseline, truth, estimate, tolerance
):
    data_dir = request.getfixturevalue(data)
    scores = query(spark, data_dir).toArrow()
    baseline_scores = run_sql(load_definition(baseline), data_dir)
    assert_same_table(
        scores.drop_columns(estimate), baseline_scores.drop_columns(estimate)
    )
    mse, baseline_mse = (
        np.mean((t[truth].to_numpy() - t[estimate].to_numpy()) ** 2)
        for t in (scores, baseline_scores)
    )
    assert mse <= tolerance * baseline_mse


def test_saved_model_scores_rows_with_plain_spark_ml(spark, sample_dir, tmp_path):
    queries.completion_probability(
        spark, sample_dir, model_path=str(tmp_path / "model")
    )
    schema = "air_yards double, down int, ydstogo int, yardline_100 int"
    passes_df = create_df(
        spark,
        schema,
        [(2, 1, 10, 50), (35, None, None, None), (1e9, -7, -(2**31), 2**31 - 1)],
    )
    scored = (
        PipelineModel.load(str(tmp_path / "model/1"))
        .transform(passes_df)
        .orderBy("air_yards")
        .collect()
    )
    short_prob, deep_prob, outlier_prob = (row["prediction"] for row in scored)
    assert 1 > short_prob > deep_prob > 0 and 0 < outlier_prob < 1


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.completion_probability, "probability"),
        (queries.win_probability, "probability"),
        (queries.forecast_player_yards, "forecast"),
        (queries.injury_availability, "probability"),
        (queries.expected_points_added, None),
    ],
)
def test_reloaded_model_matches_query_predictions(
    spark, sample_dir, tmp_path, monkeypatch, query, estimate
):
    calls, transform = [], PipelineModel.transform
    with monkeypatch.context() as patch:
        patch.setattr(
            PipelineModel,
            "transform",
            lambda *args: calls.append(args) or transform(*args),
        )
        result_df = query(spark, sample_dir, model_path=str(tmp_path))
    model, input_df = calls[0]
    expected_df = (
        result_df.select(estimate)
        if estimate
        else model.transform(input_df).select("prediction")
    )
    actual_df = (
        load_model(spark, str(tmp_path)).transform(input_df).select("prediction")
    )
    assert_same_table(actual_df.toArrow(), expected_df.toDF("prediction").toArrow())


def test_retraining_saves_new_version_and_loading_skips_incomplete_versions(
    spark, sample_dir, tmp_path
):
    pass_df = create_df(
        spark,
        "air_yards double, down int, ydstogo int, yardline_100 int",
        [(2, 1, 10, 50)],
    )
    probabilities = []
    for season in (2025, 1900):
        queries.completion_probability(spark, sample_dir, season, str(tmp_path))
        (tmp_path / str(len(list(tmp_path.iterdir())) + 1)).mkdir()
        probabilities.append(
            load_model(spark, str(tmp_path)).transform(pass_df).first()["prediction"]
        )
    assert probabilities[0] > 0.55 and probabilities[1] == pytest.approx(0.5)


@pytest.mark.parametrize("outcomes", [[], [1] * 50], ids=["no rows", "one outcome"])
def test_model_fits_empty_or_single_class_data(spark, outcomes):
    def create_examples(labels: list[int]):
        short_pass = {"pass_attempt": 1, "air_yards": 5}
        rows = [
            {"feed_id": i, "complete_pass": label, **short_pass}
            for i, label in enumerate(labels)
        ]
        return completions.build_pass_examples(
            create_df(spark, schemas.PLAYS_SCHEMA, rows)
        )

    (row,) = predict(
        completions.fit(create_examples(outcomes)), create_examples([0]), "chance"
    ).collect()
    assert 0.9 < row["chance"] < 1 if outcomes else row["chance"] == pytest.approx(0.5)


def test_history_features_use_only_earlier_dates(spark):
    games = [
        ("G1", 1, 10),
        ("G2", 2, 20),
        ("G3", 2, None),
        ("G4", 3, 999),
        ("G5", None, 999),
    ]
    rows = [
        {"game_id": game, "player_id": "a", "date_key": day, "rec_yards": yards}
        for game, day, yards in games
    ]
    features_df = forecasts.build_history_features(
        create_df(spark, FACT_PLAYER_GAME.schema(), rows)
    )
    assert bag(features_df, "game_id", "n_history", "mean_yards") == bag(
        [("G2", 1, 10), ("G3", 1, 10), ("G4", 3, 10)]
    )


def test_injury_report_windows_include_outer_bounds(spark):
    reported_at = utc(2025, 1, 15, 12)
    appearances = {
        "at both ends": [utc(2025, 1, 1, 12), utc(2025, 1, 22, 12)],
        "at the report": [reported_at, utc(2025, 1, 22, 12, 0, 0, 1)],
        "too long ago": [utc(2025, 1, 1, 11, 59, 59), utc(2025, 1, 16)],
    }
    lineups = [
        {"offense_players": f"x;{name};", "played_at": ts}
        for name in appearances
        for ts in appearances[name]
    ]
    injury_reports = [
        {"player_id": name, "reported_at": reported_at} for name in (*appearances, None)
    ] * 2
    examples_df = availability.build_availability_examples(
        create_df(spark, schemas.INJURIES_SCHEMA, injury_reports),
        create_df(spark, schemas.PLAYS_SCHEMA, lineups),
    )
    assert bag(examples_df, "player_id", "played") == bag(
        [("at both ends", 1), ("at the report", 0)]
    )


def test_snap_examples_include_points_and_next_score(spark):
    columns = ("feed_id", "play_no", "posteam_id", "down", "score_differential")
    home_touchdown = [
        (1, 1, 1, 1, 0),
        (2, 2, 1, 2, 0),
        (2, 2, 1, 2, 0),
        (3, 3, 1, None, 6),
    ]
    punts_and_field_goal = [
        (4, 4, 2, 4, 99),
        (9, 4, 2, 4, -7),
        (5, 5, 1, 4, 7),
        (6, 6, 2, 4, -7),
    ]
    rows = [
        {"game_id": "G", **dict(zip(columns, row))}
        for row in home_touchdown + punts_and_field_goal
    ]
    schema = "game_id string, season int, home_team_id bigint, away_team_id bigint, home_score int, away_score int"
    snaps_df = expected_points.build_snap_examples(
        create_df(spark, schemas.PLAYS_SCHEMA, rows),
        create_df(spark, schema, [("G", 2024, 1, 2, 7, 3)]),
    )
    expected = [(1, 0, 7), (2, 7, 7), (4, 0, 3), (5, 0, -3), (6, 3, 3)]
    assert bag(snaps_df, "play_no", "points", "next_score") == bag(expected)


def test_feed_gaps_are_excluded_from_training_and_points_added(spark):
    rush = {
        "game_id": "G",
        "posteam_id": 1,
        "down": 1,
        "rush_attempt": 1,
        "rusher_player_id": "a",
    }
    rows = [
        {**rush, "feed_id": i, "play_no": i, "score_differential": lead}
        for i, lead in enumerate([0, 8, 8, 17])
    ]
    schema = "game_id string, season int, home_team_id bigint, away_team_id bigint, home_score int, away_score int"
    snaps_df = expected_points.build_snap_examples(
        create_df(spark, schemas.PLAYS_SCHEMA, rows),
        create_df(spark, schema, [("G", 2024, 1, 2, 17, 0)]),
    )
    expected = [(0, 8, 8), (1, 0, None), (2, None, None), (3, 0, 0)]
    assert bag(snaps_df, "play_no", "points", "next_score") == bag(expected)
    player_points_df = expected_points.aggregate_player_points_added(
        expected_points.with_points_added(expected_points.fit(snaps_df), snaps_df)
    )
    assert bag(player_points_df, "player_id", "n_plays", "n_unvalued") == bag(
        [("a", 3, 1)]
    )


def test_expected_points_generalize_to_holdout_season_and_reflect_play_outcomes(
    spark, sample_dir
):
    data = DataFolder(spark, sample_dir)
    snaps_df = expected_points.build_snap_examples(
        data.read("plays"), data.read("games")
    )
    model = expected_points.fit(snaps_df.where(col("season") < 2025))
    scored_df = expected_points.with_points_added(
        model, snaps_df.where(col("season") == 2025)
    )
    latest_plays = run_sql(
        f"SELECT * FROM ({load_definition('latest_play_versions')})", sample_dir
    ).to_pandas()
    predictions_df = scored_df.select(
        "game_id", "play_no", "next_score", "expected_points", "points_added"
    )
    held_out = predictions_df.toPandas().merge(latest_plays)
    assert (
        (held_out.next_score - held_out.expected_points) ** 2
    ).mean() < 0.95 * held_out.next_score.var()
    assert abs(held_out.points_added.mean()) < 0.1
    assert held_out.points_added[held_out.pass_touchdown == 1].mean() > 1
    assert held_out.points_added[held_out.interception == 1].mean() < -2


def assert_compact_and_converged(players: pa.Table) -> None:
    usage = players.select(list(profiles.USAGE_MEASURES)).to_pandas()
    labels = players["cluster"].to_numpy()
    scaled = (usage - usage.mean()) / usage.std()
    centres = scaled.groupby(labels).mean()
    sq_dists = pd.DataFrame(
        {i: ((scaled - centre) ** 2).sum(axis=1) for i, centre in centres.iterrows()}
    ).to_numpy()
    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        sq_dists[np.arange(len(labels)), labels].sum()
        <= 0.5 * (scaled**2).to_numpy().sum()
    )


@parametrize_data_dirs
def test_style_clusters_are_compact_and_converged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    players = queries.player_style_clusters(spark, data_dir).toArrow()
    assert_same_table(
        players.drop_columns("cluster"),
        run_sql(load_definition("player_usage"), data_dir),
    )
    assert_compact_and_converged(players)


def test_outliers_do_not_stop_clustering_early(spark):
    usage = np.vstack(
        [
            np.random.default_rng(0).integers(0, 40, (400, 3)),
            np.eye(3, dtype=int) * 2 * 10**9,
        ]
    )
    rows = [
        (str(i), *stats) for i, stats in enumerate(usage.tolist())
    ] * profiles.MIN_GAMES
    schema = "player_id string, pass_attempts int, rush_attempts int, receptions int"
    assert_compact_and_converged(
        profiles.cluster_player_styles(create_df(spark, schema, rows)).toArrow()
    )


@pytest.mark.parametrize(
    "catches",
    [[2], [2, 2, 2], [2, 2, 9]],
    ids=["one player", "one profile", "two profiles"],
)
def test_cluster_count_is_capped_at_distinct_profile_count(spark, catches):
    rows = [
        {"player_id": str(i), "receptions": n} for i, n in enumerate(catches)
    ] * profiles.MIN_GAMES
    clustered = bag(
        profiles.cluster_player_styles(
            create_df(spark, FACT_PLAYER_GAME.schema(), rows)
        ),
        "catches",
        "cluster",
    )
    assert (
        len(clustered)
        == len({cluster for _, cluster in clustered})
        == len(set(catches))
    )
