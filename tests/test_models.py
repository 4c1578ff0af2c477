"""Test ratings against dense reference solvers and forecasts against held-out seasons."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stintwise.analytics import forecasts, ratings
from stintwise.operators.components import connected_components
from stintwise.session import MAX_GROUP_ROWS
from stintwise.sources.tables import Tables
from tests.builders import make_fact, make_laps_df, settings, stint, table, values
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def laps(spark, medium_dir):
    return Tables(spark, medium_dir).complete_laps


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build skewed data: a dominant driver with many teammates, one very large team and a chain of small teams."""
    rng, rows = random.Random(0), []
    for i in range(60):
        for race in range(1 + i % 9):
            shared_fields = {"race_name": f"R{race}", "team": f"T{i}"}
            rows += [
                make_fact(90, 1.0, driver="STAR", **shared_fields),
                make_fact(rng.gauss(92, 1), 1.05, driver=f"D{i}", **shared_fields),
            ]
        rows.append(make_fact(pace=1 + rng.random(), driver=f"D{i}", team="Privateer"))
        rows += [
            make_fact(90 + step, 1 + step / 9, driver=f"C{i + step}", team=f"L{i}")
            for step in (0, 1)
        ]
    return make_laps_df(spark, rows)


@pytest.fixture(params=["laps", "lopsided"])
def any_laps(request):
    return request.getfixturevalue(request.param)


def test_effects_match_ridge_regression_solution(any_laps):
    actual = (
        ratings.driver_car_effects(any_laps)
        .toPandas()
        .set_index(["season", "driver", "team"])
        .sort_index()
    )
    means = (
        any_laps.toPandas().groupby(["season", "driver", "team"]).normalized_pace.mean()
    )
    target = (means - means.groupby("season").transform("mean")).to_numpy()
    keys = actual.index.to_frame()
    driver_dummies, car_dummies = (
        pd.get_dummies(names).to_numpy(float)
        for names in (keys.driver, keys.season.astype(str) + keys.team)
    )
    design = np.hstack([driver_dummies, car_dummies])
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ target
    )
    assert actual.relative_pace.to_numpy() == approx(target, abs=1e-9)
    assert actual.driver_effect.to_numpy() == approx(
        driver_dummies @ effects[: driver_dummies.shape[1]], abs=1e-6
    )
    assert actual.car_effect.to_numpy() == approx(
        car_dummies @ effects[driver_dummies.shape[1] :], abs=1e-6
    )


def test_ratings_maximise_penalised_likelihood(any_laps):
    actual = ratings.bradley_terry_ratings(any_laps).toPandas().set_index("driver")
    group_keys = ["season", "race_name", "session_type", "team"]
    best_laps = (
        any_laps.toPandas()
        .groupby([*group_keys, "driver"])
        .lap_time_sec.min()
        .sort_values()
        .reset_index()
    )
    duels = [
        team.driver
        for _, team in best_laps.groupby(group_keys)
        if len(team) == team.lap_time_sec.nunique() == 2
    ]
    design = np.array(
        [
            (actual.index == winner) * 1.0 - (actual.index == loser)
            for winner, loser in duels
        ]
    )
    expected = np.zeros(len(actual))
    for _ in range(30):
        loss_prob = 1 / (1 + np.exp(design @ expected))
        expected += np.linalg.solve(
            design.T * (loss_prob * (1 - loss_prob)) @ design + np.eye(len(expected)),
            design.T @ loss_prob - expected,
        )
    assert actual.rating.to_numpy() == approx(expected, abs=1e-3)
    assert actual.rating.sum() == approx(0, abs=1e-9)
    assert (actual.duels.sum(), list(actual.wins)) == (
        2 * len(duels),
        list((design > 0).sum(axis=0)),
    )


def test_connected_components_handles_long_chain_with_random_node_ids(spark):
    nodes = random.Random(0).sample(range(500), 500)
    edges = [*zip(nodes, nodes[1:], strict=False), (900, 901), (901, 900), (950, 950)]
    expected = [(node, 0) for node in range(1, 500)] + [(901, 900)]
    assert_same_rows(
        connected_components(table(spark, edges, "a int, b int")).collect(), expected
    )


def in_latest_season(laps_df):
    return F.col("season") == laps_df.agg(F.max("season")).first()[0]


def test_pace_forecast_beats_mean_baseline_without_target_leakage(laps):
    predictions_df, metrics_df = forecasts.race_pace_forecast(laps)
    is_holdout = in_latest_season(laps) & (F.col("session_type") == "Race")
    (train_mean,) = (
        laps.where(~is_holdout)
        .where("session_type = 'Race'")
        .agg(F.avg("normalized_pace"))
        .first()
    )
    rows = predictions_df.toPandas()
    rmses = [
        np.sqrt(((predicted - rows.normalized_pace) ** 2).mean())
        for predicted in (rows.predicted_pace, train_mean)
    ]
    assert len(rows) == laps.where(is_holdout).count()
    assert np.isfinite(rows.predicted_pace).all()
    assert list(metrics_df.first()) == approx(rmses)
    assert rmses[0] < 0.7 * rmses[1]

    outcome_columns = (
        "lap_time_sec",
        "normalized_pace",
        "sector1_sec",
        "sector2_sec",
        "sector3_sec",
        "race_position",
    )
    masked_df = laps.withColumns(
        {name: F.when(is_holdout, 5).otherwise(F.col(name)) for name in outcome_columns}
    )
    masked_predictions_df = forecasts.race_pace_forecast(masked_df).predictions
    assert values(masked_predictions_df, "predicted_pace", by="row_id") == approx(
        dict(zip(rows.row_id, rows.predicted_pace, strict=True)), abs=1e-10
    )


def test_compound_classifier_beats_baseline_without_target_leakage(laps):
    predictions_df, metrics_df = forecasts.infer_stint_compounds(laps)
    labelled, (accuracy, baseline) = (
        predictions_df.dropna().toPandas(),
        metrics_df.first(),
    )
    assert accuracy == approx(
        (labelled.recorded_compound == labelled.predicted_compound).mean()
    )
    assert accuracy > baseline + 0.25

    masked_df = laps.withColumn(
        "compound", F.when(~in_latest_season(laps), F.col("compound"))
    )
    masked_predictions_df = forecasts.infer_stint_compounds(masked_df).predictions
    assert_same_rows(
        masked_predictions_df.drop("recorded_compound").collect(),
        predictions_df.drop("recorded_compound").collect(),
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.race_pace_forecast, forecasts.infer_stint_compounds]
)
def test_no_predictions_without_training_season(spark, forecast):
    assert (
        forecast(make_laps_df(spark, stint([90, 91, 92]))).predictions.collect() == []
    )


def test_predicts_from_single_training_lap(spark):
    laps_df = make_laps_df(
        spark,
        [
            make_fact(pace=1.02, season=2023, compound="wet"),
            make_fact(driver="NEW", compound=None, lap_number=None),
        ],
    )
    assert forecasts.race_pace_forecast(
        laps_df
    ).predictions.first().predicted_pace == approx(1.02)
    assert (
        forecasts.infer_stint_compounds(laps_df).predictions.first().predicted_compound
        == "WET"
    )


def test_classifier_distinguishes_two_compounds_by_stint_length(spark):
    def make_stints(season, **overrides):
        short_stint = stint(
            [90] * 3,
            **({"season": season, "driver": "SHORT", "compound": "SOFT"} | overrides),
        )
        return short_stint + stint(
            [90] * 12,
            **({"season": season, "driver": "LONG", "compound": "HARD"} | overrides),
        )

    laps_df = make_laps_df(spark, make_stints(2023) + make_stints(2024, compound=None))
    predictions_df = forecasts.infer_stint_compounds(laps_df).predictions
    assert values(predictions_df, "predicted_compound") == {
        "SHORT": "SOFT",
        "LONG": "HARD",
    }


def test_stint_span_and_wear_are_correct_at_high_lap_numbers(spark):
    laps = [
        make_fact(pace=1 + lap / 1_000, lap_number=lap, stint=lap // 50)
        for lap in range(300)
    ]
    stints = forecasts.stint_summaries(make_laps_df(spark, laps)).collect()
    assert [(row.span, row.wear) for row in stints] == [
        (49, approx(0.001, rel=1e-3))
    ] * 6
    assert len({row.features[1] for row in stints}) == 6


def test_classifier_raises_when_not_converged(laps):
    with pytest.raises(RuntimeError, match="did not converge"):
        forecasts.infer_stint_compounds(laps, max_iterations=2)


def test_salting_high_degree_nodes_preserves_effects_and_networks(spark, lopsided):
    def collect_results():
        return (
            ratings.driver_car_effects(lopsided, tolerance=1e-2).collect(),
            ratings.teammate_networks(team_df).collect(),
        )

    team_df = lopsided.where("driver NOT LIKE 'C%'")
    unsalted = collect_results()
    with settings(spark, {MAX_GROUP_ROWS: "6"}):
        for salted, expected in zip(collect_results(), unsalted, strict=True):
            assert_same_rows(salted, expected)
