"""Tests for clustering, nearest neighbours and PCA, using synthetic clusters and brute-force references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stintwise.analytics import profiles, segments
from stintwise.analytics.cluster_model import ClusterModel
from stintwise.analytics.profiles import FEATURES, Z_SCORE_COLUMNS, driver_points
from stintwise.analytics.segments import CLUSTER_LABELS
from stintwise.analytics.stability import (
    cluster_stability,
    resample_calendars,
    race_summaries,
    resampled_features,
)
from stintwise.operators import kmeans
from stintwise.operators.neighbours import nearest_neighbours
from stintwise.session import MAX_GROUP_ROWS
from stintwise.sources.tables import Tables
from stintwise.workspace import materialise
from tests.builders import make_fact, make_laps_df, settings, table, values
from tests.compare import assert_same_rows

FEATURE_SCHEMA = "season int, driver string, " + ", ".join(
    f"{feature} double" for feature in FEATURES
)


def create_driver_features(spark, coordinates, season=2024):
    return table(
        spark,
        [(season, f"D{index:05d}", *point) for index, point in enumerate(coordinates)],
        FEATURE_SCHEMA,
    )


def generate_clusters(size, spread=0.05):
    """Generate four clusters along the diagonal. Driver i belongs to cluster i % 4, and cluster 0 ranks best."""
    levels = np.resize([-3.0, -1.0, 1.0, 3.0], size)
    return levels[:, None] + np.random.default_rng(0).normal(0, spread, (size, 4))


def run_kmeans(points):
    return (
        segments.label_clusters(points, segments.fit_kmeans_by_season(points))
        .orderBy("season", "driver")
        .toPandas()
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_lloyd_kmeans(season: pd.DataFrame) -> pd.DataFrame:
    """Cluster one season with a simple implementation of Lloyd's algorithm, initialised from pace quantiles."""
    season = season.sort_values(["z_pace", "driver"])
    points = season[list(Z_SCORE_COLUMNS)].to_numpy()
    k = min(4, len(season))
    assignments, centroids = np.arange(len(points)) * k // len(points), np.zeros((k, 4))

    def compute_centroids():
        return np.array(
            [
                (
                    points[assignments == i].mean(axis=0)
                    if i in assignments
                    else centroids[i]
                )
                for i in range(k)
            ]
        )

    for _ in range(30):
        centroids = compute_centroids()
        assignments = squared_distances(points, centroids).argmin(axis=1)
    centroids = compute_centroids()
    labels = dict(
        zip(
            sorted(set(assignments), key=lambda i: centroids[i].sum()),
            CLUSTER_LABELS,
            strict=False,
        )
    )
    distances = ((points - centroids[assignments]) ** 2).sum(axis=1)
    return season[["season", "driver"]].assign(
        id=assignments, label=[labels[i] for i in assignments], distance=distances
    )


def assert_valid_clusters(drivers: pd.DataFrame):
    for _, season in drivers.groupby("season"):
        points = season[list(Z_SCORE_COLUMNS)].to_numpy()
        centroids = (
            season.groupby("cluster_id")[list(Z_SCORE_COLUMNS)].mean().to_numpy()
        )
        distances = squared_distances(points, centroids)
        assert len(centroids) == 4
        assert (distances.argmin(axis=1) == season.cluster_id).mean() >= 0.99
        assert (
            distances[np.arange(len(season)), season.cluster_id].sum()
            <= 1.005 * reference_lloyd_kmeans(season).distance.sum()
        )
        assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
        assert list(season.cluster_label) == [
            CLUSTER_LABELS[cluster_id] for cluster_id in season.cluster_id
        ]


@pytest.fixture(scope="module")
def field(spark, medium_dir):
    return driver_points(
        profiles.driver_features(Tables(spark, medium_dir).complete_laps)
    )


def test_nulls_are_imputed_with_exact_median_and_z_scores_use_population_std(spark):
    rows = [
        (pace, spread, 7.0, None)
        for pace, spread in zip(
            [1.0, 2.0, 2.0, 2.0, 3.0], [1.0, 2.0, 3.0, 10.0, None], strict=True
        )
    ]
    last_row = (
        profiles.cluster_features(create_driver_features(spark, rows))
        .orderBy("driver")
        .collect()[-1]
    )
    assert (last_row.consistency_std_sec, last_row.race_minus_quali_delta) == (
        2.5,
        None,
    )
    assert (last_row.z_pace, last_row.z_degradation, last_row.z_session_delta) == (
        approx(1 / np.sqrt(0.4)),
        0,
        0,
    )


def test_synthetic_clusters_are_recovered_and_labelled_in_order(spark):
    assert (
        list(
            run_kmeans(
                driver_points(create_driver_features(spark, generate_clusters(40)))
            ).cluster_label
        )
        == list(CLUSTER_LABELS) * 10
    )


@pytest.mark.parametrize(
    ("levels", "ids"),
    [([5.0], [0]), ([2.0] * 6, [0] * 6), ([3.0, 1.0, 3.0, 2.0, 1.0], [2, 0, 2, 1, 0])],
)
def test_cluster_count_does_not_exceed_distinct_point_count(spark, levels, ids):
    assert (
        list(
            run_kmeans(
                driver_points(
                    create_driver_features(spark, [[level] * 4 for level in levels])
                )
            ).cluster_id
        )
        == ids
    )


def test_kmeans_converges_and_is_deterministic_on_realistic_data(field):
    drivers = run_kmeans(field)
    assert_valid_clusters(drivers)
    assert run_kmeans(
        kmeans.Points(
            field.frame.repartition(5), field.keys, field.label, field.features
        )
    ).equals(drivers)


@pytest.fixture(scope="module")
def large_field(spark):
    """Return points for 30,000 drivers with heavy-tailed features, a third of them identical."""
    coordinates = np.random.default_rng(1).standard_t(4, (30_000, 4))
    coordinates[::3] = 0.25
    return driver_points(create_driver_features(spark, coordinates))


def test_large_dataset_uses_lowest_cost_of_twenty_starts_converged_on_all_rows(
    large_field, monkeypatch
):
    drivers = run_kmeans(large_field)
    assert_valid_clusters(drivers)
    points, costs = drivers[list(Z_SCORE_COLUMNS)], []

    def compute_cost(assignments):
        return (
            ((points - points.groupby(assignments).transform("mean")) ** 2).sum().sum()
        )

    monkeypatch.setattr(kmeans, "_DIRECT_ROWS", 500)
    repartitioned = replace(
        large_field, frame=materialise(large_field.frame.repartition(7))
    )
    fits = kmeans.fit_all_starts(
        repartitioned, [4], segments.NUM_STARTS, segments.SEED, segments.TOLERANCE
    )
    for fit in fits.values():
        assignments = squared_distances(points.to_numpy(), fit.centres).argmin(axis=1)
        assert (
            np.linalg.norm(
                points.groupby(assignments).mean() - fit.centres, axis=1
            ).max()
            <= segments.TOLERANCE
        )
        costs.append(compute_cost(assignments))
    assert len(costs) == 20
    assert compute_cost(drivers.cluster_id) == approx(min(costs), rel=1e-12)


def test_cost_decreases_with_k_on_large_dataset(large_field):
    costs = (
        segments.evaluate_cluster_counts(large_field)
        .toPandas()
        .set_index("k")
        .within_ss.sort_index()
    )
    assert list(costs.index) == list(range(2, 9))
    assert costs.is_monotonic_decreasing
    assert (
        costs[4]
        <= 1.1 * reference_lloyd_kmeans(large_field.frame.toPandas()).distance.sum()
    )


def test_repairs_fit_with_empty_cluster_or_higher_cost_than_smaller_k(
    spark, monkeypatch
):
    levels = [0.0, 0.1, 0.2, 10.0, 20.0]
    points = kmeans.Points(
        create_driver_features(spark, [[level] * 4 for level in levels]),
        ["season"],
        "driver",
        FEATURES,
    )
    initial_centroids = {
        2: [0.0, 999.0],
        3: [0.0, 10.0, 20.0],
        4: [0.0, 0.1, 0.2, 15.0],
    }
    runs = {
        ((2024,), k, 0): np.outer(centroids, np.ones(4))
        for k, centroids in initial_centroids.items()
    }
    monkeypatch.setattr(kmeans, "_openings", lambda *_: runs)
    fits = kmeans.fit_kmeans(
        points, list(initial_centroids), starts=1, seed=0, tolerance=1e-9
    )[
        2024,
    ]
    assert all(fit.is_full for fit in fits.values())
    assert fits[2].cost > fits[3].cost > fits[4].cost


def test_cluster_profiles_match_aggregates_of_labelled_drivers(field):
    expected = []
    for (season, cluster_id, label), members in run_kmeans(field).groupby(
        ["season", "cluster_id", "cluster_label"]
    ):
        points = members[list(Z_SCORE_COLUMNS)].to_numpy()
        mean = points.mean(axis=0)
        expected.append(
            (
                int(season),
                int(cluster_id) + 1,
                label,
                len(points),
                *mean,
                -mean.sum(),
                ((points - mean) ** 2).sum(),
            )
        )
    assert_same_rows(
        segments.cluster_profiles(
            field, segments.fit_kmeans_by_season(field)
        ).collect(),
        expected,
    )


def assert_matches_reference_kmeans(points):
    expected = pd.concat(
        reference_lloyd_kmeans(season)
        for _, season in points.frame.toPandas().groupby("season")
    )
    assert_same_rows(
        segments.deterministic_clusters(points).collect(),
        list(expected.itertuples(index=False)),
    )


def test_deterministic_clusters_match_reference_implementation(field):
    assert_matches_reference_kmeans(field)


@pytest.mark.parametrize(
    "coordinates",
    [
        np.ones((1, 4)),
        np.ones((7, 4)),
        generate_clusters(3),
        np.random.default_rng(2).normal(size=(6_000, 4)),
    ],
    ids=["one driver", "all alike", "fewer than four", "stopped before settling"],
)
def test_deterministic_clusters_handle_edge_cases(spark, coordinates):
    assert_matches_reference_kmeans(
        driver_points(create_driver_features(spark, coordinates))
    )


def test_k_selection_recovers_true_cluster_count(spark):
    fits = (
        segments.evaluate_cluster_counts(
            driver_points(create_driver_features(spark, generate_clusters(200)))
        )
        .orderBy("k")
        .toPandas()
    )
    assert list(fits.k) == list(range(2, 9))
    assert list(fits.k[fits.is_best]) == [4]
    assert fits.within_ss.is_monotonic_decreasing
    assert list(fits.total_ss) == approx([800] * 7)
    assert list(fits.variance_ratio) == approx(
        list((800 - fits.within_ss) / (fits.k - 1) / (fits.within_ss / (200 - fits.k)))
    )


def test_k_selection_only_evaluates_k_below_distinct_point_count(spark):
    points = driver_points(
        create_driver_features(spark, generate_clusters(12, spread=0))
    )
    assert sorted(
        row.k for row in segments.evaluate_cluster_counts(points).collect()
    ) == [2, 3]


def test_saved_model_labels_later_seasons_using_training_scaling(spark, tmp_path):
    training_df = create_driver_features(spark, generate_clusters(40), season=2023)
    next_season_df = create_driver_features(
        spark, [[30.0] * 4, [3.0] * 4, [-3.0, -3.0, -3.0, None]]
    )
    model = ClusterModel.fit(training_df.union(next_season_df))
    assert model == ClusterModel.fit(training_df)
    model.save(spark, str(tmp_path))
    reloaded = ClusterModel.load(spark, str(tmp_path))
    labelled = (
        reloaded.label(training_df.union(next_season_df))
        .orderBy("season", "driver")
        .toPandas()
    )
    assert list(labelled.cluster_label) == [
        CLUSTER_LABELS[cluster_id] for cluster_id in [0, 1, 2, 3] * 10 + [3, 3, 0]
    ]
    assert list(labelled.is_training) == [True] * 40 + [False] * 3
    min_distances = np.sqrt(
        squared_distances(
            labelled[list(Z_SCORE_COLUMNS)].to_numpy(), np.array(model.means)
        ).min(axis=1)
    )
    assert list(labelled.distance) == approx(list(min_distances))
    assert labelled.z_pace[40] == approx(
        (30 - generate_clusters(40)[:, 0].mean()) / generate_clusters(40)[:, 0].std()
    )


def test_principal_components_match_svd(field):
    projected = (
        profiles.style_components(field)
        .join(field.frame, ["season", "driver"])
        .toPandas()
    )
    for _, season in projected.groupby("season"):
        points = season[list(Z_SCORE_COLUMNS)].to_numpy()
        _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
        for i, axis in enumerate(axes[:2], 1):
            oriented_axis = axis * np.sign(axis[np.abs(axis).argmax()])
            assert list(season[f"pc{i}"]) == approx(
                list(points @ oriented_axis), abs=1e-9
            )
            assert season[f"pc{i}_share"].iloc[0] == approx(
                singular_values[i - 1] ** 2 / (singular_values**2).sum()
            )


def test_explained_variance_ratio_is_null_for_identical_points(spark):
    points = driver_points(create_driver_features(spark, np.ones((3, 4))))
    assert profiles.style_components(points).first()[2:] == (0, 0, None, None)


def assert_valid_neighbours(points, neighbours):
    """Assert that each driver has five distinct, ranked neighbours with correct distances, and recall is >= 98%."""
    for (season,), drivers in points.frame.toPandas().groupby(["season"]):
        coordinates = drivers[list(points.features)].to_numpy()
        get_indices = pd.Index(drivers.driver).get_indexer
        distances = np.sqrt(squared_distances(coordinates, coordinates))
        np.fill_diagonal(distances, np.inf)
        rows = neighbours[neighbours.season == season].sort_values(
            ["driver", "distance", "neighbour"]
        )
        driver_indices = get_indices(rows.driver)
        assert list(rows.place) == [1, 2, 3, 4, 5] * len(drivers)
        assert not rows.duplicated(["driver", "neighbour"]).any()
        assert list(rows.distance) == approx(
            list(distances[driver_indices, get_indices(rows.neighbour)]), abs=1e-9
        )
        assert (
            rows.distance <= np.sort(distances)[driver_indices, 4] + 1e-9
        ).mean() >= 0.98


def test_nearest_neighbours_on_realistic_data(field):
    assert_valid_neighbours(field, nearest_neighbours(field, 5).toPandas())


def test_neighbours_with_duplicates_ties_and_outliers_are_independent_of_query_plan(
    spark,
):
    rng = np.random.default_rng(3)
    coordinates = rng.standard_t(2, (4_500, 4))
    coordinates[::3] = 0.5
    coordinates[1::9] = rng.integers(-2, 3, (500, 4))
    points = kmeans.Points(
        create_driver_features(spark, coordinates), ["season"], "driver", FEATURES
    )
    neighbours = nearest_neighbours(points, 5).orderBy("driver", "place").toPandas()
    assert_valid_neighbours(points, neighbours)
    with settings(spark, {MAX_GROUP_ROWS: "500"}):
        assert (
            nearest_neighbours(points, 5)
            .orderBy("driver", "place")
            .toPandas()
            .equals(neighbours)
        )


def test_small_seasons_return_all_available_neighbours(spark):
    drivers_df = create_driver_features(spark, generate_clusters(1), season=2023).union(
        create_driver_features(spark, generate_clusters(3))
    )
    neighbours = profiles.similar_drivers(driver_points(drivers_df)).collect()
    assert (
        sorted((row.season, row.place) for row in neighbours)
        == [(2024, 1)] * 3 + [(2024, 2)] * 3
    )


def test_resampled_features_match_explicitly_duplicated_races(spark, small_dir):
    laps_df = Tables(spark, small_dir).complete_laps
    calendars_df = resample_calendars(race_summaries(laps_df), resamples=1, seed=7)
    draw_counts = {
        (row.season, row.race_name): row.times for row in calendars_df.collect()
    }
    duplicated_laps = [
        lap.asDict() | {"race_name": lap.race_name and f"{lap.race_name} {copy_index}"}
        for lap in laps_df.collect()
        for copy_index in range(draw_counts.get((lap.season, lap.race_name), 0))
    ]
    total_draws = sum(
        count for (_, race_name), count in draw_counts.items() if race_name is not None
    )
    assert (
        total_draws == laps_df.select("season", "race_name").dropna().distinct().count()
    )
    assert_same_rows(
        resampled_features(race_summaries(laps_df), calendars_df)
        .drop("resample")
        .collect(),
        profiles.driver_features(make_laps_df(spark, duplicated_laps)).collect(),
    )


def test_null_race_name_counts_once_per_resample_without_adding_a_draw(spark):
    laps_df = make_laps_df(
        spark, [make_fact(race_name=name) for name in ("R1", "R2", "R3", None)]
    )
    calendars = resample_calendars(
        race_summaries(laps_df), resamples=9, seed=0
    ).toPandas()
    assert list(calendars.times[calendars.race_name.isna()]) == [1] * 9
    assert list(calendars.dropna().groupby("resample").times.sum()) == [3] * 9


def test_only_driver_between_two_clusters_is_unstable(spark):
    stable_laps = [
        make_fact(pace=1 + index % 4 / 10, driver=f"D{index:02d}", race_name=f"R{race}")
        for index in range(20)
        for race in range(7)
    ]
    borderline_laps = [
        make_fact(pace=1 + race % 2 / 10, driver="TORN", race_name=f"R{race}")
        for race in range(7)
    ]
    result_df = cluster_stability(make_laps_df(spark, stable_laps + borderline_laps))
    stability = values(result_df, "stability")
    assert 0.3 < stability.pop("TORN") < 0.95
    assert set(stability.values()) == {1.0}
    assert values(result_df.dropna(), "runner_up_label") == {"TORN": CLUSTER_LABELS[1]}
