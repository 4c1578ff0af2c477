"""Tests that sketches and bootstrap confidence intervals stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from stintwise.analytics.pace import RESAMPLES, pace_confidence_intervals
from stintwise.laps.feed_audits import field_sizes, field_sketches
from stintwise.operators.bootstrap import resampled_means
from stintwise.queries import cleaning, drivers, equivalent_sql, feed, teams
from stintwise.session import MAX_GROUP_ROWS
from tests.builders import settings
from tests.compare import assert_same_rows, connect


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(query_name: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(equivalent_sql(query_name)).df()


def assert_near_quantile(
    estimate: float, population: pd.Series, quantile: float, rank_error: float
):
    sorted_values = sorted(population)
    n = len(population)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_trim_cutoffs_are_within_error_bounds(spark, data_dir):
    groups = (
        run_reference_sql("valid_laps", data_dir)
        .groupby(["season", "session_type"])
        .lap_time_sec
    )
    rows = cleaning.approx_trim_cutoffs(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        lap_times = groups.get_group((row.season, row.session_type))
        assert_near_quantile(row.cutoff_sec, lap_times, 0.99, 0.001)
        assert (row.valid_laps, row.kept_laps) == (
            len(lap_times),
            (lap_times < row.cutoff_sec).sum(),
        )


def test_approx_pace_distribution_is_within_error_bounds(spark, data_dir):
    groups = (
        run_reference_sql("complete_laps", data_dir)
        .groupby(["season", "team", "session_type"])
        .normalized_pace
    )
    rows = teams.approx_pace_distribution(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        paces = groups.get_group(row[:3])
        assert (row.laps, row.min_pace, row.max_pace) == (
            len(paces),
            paces.min(),
            paces.max(),
        )
        assert list(row[4:]) == sorted(row[4:])
        for percentile in (25, 50, 75, 95):
            assert_near_quantile(row[f"p{percentile}"], paces, percentile / 100, 0.01)


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    with connect(data_dir) as connection:
        expected = connection.sql("""
            SELECT
                ['round', 'season', NULL, 'all'][grouping(season, round_number) + 1],
                season, round_number, count(*), count(DISTINCT driver), count(DISTINCT team)
            FROM landed_laps GROUP BY ROLLUP (season, round_number)
            """).fetchall()
    assert_same_rows(feed.approx_field_sizes(spark, data_dir).collect(), expected)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    landed_df = spark.range(300_000).selectExpr(
        "2024 AS season",
        "id % 3 AS round_number",
        "string(id % 200000) AS driver",
        "string(id % 50000) AS team",
    )
    baseline, with_duplicates = (
        field_sizes(field_sketches(df)).where("grain = 'all'").first()
        for df in (landed_df, landed_df.union(landed_df))
    )
    assert (baseline.drivers, baseline.teams) == approx((200_000, 50_000), rel=0.03)
    assert (baseline.drivers, baseline.teams) == (
        with_duplicates.drivers,
        with_duplicates.teams,
    )


def test_bootstrap_intervals(spark, data_dir):
    paces = (
        run_reference_sql("complete_laps", data_dir)
        .groupby(["season", "driver"])
        .normalized_pace
    )
    result = (
        drivers.pace_confidence_intervals(spark, data_dir)
        .toPandas()
        .set_index(["season", "driver"])
        .sort_index()
    )
    assert list(result.total_laps) == list(paces.size())
    assert list(result.avg_normalized_pace) == approx(list(paces.mean()), abs=1e-9)
    assert list(result.std_error) == approx(list(paces.sem()), abs=1e-9, nan_ok=True)
    assert (
        result[result.total_laps == 1][["pace_low", "pace_high"]].isna().all(axis=None)
    )
    bounds = pd.concat(
        [paces.min(), result.pace_low, result.pace_high, paces.max()], axis=1
    ).dropna()
    assert len(bounds) == (result.total_laps > 1).sum()
    assert (np.diff(bounds) >= 0).all()
    assert is_near_normal_interval(result[result.total_laps >= 30]).mean() >= 0.95


def is_near_normal_interval(result: pd.DataFrame) -> pd.Series:
    z_low, z_high = (
        (result[col] - result.avg_normalized_pace) / result.std_error
        for col in ("pace_low", "pace_high")
    )
    return ((z_low + 1.96).abs() <= 0.75) & ((z_high - 1.96).abs() <= 0.75)


def test_intervals_for_skewed_data_are_independent_of_partitioning(spark):
    laps_df = spark.range(100_060).selectExpr(
        "id AS row_id",
        "2024 AS season",
        "if(id < 60, 'COLD', 'HOT') AS driver",
        "1 + sin(id) / 10 AS normalized_pace",
    )
    result = pace_confidence_intervals(laps_df.coalesce(1)).orderBy("driver").toPandas()
    assert list(result.total_laps) == [60, 100_000]
    assert result.std_error[1] == approx(
        pd.Series(np.sin(np.arange(60, 100_060)) / 10).sem(), abs=1e-12
    )
    assert is_near_normal_interval(result).all()
    for partitions in (2, 7):
        with settings(
            spark,
            {
                MAX_GROUP_ROWS: f"{partitions}00",
                "spark.sql.shuffle.partitions": str(partitions),
            },
        ):
            repartitioned_result = pace_confidence_intervals(
                laps_df.repartition(partitions)
            ).collect()
        assert_same_rows(
            repartitioned_result, list(result.itertuples(index=False)), tolerance=1e-12
        )


def test_drivers_with_two_laps_get_at_least_200_resamples(spark):
    laps_df = spark.range(1_000).selectExpr(
        "id AS row_id", "id div 2 AS driver", "double(id) AS pace"
    )
    counts = (
        resampled_means(laps_df, ["driver"], "pace", RESAMPLES, seed=42)
        .dropna()
        .groupBy("driver")
        .count()
        .toPandas()
    )
    assert len(counts) == 500
    assert counts["count"].min() >= 200
