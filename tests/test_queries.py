"""Test the named queries against their reference SQL on typical, edge-case and empty tables."""

import re

import pytest

from stintwise.queries import catalogue, sql_files
from tests.compare import assert_matches_sql

QUERIES = catalogue()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql_files()))

# Cartesian or nested-loop joins, row-at-a-time Python UDFs and single-partition shuffles.
# A single partition is allowed after a partial aggregate or a local limit.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Cartesian|NestedLoopJoin|BatchEvalPython|SinglePartition.*\n(?!.*(\[partial_|LocalLimit))"
)

# Together, these queries cover every operator that handles oversized groups.
SIZE_DEPENDENT_QUERIES = [
    "anomalous_laps",
    "build_lap_facts",
    "cluster_features",
    "dashboard_star_schema",
    "degradation_curves",
    "driver_lap_trends",
    "driver_scorecard",
    "feature_correlations",
    "ideal_laps",
    "lap_correction_history",
    "missing_lap_ranges",
    "pit_stop_losses",
    "position_changes",
    "read_lap_exports",
    "recover_lap_times",
    "standings_by_round",
    "stream_session_leaderboard",
    "team_scorecard",
    "teammate_head_to_head",
    "trim_bias_by_race",
    "tyre_cliffs",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), name, medium_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables_uses_only_scalable_plans(
    spark, awkward_dir, name, plans
):
    result_df = QUERIES[name](spark, awkward_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, name, awkward_dir)
    else:
        assert result_df.collect()
    assert plans
    assert not [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_oversized_groups(spark, awkward_dir, tiny_limits, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
