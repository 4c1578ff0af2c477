"""Team pace metrics, teammate head-to-head comparisons, and pace aggregates for the dashboard."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import (
    mean_pace,
    mean_pace_from_totals,
    pace_totals,
    pooled_pace,
)
from stintwise.functions.numeric import pooled_mean, pooled_std, sum_squared_deviations
from stintwise.functions.racing import is_qualifying, is_race
from stintwise.laps.selections import filter_not_null
from stintwise.operators.groups import Groups, competition_rank, apply_per_group
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS, SESSION_KEYS, TEAM_KEYS
from stintwise.workspace import materialise_and_count

TEAM_SESSION_KEYS = (*SESSION_KEYS, "team")
DASHBOARD_FILTERS = ("team", "session_type", "track_type", "compound")
BOX_PLOT_PERCENTS = (25, 50, 75, 95)


def team_scorecard(laps: DataFrame) -> DataFrame:
    """Rank teams by mean pace, and include their race-minus-qualifying delta and driver pace spread."""

    def summarise_pace(df: DataFrame, teams: Groups) -> DataFrame:
        delta = mean_pace(is_race()) - mean_pace(is_qualifying())
        return teams.summarise(
            df,
            {"median_normalized_pace": F.col("normalized_pace")},
            race_minus_quali_delta=delta,
        )

    team_stats = (
        pace_totals(laps, [*TEAM_KEYS, "driver"])
        .withColumn("pace", mean_pace_from_totals())
        .groupBy(*TEAM_KEYS)
        .agg(
            F.count("*").alias("drivers"),
            F.sum("laps").alias("total_laps"),
            pooled_pace().alias("avg_normalized_pace"),
            F.min_by("driver", F.struct("pace", "driver")).alias("lead_driver"),
            (F.max("pace") - F.min("pace")).alias("driver_spread"),
        )
    )
    teams = team_stats.join(
        apply_per_group(
            laps.select(*TEAM_KEYS, "session_type", "normalized_pace"),
            TEAM_KEYS,
            summarise_pace,
        ),
        list(TEAM_KEYS),
    )
    return competition_rank(
        teams, SEASON_KEYS, "avg_normalized_pace", "pace_rank"
    ).select(
        *TEAM_KEYS,
        "drivers",
        "total_laps",
        "avg_normalized_pace",
        "median_normalized_pace",
        "race_minus_quali_delta",
        "pace_rank",
        "lead_driver",
        "driver_spread",
    )


def session_best_times(laps: DataFrame) -> DataFrame:
    """Return each driver's best lap time per session and team in the ``mark`` column."""
    return (
        filter_not_null(laps, "race_name")
        .groupBy(*TEAM_SESSION_KEYS, "driver")
        .agg(F.min("lap_time_sec").alias("mark"))
    )


def teammate_head_to_head(laps: DataFrame) -> DataFrame:
    """Compare teammates' best laps per session and return each driver's wins, losses, draws and mean gap.

    Wins and losses are derived from the driver's rank within the team, which avoids a self-join.
    """
    best_time = F.col("mark")
    rank = F.col("rank")
    ties = F.col("ties")
    team_size = F.col("size")

    def rank_within_team(best_times: DataFrame, teams: Groups) -> DataFrame:
        ranked = teams.with_rank(best_times, "mark", "rank", ties="ties")
        return teams.with_aggregates(
            ranked,
            size=F.count("*"),
            best=F.min(best_time),
            runner_up=F.min(F.when(rank > 1, best_time)),
        )

    best_teammate_time = F.when(
        (rank == 1) & (ties == 1), F.col("runner_up")
    ).otherwise(F.col("best"))
    return (
        apply_per_group(
            materialise_and_count(session_best_times(laps)),
            TEAM_SESSION_KEYS,
            rank_within_team,
        )
        .filter(team_size > 1)
        .groupBy(*DRIVER_KEYS, "session_type")
        .agg(
            F.count("*").alias("contests"),
            F.sum(team_size - (rank - 1) - ties).alias("wins"),
            F.sum(rank - 1).alias("losses"),
            F.sum(ties - 1).alias("draws"),
            F.avg(best_time - best_teammate_time).alias("avg_gap_to_best_teammate_sec"),
        )
    )


def pace_cube(laps: DataFrame) -> DataFrame:
    """Aggregate pace for every combination of the dashboard's filter dimensions, within each season.

    ``grouping_level`` has a bit set for each rolled-up dimension, with team as the most significant. Laps
    are pre-aggregated to the finest grain, so only those rows are expanded into the sixteen grouping sets.
    """
    pace = F.col("normalized_pace")
    count = F.col("laps")
    mean = F.col("mean")
    pre_aggregated = laps.groupBy(*DRIVER_KEYS, *DASHBOARD_FILTERS).agg(
        F.count("*").alias("laps"),
        F.avg(pace).alias("mean"),
        sum_squared_deviations(pace).alias("squares"),
    )
    sizes = range(len(DASHBOARD_FILTERS) + 1)
    grouping_sets = [
        ["season", *dimensions]
        for size in sizes
        for dimensions in combinations(DASHBOARD_FILTERS, size)
    ]
    cube = pre_aggregated.groupingSets(grouping_sets, "season", *DASHBOARD_FILTERS).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum(count).alias("laps"),
        F.count_distinct("driver").alias("drivers"),
        pooled_mean(count, mean).alias("avg_normalized_pace"),
        pooled_std(count, mean, F.col("squares")).alias("std_normalized_pace"),
    )
    return cube.select(
        "season",
        "grouping_level",
        *DASHBOARD_FILTERS,
        "laps",
        "drivers",
        "avg_normalized_pace",
        "std_normalized_pace",
    )


def approx_pace_distribution(laps: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute box-plot statistics per team and session type. Percentile rank error is at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in BOX_PLOT_PERCENTS]
    pace_stats = laps.groupBy(*TEAM_KEYS, "session_type").agg(
        F.count("*").alias("laps"),
        F.min("normalized_pace").alias("min_pace"),
        F.percentile_approx("normalized_pace", fractions, accuracy).alias(
            "percentiles"
        ),
        F.max("normalized_pace").alias("max_pace"),
    )
    percentiles = (
        F.col("percentiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(BOX_PLOT_PERCENTS)
    )
    return pace_stats.select(
        *TEAM_KEYS, "session_type", "laps", "min_pace", *percentiles, "max_pace"
    )
