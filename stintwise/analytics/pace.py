"""Pace and consistency metrics per driver and season.

In all analytics modules, `laps` is the output of `stintwise.laps.selections.complete_laps`. Functions named
``*_measures`` return per-driver aggregate expressions, so several sets of metrics can share one pass over the laps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.numeric import (
    round_float_noise,
    mean_from_sums,
    most_frequent,
    pooled_std,
    split_for_sum,
    sum_squared_deviations,
    stable_mean,
    stable_std,
)
from stintwise.functions.racing import is_qualifying, is_race
from stintwise.laps.selections import race_laps
from stintwise.operators.bootstrap import bootstrap_mean_interval
from stintwise.operators.groups import Groups, competition_rank, apply_per_group
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS
from stintwise.workspace import materialise_and_count

PACE_TOTALS = ("pace_coarse", "pace_fine", "laps")

# Leaves well over 200 non-empty resamples even for a driver with two laps, where one in seven is empty.
RESAMPLES = 320


def mean_pace(condition: Column | None = None) -> Column:
    """Return an aggregate for mean normalised pace, optionally limited to laps matching `condition`."""
    pace = F.col("normalized_pace")
    return stable_mean(pace if condition is None else F.when(condition, pace))


def lap_count(condition: Column) -> Column:
    """Return an aggregate counting laps that match `condition`. Null if none do, so reports show a blank, not zero."""
    return F.sum(F.when(condition, 1))


def pace_totals(laps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute lap counts and exact pace sums per group, which `pooled_pace` can roll up to any coarser mean."""
    coarse, fine = split_for_sum(F.col("normalized_pace"))
    return laps.groupBy(*keys).agg(
        F.sum(coarse).alias("pace_coarse"),
        F.sum(fine).alias("pace_fine"),
        F.count("*").alias("laps"),
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up `pace_totals` to coarser keys, with optional extra aggregates."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in PACE_TOTALS), *extra_aggs
    )


def mean_pace_from_totals(prefix: str = "") -> Column:
    """Compute the mean pace from a single row of `pace_totals`."""
    return mean_from_sums(*(F.col(prefix + name) for name in PACE_TOTALS))


def pooled_pace() -> Column:
    """Return an aggregate for the lap-weighted mean pace across `pace_totals` rows."""
    return mean_from_sums(*map(F.sum, PACE_TOTALS))


def aggregate_by_driver(laps: DataFrame, *measures: Column) -> DataFrame:
    """Compute the given aggregates per season and driver."""
    return laps.groupBy(*DRIVER_KEYS).agg(*measures)


def primary_team() -> Column:
    """Return an aggregate picking the team with the most laps from a driver's totals (first by name on ties)."""
    return most_frequent("team", F.col("laps"))


def pace_from_team_totals(totals: DataFrame) -> DataFrame:
    """Compute `driver_pace` from `pace_totals` grouped by season, driver and team."""
    return aggregate_by_driver(
        totals,
        primary_team().alias("team"),
        pooled_pace().alias("avg_normalized_pace"),
        F.sum("laps").alias("total_laps"),
    )


def driver_pace(laps: DataFrame) -> DataFrame:
    """Return each driver's primary team, mean pace and lap count across all session types."""
    return pace_from_team_totals(pace_totals(laps, [*DRIVER_KEYS, "team"]))


def with_team_delta(drivers: DataFrame, seasons: Groups) -> DataFrame:
    """Add the unweighted mean pace of each driver's primary team (including the driver) and their delta to it."""
    with_team_avg = seasons.by("team").with_means(
        drivers, team_avg_normalized_pace="avg_normalized_pace"
    )
    return with_team_avg.withColumn(
        "delta_to_team_avg",
        F.col("avg_normalized_pace") - F.col("team_avg_normalized_pace"),
    )


def with_pace_standing(drivers: DataFrame, seasons: Groups) -> DataFrame:
    """Add each driver's pace rank within the season and the `with_team_delta` columns."""
    return with_team_delta(
        seasons.with_rank(drivers, "avg_normalized_pace", "pace_rank"), seasons
    )


def pace_ranking(laps: DataFrame) -> DataFrame:
    """Rank drivers by circuit-normalised pace and compare each with their team average."""
    return apply_per_group(
        materialise_and_count(driver_pace(laps)), SEASON_KEYS, with_pace_standing
    )


def consistency_measures(column: str = "lap_time_sec") -> list[Column]:
    """Return the lap time standard deviation aggregate. Across circuits, it mostly reflects their differing lengths."""
    return [stable_std(F.col(column)).alias("consistency_std_sec")]


def driver_consistency(laps: DataFrame) -> DataFrame:
    """Return each driver's mean pace and lap time standard deviation (null for a single lap)."""
    return aggregate_by_driver(
        laps, mean_pace().alias("avg_normalized_pace"), *consistency_measures()
    )


def with_field_thresholds(drivers: DataFrame, seasons: Groups) -> DataFrame:
    """Add the quadrant thresholds: the season's unweighted means of pace and lap time standard deviation."""
    return seasons.with_means(
        drivers,
        pace_threshold="avg_normalized_pace",
        consistency_threshold="consistency_std_sec",
    )


def pace_quadrant() -> Column:
    """Build a quadrant label such as ``Fast-Inconsistent``.

    A value equal to its threshold counts as fast or consistent. A null standard deviation counts as inconsistent.
    """
    is_fast = F.col("avg_normalized_pace") <= F.col("pace_threshold")
    is_consistent = F.col("consistency_std_sec") <= F.col("consistency_threshold")
    return F.concat_ws(
        "-",
        F.when(is_fast, "Fast").otherwise("Slow"),
        F.when(is_consistent, "Consistent").otherwise("Inconsistent"),
    )


def with_consistency_standing(drivers: DataFrame, seasons: Groups) -> DataFrame:
    """Add each driver's consistency rank, quadrant and the quadrant thresholds."""
    ranked = seasons.with_rank(drivers, "consistency_std_sec", "consistency_rank")
    return with_field_thresholds(ranked, seasons).select(
        *ranked.columns,
        pace_quadrant().alias("pace_consistency_quadrant"),
        "pace_threshold",
        "consistency_threshold"
    )


def consistency_quadrants(laps: DataFrame) -> DataFrame:
    """Rank drivers by lap time standard deviation and assign each a pace and consistency quadrant."""
    return apply_per_group(
        materialise_and_count(driver_consistency(laps)),
        SEASON_KEYS,
        with_consistency_standing,
    )


def session_measures() -> list[Column]:
    """Return aggregates for a driver's mean qualifying pace and mean race pace."""
    return [
        mean_pace(is_qualifying()).alias("quali_avg_normalized_pace"),
        mean_pace(is_race()).alias("race_avg_normalized_pace"),
    ]


def session_pace(laps: DataFrame) -> DataFrame:
    """Compute `session_measures` per driver. Session types with no laps are null."""
    return aggregate_by_driver(laps, *session_measures())


def with_session_delta(drivers: DataFrame) -> DataFrame:
    """Add race pace minus qualifying pace, and flag drivers whose normalised pace is better in races."""
    delta = F.col("race_avg_normalized_pace") - F.col("quali_avg_normalized_pace")
    return drivers.withColumns(
        {
            "race_minus_quali_delta": delta,
            "sunday_overperformer": (delta < 0).eqNullSafe(True),
        }
    )


def circuit_adjusted_consistency(laps: DataFrame) -> DataFrame:
    """Rank drivers by the pooled within-race standard deviation of their lap times."""
    lap_time = F.col("lap_time_sec")
    num_laps = F.col("laps")
    sum_of_squares = F.col("squares")
    race_stats = (
        race_laps(laps)
        .groupBy(*DRIVER_KEYS, "race_name")
        .agg(
            F.count("*").alias("laps"),
            F.avg(lap_time).alias("mean"),
            sum_squared_deviations(lap_time).alias("squares"),
        )
    )
    driver_stats = aggregate_by_driver(
        race_stats,
        F.count("*").alias("races"),
        F.sum(num_laps).alias("laps"),
        round_float_noise(pooled_std(num_laps, F.col("mean"), sum_of_squares)).alias(
            "raw_std_sec"
        ),
        round_float_noise(
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(num_laps - 1)))
        ).alias("within_race_std_sec"),
    )
    return competition_rank(
        driver_stats, SEASON_KEYS, "within_race_std_sec", "within_race_rank"
    )


def pace_confidence_intervals(
    laps: DataFrame, resamples: int = RESAMPLES, seed: int = 42
) -> DataFrame:
    """Return each driver's mean pace with its standard error and 95% bootstrap interval (null for a single lap)."""
    return bootstrap_mean_interval(
        laps, DRIVER_KEYS, "normalized_pace", resamples, seed
    ).toDF(
        *DRIVER_KEYS,
        "total_laps",
        "avg_normalized_pace",
        "std_error",
        "pace_low",
        "pace_high"
    )
