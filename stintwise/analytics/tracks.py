"""Driver performance by track type, both individually and relative to the team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import (
    PACE_TOTALS,
    lap_count,
    mean_pace,
    mean_pace_from_totals,
    pace_totals,
    aggregate_by_driver,
)
from stintwise.functions.numeric import label_of_smallest, pooled_mean, stable_std
from stintwise.functions.racing import TRACK_TYPES
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.schemas import DRIVER_KEYS, TEAM_KEYS
from stintwise.workspace import MaterialisedFrame, materialise_and_count


def _suffix(track_type: str) -> str:
    return track_type.lower().replace("-", "_")


def _track_type_conditions() -> dict[str, Column]:
    return {
        _suffix(track_type): F.col("track_type") == track_type
        for track_type in sorted(TRACK_TYPES)
    }


def track_stats(laps: DataFrame) -> DataFrame:
    """Compute mean pace, lap time standard deviation and lap count per driver and stored track type."""
    return laps.groupBy(*DRIVER_KEYS, "track_type").agg(
        mean_pace().alias("track_type_avg_norm_pace"),
        stable_std(F.col("lap_time_sec")).alias("track_type_consistency_std_sec"),
        F.count("*").alias("track_type_laps"),
    )


def track_measures() -> list[Column]:
    """Return aggregate expressions for `track_stats` pivoted on every known track type, null if it has no laps."""
    conditions = _track_type_conditions()
    lap_time = F.col("lap_time_sec")
    return [
        *(
            mean_pace(condition).alias(f"avg_norm_pace_{name}")
            for name, condition in conditions.items()
        ),
        *(
            stable_std(F.when(condition, lap_time)).alias(f"consistency_std_{name}")
            for name, condition in conditions.items()
        ),
        *(
            lap_count(condition).alias(f"laps_{name}")
            for name, condition in conditions.items()
        ),
    ]


def specialist_track_type() -> Column:
    """Return the track type with the lowest mean pace among a driver's `track_measures`."""
    return label_of_smallest(
        {
            track_type: F.col(f"avg_norm_pace_{_suffix(track_type)}")
            for track_type in TRACK_TYPES
        }
    )


def track_pivot(laps: DataFrame) -> DataFrame:
    """Compute `track_measures` for each driver."""
    return aggregate_by_driver(laps, *track_measures())


def track_type_profile(laps: DataFrame) -> DataFrame:
    """Return each driver's pace, consistency and lap count per track type, plus their fastest track type."""
    return track_pivot(laps).withColumn(
        "specialist_track_type", specialist_track_type()
    )


def track_pace_totals(laps: DataFrame) -> MaterialisedFrame:
    """Materialise pace totals per season, driver, team and track type, using the team recorded on each lap."""
    return materialise_and_count(
        pace_totals(laps, [*DRIVER_KEYS, "team", "track_type"])
    )


def team_track_delta(track_totals: MaterialisedFrame) -> DataFrame:
    """Compare each `track_pace_totals` row with the team mean for that track type, which includes the driver."""

    def with_team_totals(df: DataFrame, teams: Groups) -> DataFrame:
        return teams.with_aggregates(
            df, **{f"team_{name}": F.sum(name) for name in PACE_TOTALS}
        )

    driver_pace = mean_pace_from_totals()
    team_pace = mean_pace_from_totals("team_")
    return apply_per_group(
        track_totals, [*TEAM_KEYS, "track_type"], with_team_totals
    ).select(
        *DRIVER_KEYS,
        "team",
        "track_type",
        "laps",
        driver_pace.alias("driver_track_avg_norm_pace"),
        team_pace.alias("team_track_avg_norm_pace"),
        (driver_pace - team_pace).alias("delta_to_team_by_track_type"),
    )


def team_delta_measures() -> list[Column]:
    """Return aggregate expressions that pivot `team_track_delta`, weighting a driver's teams by lap count."""
    delta = F.col("delta_to_team_by_track_type")
    laps = F.col("laps")
    return [
        pooled_mean(F.when(condition, laps), delta).alias(f"delta_to_team_{name}")
        for name, condition in _track_type_conditions().items()
    ]


def driver_effect() -> Column:
    """Aggregate `team_track_delta` to its mean absolute value. Near zero, the car rather than the driver explains pace."""
    return F.avg(F.abs("delta_to_team_by_track_type")).alias(
        "avg_abs_track_type_team_delta"
    )


def driver_effect_by_track(track_totals: MaterialisedFrame) -> DataFrame:
    """Compute each driver's pace delta to their team per track type, and the mean absolute delta."""
    return aggregate_by_driver(
        team_track_delta(track_totals), *team_delta_measures(), driver_effect()
    )
