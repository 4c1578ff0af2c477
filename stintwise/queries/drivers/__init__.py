"""Queries for the driver scorecard, its individual sections and other per-season driver metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.analytics import pace, scorecard, tracks
from stintwise.analytics.reports import CLUSTER_COLUMNS
from stintwise.operators import profiling
from stintwise.schemas import SEASON_KEYS
from stintwise.sources.tables import Tables


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver and season with pace, consistency, session, tyre, track and teammate metrics."""
    return scorecard.driver_scorecard(Tables(spark, data_dir).complete_laps)


def driver_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by normalised pace and compare each with their team's average."""
    return pace.pace_ranking(Tables(spark, data_dir).complete_laps)


def pace_consistency_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by lap-time variability and classify them as fast or slow, consistent or inconsistent."""
    return pace.consistency_quadrants(Tables(spark, data_dir).complete_laps)


def race_vs_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's race pace with their qualifying pace."""
    return pace.with_session_delta(
        pace.session_pace(Tables(spark, data_dir).complete_laps)
    )


def circuit_adjusted_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by within-race variability, which is unaffected by differences in circuit length."""
    return pace.circuit_adjusted_consistency(Tables(spark, data_dir).complete_laps)


def pace_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each driver's mean pace. Fewer laps give wider intervals."""
    return pace.pace_confidence_intervals(Tables(spark, data_dir).complete_laps)


def track_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pace, variability and lap count per track type, and their best track type."""
    return tracks.track_type_profile(Tables(spark, data_dir).complete_laps)


def team_track_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pace delta to their team, per track type."""
    return tracks.team_track_delta(
        tracks.track_pace_totals(Tables(spark, data_dir).complete_laps)
    )


def driver_effect_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's deviation from their car's baseline pace, per track type and on average."""
    return tracks.driver_effect_by_track(
        tracks.track_pace_totals(Tables(spark, data_dir).complete_laps)
    )


def specialist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's drivers by their best track type."""
    return profiling.value_counts(
        track_type_profile(spark, data_dir),
        SEASON_KEYS,
        "specialist_track_type",
        "drivers",
    )


def _build_report_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver report for null profiling. Cluster columns are never null, so placeholders avoid a model fit."""
    drivers = scorecard.unrounded_scorecard(Tables(spark, data_dir).complete_laps)
    return drivers.withColumns(dict.fromkeys(CLUSTER_COLUMNS, F.lit(True)))


def scorecard_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen columns with the most nulls in each season's driver report."""
    return profiling.top_null_columns(
        _build_report_skeleton(spark, data_dir), SEASON_KEYS
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in every column of each season's driver report."""
    return profiling.null_profile(_build_report_skeleton(spark, data_dir), SEASON_KEYS)


def track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pace, variability and lap count per driver and stored track type, including unknown types."""
    return tracks.track_stats(Tables(spark, data_dir).complete_laps)
