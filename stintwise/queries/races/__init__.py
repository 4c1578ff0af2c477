"""Queries for session-level analysis."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import races
from stintwise.functions.racing import RACE
from stintwise.laps.feed import filter_championship_races
from stintwise.plans import exploration
from stintwise.sources.tables import Tables


def race_exploration(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    event: str = "Velmora",
    session_type: str = RACE,
) -> DataFrame:
    """Return one session's drivers from most to least consistent. The event name is fuzzy-matched."""
    return exploration.explore(
        Tables(spark, data_dir), season, event, session_type
    ).drivers


def race_lap_table(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    event: str = "Velmora",
    session_type: str = RACE,
) -> DataFrame:
    """Return one session's quick laps, with lap and sector times in seconds and the lap number within the stint."""
    return exploration.race_lap_table(
        Tables(spark, data_dir), season, event, session_type
    )


def driver_lap_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend chart's lap-by-lap series for each driver and race."""
    return races.lap_trends(
        filter_championship_races(Tables(spark, data_dir).landed_laps)
    )


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's best sector times per session and show where they lose time to the fastest."""
    return races.ideal_laps(Tables(spark, data_dir).complete_laps)


def team_top_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top five laps per season, relative to the fastest lap of their session."""
    return races.team_top_laps(Tables(spark, data_dir).landed_laps)


def tyre_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound sequences used in each race and the resulting positions."""
    return races.tyre_strategies(Tables(spark, data_dir).landed_laps)


def pit_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by time lost in pit stops."""
    return races.pit_stop_losses(Tables(spark, data_dir).landed_laps)


def track_status_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the race laps run under flags or safety cars and measure their slowdown."""
    return races.track_status_impact(Tables(spark, data_dir).landed_laps)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions gained, positions lost and laps led per driver and race."""
    return races.position_changes(Tables(spark, data_dir).landed_laps)


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tyre change in each race, with the time lost."""
    return races.pit_stops(Tables(spark, data_dir).landed_laps)
