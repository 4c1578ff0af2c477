"""Queries for driver history across rounds and seasons."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import history
from stintwise.laps.selections import complete_laps
from stintwise.sources.tables import Tables


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-to-date pace ranking after each round."""
    tables = Tables(spark, data_dir)
    return history.standings_by_round(tables.complete_laps, tables.event_schedule)


def rolling_driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's race pace through the season, with a three-race moving average."""
    tables = Tables(spark, data_dir)
    return history.rolling_form(tables.complete_laps, tables.event_schedule)


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's performance and team with the previous season."""
    return history.season_over_season(Tables(spark, data_dir).complete_laps)


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each driver's team tenures."""
    return history.team_tenures(Tables(spark, data_dir).landed_laps)


def career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one career summary row per driver, covering archived and newly cleaned seasons."""
    tables = Tables(spark, data_dir)
    facts = history.combine_seasons(
        tables.lap_facts, tables.raw_laps, tables.track_types
    )
    return history.career_summary(complete_laps(facts))
