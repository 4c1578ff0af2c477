"""Queries for team performance and teammate comparisons."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import ratings, teams
from stintwise.plans.reports import write_pace_cube
from stintwise.sources.tables import Tables
from stintwise.workspace import create_scratch_folder


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by pace, with their race-day form and the spread between their drivers."""
    return teams.team_scorecard(Tables(spark, data_dir).complete_laps)


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each driver beat their teammates in the same session, and by what margin."""
    return teams.teammate_head_to_head(Tables(spark, data_dir).complete_laps)


def dashboard_pace_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pace for every combination of the dashboard's team, session, track type and compound filters."""
    return write_pace_cube(
        Tables(spark, data_dir).lap_facts, create_scratch_folder(spark, "cube")
    )


def approx_pace_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pace percentiles per team and session type, for box plots."""
    return teams.approx_pace_distribution(Tables(spark, data_dir).complete_laps)


def driver_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose pace into driver and car effects using teammate comparisons and team changes."""
    return ratings.driver_car_effects(Tables(spark, data_dir).complete_laps)


def teammate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of comparable drivers: the connected components formed by shared teams."""
    return ratings.teammate_networks(Tables(spark, data_dir).complete_laps)


def teammate_duel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bradley-Terry ratings from teammate head-to-heads, with more credit for beating a strong teammate."""
    return ratings.bradley_terry_ratings(Tables(spark, data_dir).complete_laps)
