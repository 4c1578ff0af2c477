"""Queries for tyre degradation and compound performance."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import tyres
from stintwise.sources.tables import Tables


def stint_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race stint's degradation slope in seconds per lap."""
    return tyres.stint_slopes(Tables(spark, data_dir).complete_laps)


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by how well they preserve their tyres."""
    return tyres.tyre_degradation(Tables(spark, data_dir).complete_laps)


def compound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pace and lap count on soft, medium and hard tyres, and their best compound."""
    return tyres.compound_profile(Tables(spark, data_dir).complete_laps)


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time lost at each lap of a stint, per dry compound and track type."""
    return tyres.degradation_curves(Tables(spark, data_dir).complete_laps)


def fuel_corrected_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's tyre degradation, corrected for fuel burn."""
    return tyres.fuel_corrected_degradation(Tables(spark, data_dir).complete_laps)


def tyre_cliffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change point in each long stint's degradation rate, with the rates before and after."""
    return tyres.tyre_cliffs(Tables(spark, data_dir).complete_laps)


def anomalous_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps that passed cleaning but are outliers within their stint."""
    return tyres.anomalous_laps(Tables(spark, data_dir).complete_laps)


def compound_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver and dry compound, with pace and lap count."""
    return tyres.compound_pace(Tables(spark, data_dir).complete_laps)
