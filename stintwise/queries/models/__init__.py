"""Predictions for the latest season."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import forecasts
from stintwise.sources.tables import Tables

log = logging.getLogger(__name__)


def race_pace_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pace of each race lap from qualifying form, tyres and race distance."""
    predictions, metrics = forecasts.race_pace_forecast(
        Tables(spark, data_dir).complete_laps
    )
    log.info(
        "Held-out root mean squared error: %s, against %s for the training mean",
        *metrics.first()
    )
    return predictions


def infer_stint_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stint's compound from its length and lap times, for use where the compound is missing."""
    predictions, metrics = forecasts.infer_stint_compounds(
        Tables(spark, data_dir).complete_laps
    )
    log.info(
        "Held-out accuracy: %s, against %s for the commonest compound", *metrics.first()
    )
    return predictions
