"""Intermediate tables of the season pipeline, for tracing a lap or metric through its steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.racing import RACE
from stintwise.functions.text import seconds
from stintwise.laps import cleaning, feed, selections
from stintwise.laps.fields import (
    DURATIONS,
    duration_columns,
    typed_columns,
    with_lap_micros,
)
from stintwise.operators import profiling, shaping
from stintwise.plans.ingest import judge_sessions
from stintwise.schemas import (
    FEED_LAP_KEYS,
    FEED_SESSION_KEYS,
    SEASON_KEYS,
    SESSION_KEYS,
)
from stintwise.sources.tables import Tables


def _with_seconds(laps: DataFrame, *columns: str) -> DataFrame:
    return laps.select(
        *columns, "driver", "team", seconds("lap_micros").alias("lap_time_sec")
    )


def season_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each championship race and qualifying session with its landed row count, fastest time and load status."""
    tables = Tables(spark, data_dir)
    return feed.session_report(tables.landed_laps, tables.event_schedule).select(
        *FEED_SESSION_KEYS,
        "race_name",
        "landed_rows",
        seconds("fastest_micros").alias("fastest_sec"),
        F.isnull("reason").alias("is_loaded"),
    )


def single_session(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    event: str = "Velmora",
    session_type: str = RACE,
) -> DataFrame:
    """Return one session's typed records, with times in seconds. The event name is fuzzy-matched."""
    tables = Tables(spark, data_dir)
    records = feed.select_session(
        tables.landed_laps, tables.event_schedule, season, event, session_type
    )
    typed_records = records.withColumns(typed_columns() | duration_columns())
    return typed_records.select(
        "record_id", *FEED_LAP_KEYS, "team", "stint", "compound", *DURATIONS.values()
    )


def attach_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event attributes that ingestion joins to each record of a loadable session, before lap filtering."""
    tables = Tables(spark, data_dir)
    enriched_laps = feed.attach_event(tables.landed_laps, judge_sessions(tables))
    return enriched_laps.select(
        "record_id",
        *FEED_SESSION_KEYS,
        "race_name",
        "circuit",
        "event_location",
        "country",
    )


def quick_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the 107% rule in every session, including sprints and practice."""
    return _with_seconds(
        feed.quick_laps(Tables(spark, data_dir).landed_laps),
        "record_id",
        *FEED_SESSION_KEYS,
    )


def accurate_timed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to outlier trimming: exported laps that are accurate and have a parseable time."""
    valid_laps = cleaning.accurate_timed_laps(
        with_lap_micros(Tables(spark, data_dir).raw_laps)
    )
    return _with_seconds(valid_laps, "row_id", *SESSION_KEYS)


def quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported laps remaining after outlier trimming."""
    raw_laps = Tables(spark, data_dir).raw_laps
    valid_laps = cleaning.accurate_timed_laps(with_lap_micros(raw_laps))
    return _with_seconds(
        cleaning.quantile_trim(valid_laps, cleaning.LapTimes.of(raw_laps).sessions),
        "row_id",
        *SESSION_KEYS,
    )


def complete_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap facts used by the reports."""
    return Tables(spark, data_dir).complete_laps


def race_stint_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap facts used by the degradation metrics."""
    return selections.race_stint_laps(Tables(spark, data_dir).complete_laps)


def dry_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap facts used by the compound metrics."""
    return selections.dry_laps(Tables(spark, data_dir).complete_laps)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the lap fact table per season."""
    return profiling.table_shape(Tables(spark, data_dir).lap_facts, SEASON_KEYS)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the lap fact table."""
    return shaping.preview(
        selections.replace_nan_with_null(Tables(spark, data_dir).lap_facts),
        ["season", "row_id"],
    )
