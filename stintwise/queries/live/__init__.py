"""Streaming queries for the live tables. Each runs until it has processed all available landed records."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.sources.tables import Tables
from stintwise.streaming.drivers import DriverPace, DriverRuns, StintDegradation
from stintwise.streaming.ingest import LapIngest
from stintwise.streaming.live import LiveTable, read_feed_stream
from stintwise.streaming.sessions import (
    FastestLapHistory,
    SessionLeaderboard,
    TrackWindows,
)
from stintwise.workspace import create_scratch_folder


def _run_live_table(
    table_cls: type[LiveTable], spark: SparkSession, data_dir: str
) -> DataFrame:
    feed = read_feed_stream(spark, Tables(spark, data_dir).location("landed_laps").path)
    return table_cls(spark, create_scratch_folder(spark, "live")).catch_up(feed)


def stream_lap_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a typed, deduplicated lap table, quarantining invalid records."""
    return _run_live_table(LapIngest, spark, data_dir)


def stream_session_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's best-lap leaderboard, accounting for corrections and retracted laps."""
    return _run_live_table(SessionLeaderboard, spark, data_dir)


def stream_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's season pace and consistency against continuously updated baselines."""
    return _run_live_table(DriverPace, spark, data_dir)


def stream_stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degradation rate of each race stint using actual lap numbers."""
    return _run_live_table(StintDegradation, spark, data_dir)


def stream_track_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each session's traffic, pace and flags over ten-minute sliding windows."""
    return _run_live_table(TrackWindows, spark, data_dir)


def stream_driver_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each driver's laps into runs separated by garage time or stoppages."""
    return _run_live_table(DriverRuns, spark, data_dir)


def stream_fastest_lap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps that set a new fastest time in their session."""
    return _run_live_table(FastestLapHistory, spark, data_dir)
