"""Queries that ingest the timing feed and audit its data quality."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.functions.racing import QUALIFYING, RACE
from stintwise.laps import feed, feed_audits
from stintwise.plans.ingest import ingest
from stintwise.plans.latest_laps import LatestLaps, split_live_and_late
from stintwise.plans.reports import write_field_sketches
from stintwise.plans.revisions import write_correction_history, write_repaired_laps
from stintwise.sources.tables import Tables
from stintwise.workspace import create_scratch_folder


def ingest_race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quick race laps of every championship round, tagged with their event."""
    return ingest(
        Tables(spark, data_dir), create_scratch_folder(spark, "ingest"), RACE
    ).laps


def ingest_qualifying_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quick qualifying laps of every championship round, tagged with their event."""
    return ingest(
        Tables(spark, data_dir), create_scratch_folder(spark, "ingest"), QUALIFYING
    ).laps


def skipped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled sessions that ingestion skips as missing or corrupt."""
    tables = Tables(spark, data_dir)
    return feed.skipped_sessions(
        feed.session_report(tables.landed_laps, tables.event_schedule)
    )


def quick_lap_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's 107% cutoff, the laps within it and the drivers with no lap within it."""
    return feed_audits.quick_lap_cutoffs(Tables(spark, data_dir).landed_laps)


def quick_lap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lap retention under stricter and looser quick-lap thresholds."""
    return feed_audits.threshold_sweep(Tables(spark, data_dir).landed_laps)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed laps remaining after each pipeline stage."""
    tables = Tables(spark, data_dir)
    return feed_audits.stage_row_counts(tables.landed_laps, tables.event_schedule)


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's redeliveries, corrections, missing times, sector errors and late records."""
    return feed_audits.feed_quality(Tables(spark, data_dir).landed_laps)


def missing_lap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of laps missing from the feed, so that they can be backfilled."""
    return feed_audits.missing_lap_ranges(Tables(spark, data_dir).landed_laps)


def upsert_latest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's live batch, then its late-arriving batch, and return the current laps."""
    latest_laps = LatestLaps(spark, create_scratch_folder(spark, "latest-laps"))
    for batch in split_live_and_late(Tables(spark, data_dir).landed_laps):
        latest_laps.merge(batch)
    return latest_laps.laps.read()


def lap_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each lap, with its validity interval and changes."""
    return write_correction_history(
        Tables(spark, data_dir).landed_laps, create_scratch_folder(spark, "history")
    )


def recover_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current laps, with missing lap and sector times derived from the surrounding timing data."""
    return write_repaired_laps(
        Tables(spark, data_dir).landed_laps, create_scratch_folder(spark, "repairs")
    ).laps


def approx_field_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver and team counts per round, per season and overall from stored sketches."""
    sketches = write_field_sketches(
        Tables(spark, data_dir).landed_laps, create_scratch_folder(spark, "field-sizes")
    )
    return feed_audits.field_sizes(sketches)
