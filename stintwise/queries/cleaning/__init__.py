"""Queries that build the lap fact table and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.laps import cleaning_audits
from stintwise.laps.cleaning import LapTimes
from stintwise.plans import lap_facts
from stintwise.plans.refresh import StoredFacts, exclude_latest_round
from stintwise.sources.tables import Tables
from stintwise.workspace import create_scratch_folder


def build_lap_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one validated, numbered, normalised and classified fact table from both raw exports."""
    tables = Tables(spark, data_dir)
    return lap_facts.build_lap_facts(
        tables.raw_laps, tables.track_types, create_scratch_folder(spark, "facts")
    ).facts


def refresh_lap_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows changed by an incremental load of each season's latest round."""
    tables = Tables(spark, data_dir)
    stored_facts = StoredFacts(spark, create_scratch_folder(spark, "refresh"))
    stored_facts.rebuild(
        exclude_latest_round(tables.raw_laps, tables.event_schedule), tables.track_types
    )
    return stored_facts.refresh(tables.raw_laps, tables.track_types)


def validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the laps rejected by validation, by export and reason."""
    return cleaning_audits.validation_audit(
        LapTimes.of(Tables(spark, data_dir).raw_laps)
    )


def session_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's fastest clean lap (the pace baseline) and its driver."""
    return cleaning_audits.session_fastest_laps(Tables(spark, data_dir).raw_laps)


def trim_bias_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the laps removed from each race by season-wide and per-race outlier trimming."""
    return cleaning_audits.trim_bias(Tables(spark, data_dir).raw_laps)


def approx_trim_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's approximate outlier cutoff and how many laps it would keep."""
    return cleaning_audits.approx_trim_cutoffs(Tables(spark, data_dir).raw_laps)


def track_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which circuits fall back to the default track type, flagging spelling mismatches."""
    tables = Tables(spark, data_dir)
    return cleaning_audits.track_type_coverage(tables.raw_laps, tables.track_types)


def lap_facts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stints in the stored fact table that violate each cleaning rule."""
    tables = Tables(spark, data_dir)
    return cleaning_audits.lap_facts_audit(tables.lap_facts, tables.track_types)
