"""Cleaning job that builds the lap fact table from raw exports, as Parquet for Spark and CSV for dashboards."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stintwise.laps.cleaning import LapTimes, lap_facts
from stintwise.laps.cleaning_audits import validation_audit
from stintwise.operators.shaping import PREVIEW_ROWS
from stintwise.schemas import LAP_FACTS
from stintwise.session import run_concurrently
from stintwise.sources.csv_files import read_csv, write_csv
from stintwise.sources.tables import Tables
from stintwise.workspace import collect_small, write_table

log = logging.getLogger(__name__)

FACTS_FOLDER = "lap_facts"


@dataclass(frozen=True)
class FactBuildResult:
    """The stored fact table, its row count, and the counts of rows that validation removed from each export."""

    facts: DataFrame
    rows: int
    validation: list[dict]


def export_lap_facts(facts_df: DataFrame, output_dir: str) -> tuple[DataFrame, int]:
    """Write a fact table to `output_dir` as CSV. Return the table read back from CSV and its row count."""
    export_dir = f"{output_dir}/{FACTS_FOLDER}"
    row_count = write_csv(facts_df, export_dir)
    log.info(
        "Wrote %d rows of %d columns to %s",
        row_count,
        len(facts_df.columns),
        export_dir,
    )
    return read_csv(facts_df.sparkSession, export_dir, LAP_FACTS), row_count


def build_lap_facts(
    raw_df: DataFrame, track_types_df: DataFrame, output_dir: str
) -> FactBuildResult:
    """Clean the raw exports and write the fact table to `output_dir`, overwriting any existing table."""
    lap_times = LapTimes.of(raw_df)
    location = Tables(raw_df.sparkSession, output_dir).location("lap_facts")
    facts_df, audit_rows = run_concurrently(
        raw_df.sparkSession,
        lambda: write_table(
            lap_facts(raw_df, track_types_df, lap_times), location.path
        ),
        lambda: collect_small(validation_audit(lap_times)),
    )
    validation = [row.asDict() for row in sorted(audit_rows)]
    for export_stats in validation:
        log.info(
            "Validation removed %(removed_rows)d of %(input_rows)d rows (%(season)d %(session_type)s)",
            export_stats,
        )

    _, row_count = export_lap_facts(facts_df, output_dir)
    for row in facts_df.take(PREVIEW_ROWS):
        log.info("%s", row)
    return FactBuildResult(facts_df, row_count, validation)
