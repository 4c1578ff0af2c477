"""Ingest job that builds raw season exports from the landed timing feed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintwise.functions.racing import QUALIFYING, RACE, SCORED_SESSIONS
from stintwise.laps.feed import raw_laps, session_report, skipped_sessions
from stintwise.operators.joins import Lookup, collect_lookup
from stintwise.operators.shaping import union_sessions
from stintwise.schemas import INGESTED_LAPS
from stintwise.sources.csv_files import missing_as_null, write_csv
from stintwise.sources.season_folders import read_seasons, write_seasons
from stintwise.sources.tables import Tables

log = logging.getLogger(__name__)

EXPORT_FOLDERS = {RACE: "race_laps", QUALIFYING: "quali_laps"}
# Parquet copy of the exported laps, read by the cleaning job.
STORED_FOLDER = "ingested"


@dataclass(frozen=True)
class IngestResult:
    """The stored laps, their row count, and the skipped sessions."""

    laps: DataFrame
    rows: int
    skipped: list[dict]


def log_skipped_sessions(skipped: Sequence[dict]) -> None:
    """Log each session that couldn't be loaded, with the reason."""
    for session in skipped:
        log.warning(
            "Skipped %(season)d %(race_name)s (%(session_type)s): %(reason)s, %(bad_rows)d of %(landed_rows)d rows bad",
            session,
        )


def judge_sessions(
    source: Tables,
    session_types: Sequence[str] = SCORED_SESSIONS,
    seasons: Sequence[int] | None = None,
) -> Lookup:
    """Collect `session_report` into a lookup with one row per scheduled session, scanning the feed once."""
    return collect_lookup(
        session_report(
            source.landed_laps, source.event_schedule, session_types, seasons
        )
    )


def _stored_folder(output_dir: str, session_type: str) -> str:
    return f"{output_dir}/{STORED_FOLDER}/{EXPORT_FOLDERS[session_type]}"


def ingest(
    source: Tables,
    output_dir: str,
    session_type: str,
    seasons: Sequence[int] | None = None,
    sessions: Lookup | None = None,
) -> IngestResult:
    """Write the quick race or qualifying laps of every championship round to `output_dir` as Parquet and CSV.

    Missing or corrupt sessions are reported and skipped. If `seasons` is given, only those seasons are read
    and overwritten. The result of `judge_sessions` can be passed as `sessions` and reused for both session types.
    """
    landed_df = source.landed_laps
    sessions = sessions or judge_sessions(source, [session_type], seasons)
    skipped_rows = skipped_sessions(sessions.frame).collect()
    skipped = [
        row.asDict() for row in sorted(skipped_rows) if row.session_type == session_type
    ]
    log_skipped_sessions(skipped)

    filtered_df = landed_df.filter(landed_df.session_type == session_type)
    laps_df = raw_laps(
        (
            filtered_df
            if seasons is None
            else filtered_df.filter(landed_df.season.isin(list(seasons)))
        ),
        sessions,
    )
    row_count = write_seasons(
        laps_df, _stored_folder(output_dir, session_type), seasons, format="parquet"
    )
    stored_df = read_seasons(
        source.spark, _stored_folder(output_dir, session_type), INGESTED_LAPS, seasons
    )
    export_dir = f"{output_dir}/{EXPORT_FOLDERS[session_type]}"
    write_csv(stored_df, export_dir, seasons=seasons)
    log.info("Wrote %d %s laps to %s", row_count, session_type.lower(), export_dir)
    return IngestResult(stored_df, row_count, skipped)


def read_ingested_laps(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all laps that `ingest` wrote to `output_dir`. Empty strings become null, as in a CSV round trip."""
    stored_dfs = (
        read_seasons(spark, _stored_folder(output_dir, session_type), INGESTED_LAPS)
        for session_type in EXPORT_FOLDERS
    )
    return missing_as_null(union_sessions(*stored_dfs)).withColumnRenamed(
        "record_id", "row_id"
    )
