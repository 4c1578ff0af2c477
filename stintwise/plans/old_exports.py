"""Import job for legacy CSV exports: load the parseable lines and quarantine the rest."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.files import claim_output_path
from stintwise.sources.export_lines import (
    LAP_COLUMNS,
    LOADED,
    REJECTED,
    SKIPPED,
    parse_lines,
)
from stintwise.workspace import observe_metrics

log = logging.getLogger(__name__)

_QUARANTINED = "quarantined"


class ImportResult(NamedTuple):
    """The typed laps, and the rejected lines with their file, line number and reason."""

    laps: DataFrame
    quarantine: DataFrame


def import_exports(lines_df: DataFrame, output_dir: str) -> ImportResult:
    """Parse the lines and write them to `output_dir`, partitioned by status: loaded, quarantined or skipped.

    A file with an invalid header is quarantined in full, including the header line.
    """
    status = F.when(F.isnotnull("reason"), _QUARANTINED).otherwise(
        F.coalesce("outcome", F.lit(SKIPPED))
    )
    outcome_counts = {
        outcome: F.count_if(F.col("outcome") == outcome)
        for outcome in (LOADED, REJECTED, SKIPPED)
    }
    parsed_df, observation = observe_metrics(
        parse_lines(lines_df).withColumn("shelf", status), **outcome_counts
    )
    path = f"{output_dir}/imported_lines.parquet"
    claim_output_path(lines_df.sparkSession, path)
    parsed_df.write.mode("overwrite").partitionBy("shelf").parquet(path)
    log.info(
        "Loaded %(loaded)d lines, rejected %(rejected)d and skipped %(skipped)d",
        observation.get,
    )

    stored_df = lines_df.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return ImportResult(
        laps=stored_df.filter(stored_df.shelf == LOADED).select(*LAP_COLUMNS),
        quarantine=stored_df.filter(stored_df.shelf == _QUARANTINED).select(
            "file_name", "line_no", "reason", "line_text"
        ),
    )
