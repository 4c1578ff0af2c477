"""Jobs that write the feed's correction history and its laps with missing times recovered."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.laps.revisions import (
    correction_history,
    recover_lap_times,
    versions_as_of,
)
from stintwise.workspace import collect_small, write_table

log = logging.getLogger(__name__)

HISTORY_TABLE = "lap_history.parquet"
REPAIRED_TABLE = "repaired_laps.parquet"


def write_correction_history(landed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write every version of every lap to `output_dir`, overwriting any existing history."""
    return write_table(correction_history(landed_df), f"{output_dir}/{HISTORY_TABLE}")


def read_laps_as_of(spark: SparkSession, base_dir: str, as_of: datetime) -> DataFrame:
    """Read a point-in-time snapshot of the laps from the history table in `base_dir`."""
    return versions_as_of(spark.read.parquet(f"{base_dir}/{HISTORY_TABLE}"), as_of)


class RepairResult(NamedTuple):
    """The stored laps, their counts by lap time source, and the number of laps with a recovered sector."""

    laps: DataFrame
    by_source: dict[str, int]
    recovered_sectors: int


def write_repaired_laps(landed_df: DataFrame, output_dir: str) -> RepairResult:
    """Write the current laps, with missing times recovered, to `output_dir`, overwriting any existing table."""
    laps_df = write_table(
        recover_lap_times(landed_df), f"{output_dir}/{REPAIRED_TABLE}"
    )
    counts = sorted(
        collect_small(
            laps_df.groupBy("lap_time_source").agg(
                F.count("*"), F.count("recovered_sector")
            )
        )
    )
    result = RepairResult(
        laps_df,
        {source: count for source, count, _ in counts},
        sum(sector_count for *_, sector_count in counts),
    )
    log.info(
        "Lap times by source: %s; sectors recovered: %d",
        result.by_source,
        result.recovered_sectors,
    )
    return result
