"""A stored table with only the latest version of each lap, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.laps.feed import split_by_key_validity
from stintwise.laps.fields import duration_columns, typed_columns
from stintwise.schemas import (
    BIGINT,
    FEED_LAP_KEYS,
    INT,
    LANDED_LAPS,
    LAP_DETAILS,
    STRING,
    schema,
)
from stintwise.sources.merges import append_new_records, upsert_newer
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import stage

CURRENT_LAPS = schema(
    *schema(
        season=INT,
        round_number=INT,
        session_type=STRING,
        driver=STRING,
        lap_number=INT,
        record_id=BIGINT,
    ),
    *LAP_DETAILS,
)


class LatestLaps:
    """The feed's current laps, with a separate table for records missing a driver or lap number.

    Batches may arrive out of order or be replayed. Each is applied as one atomic commit.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.laps = StoredTable(
            spark, f"{base_dir}/current_laps", CURRENT_LAPS, FEED_LAP_KEYS
        )
        self.unidentified = StoredTable(
            spark, f"{base_dir}/unidentified_records", LANDED_LAPS
        )

    def merge(self, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch of landed records and return the inserted or updated laps."""
        if self.laps.version >= 0:
            # Stage the batch: the merge reads it several times, and it may be a small subset of a large feed.
            batch_df = stage(batch_df)
        identified_df, unidentified_df = split_by_key_validity(batch_df)
        append_new_records(
            self.unidentified, self.unidentified.version + 1, unidentified_df
        )
        typed_df = identified_df.withColumns(typed_columns() | duration_columns())
        return upsert_newer(self.laps, self.laps.version + 1, typed_df)


def split_live_and_late(
    landed_df: DataFrame, late_after_seconds: int = 600
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into its two usual batches: live records sent soon after lap start, and late-arriving ones."""
    delay_seconds = F.unix_seconds("sent_ts") - F.unix_seconds("lap_start_ts")
    is_live = (delay_seconds <= late_after_seconds).eqNullSafe(True)
    return landed_df.filter(is_live), landed_df.filter(~is_live)
