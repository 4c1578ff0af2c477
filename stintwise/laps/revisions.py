"""Lap version history and imputation of missing lap and sector times."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.text import duration_micros, seconds
from stintwise.laps.feed import (
    current_laps,
    apply_per_driver_session,
    split_by_key_validity,
)
from stintwise.laps.fields import SECTORS, duration_columns, typed_columns
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.schemas import FEED_LAP_KEYS, LAP_DETAILS
from stintwise.workspace import materialise_and_count

TRACKED_FIELDS = tuple(name for name in LAP_DETAILS.names if not name.endswith("_ts"))


def correction_history(raw_laps: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each lap, with the validity interval and changed fields of every version.

    Redelivered records are deduplicated. ``changed_fields`` is null for the first version and empty if nothing changed.
    """

    def with_version_columns(df: DataFrame, lap_groups: Groups) -> DataFrame:
        numbered = lap_groups.with_row_number(
            df, ["sent_ts", "record_id"], "version_no"
        )
        lagged = lap_groups.with_previous(
            numbered, ["sent_ts", "record_id"], previous=F.struct(*TRACKED_FIELDS)
        )
        return lap_groups.with_previous(
            lagged, [F.desc("version_no")], valid_to=F.col("sent_ts")
        )

    valid_laps, _ = split_by_key_validity(raw_laps)
    parsed_laps = valid_laps.withColumns(typed_columns() | duration_columns())
    records = parsed_laps.select(
        "record_id", *FEED_LAP_KEYS, "sent_ts", *TRACKED_FIELDS
    ).distinct()
    changes = (
        F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
        for name in TRACKED_FIELDS
    )
    return apply_per_group(
        materialise_and_count(records), FEED_LAP_KEYS, with_version_columns
    ).select(
        "record_id",
        *FEED_LAP_KEYS,
        F.col("version_no").cast("int"),
        F.col("sent_ts").alias("valid_from"),
        "valid_to",
        *TRACKED_FIELDS,
        F.when(F.col("version_no") > 1, F.concat_ws(",", *changes)).alias(
            "changed_fields"
        ),
    )


def versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each lap's version valid at `as_of` from a `correction_history`, omitting laps not yet sent."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def recover_lap_times(raw_laps: DataFrame) -> DataFrame:
    """Return the current laps with missing times imputed. All arithmetic uses integer microseconds.

    A missing lap time falls back to the sum of the sectors, then to the time until the next lap of the same stint
    starts; ``lap_time_source`` records which was used. A single missing sector is then filled with the lap time
    minus the other two sectors, if the result is positive.
    """

    def with_next_lap(laps: DataFrame, driver_sessions: Groups) -> DataFrame:
        return driver_sessions.with_previous(
            laps, [F.desc("lap_number")], next=F.struct("lap_number", "stint", "start")
        )

    def impute_sector(sector_number: int, sector: Column) -> Column:
        return seconds(
            F.when(F.col("recovered_sector") == sector_number, remainder).otherwise(
                sector
            )
        )

    lap_times = current_laps(raw_laps).select(
        *FEED_LAP_KEYS,
        "record_id",
        "stint",
        "lap_micros",
        F.unix_micros("lap_start_ts").alias("start"),
        *(duration_micros(F.col(name)).alias(name) for name in SECTORS),
    )
    sectors = [F.col(name) for name in SECTORS]
    next_lap = F.col("next")
    is_consecutive = (next_lap.lap_number == F.col("lap_number") + 1) & (
        next_lap.stint == F.col("stint")
    )
    sources = {
        "feed": F.col("lap_micros"),
        "sectors": sum(sectors),
        "next_lap": F.when(
            is_consecutive & (next_lap.start > F.col("start")),
            next_lap.start - F.col("start"),
        ),
    }
    source = F.coalesce(
        *(F.when(time.isNotNull(), name) for name, time in sources.items()),
        F.lit("missing"),
    )
    remainder = F.col("time") - sum(map(F.zeroifnull, sectors))
    missing_sectors = F.array_compact(
        F.array(*(F.when(sector.isNull(), i) for i, sector in enumerate(sectors, 1)))
    )
    return (
        apply_per_driver_session(lap_times, raw_laps, with_next_lap)
        .withColumn("time", F.coalesce(*sources.values()))
        .withColumn(
            "recovered_sector",
            F.when(
                (F.size(missing_sectors) == 1) & (remainder > 0),
                F.get(missing_sectors, 0),
            ),
        )
        .select(
            *FEED_LAP_KEYS,
            "record_id",
            seconds("time").alias("lap_time_sec"),
            *(
                impute_sector(*numbered).alias(name)
                for numbered, name in zip(enumerate(sectors, 1), SECTORS.values())
            ),
            source.alias("lap_time_source"),
            "recovered_sector",
        )
    )
