"""The lap fields that arrive as text, in the feed and in CSV exports alike, and how each is read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.text import (
    duration_micros,
    duration_seconds,
    flag,
    is_boolean,
    is_integer,
    whole_number,
)

INTEGER_COLUMNS = ("lap_number", "stint", "race_position")
SECTORS = {
    "sector1_time": "sector1_sec",
    "sector2_time": "sector2_sec",
    "sector3_time": "sector3_sec",
}
DURATIONS = {"lap_time": "lap_time_sec", **SECTORS}


def typed_columns(whole_numbers: Sequence[str] = INTEGER_COLUMNS) -> dict[str, Column]:
    """The numbers and the accuracy flag as typed values under their own names, null where unreadable."""
    numbers = {name: whole_number(F.col(name)) for name in whole_numbers}
    return numbers | {"is_accurate": flag(F.col("is_accurate"))}


def duration_columns(durations: Mapping[str, str] = DURATIONS) -> dict[str, Column]:
    """The durations in seconds, null where unreadable."""
    return {name: duration_seconds(F.col(text)) for text, name in durations.items()}


def unreadable_field(whole_numbers: Sequence[str] = INTEGER_COLUMNS) -> Column:
    """The name of the first number or flag that is present but can't be read; null for a sound record.

    Durations don't count: timing systems routinely send a placeholder for a lap that they didn't time.
    """
    numbers = (F.when(~is_integer(F.col(name)), name) for name in whole_numbers)
    return F.coalesce(
        *numbers, F.when(~is_boolean(F.col("is_accurate")), "is_accurate")
    )


def with_lap_micros(laps: DataFrame) -> DataFrame:
    """Add ``lap_micros``, the lap time in whole microseconds, in which cutoffs can be tested exactly."""
    # As a plain column the parser would be copied into every filter that mentions it, and run again each
    # time. Nothing is pushed through a generator, and this one yields exactly one row.
    return laps.withColumn(
        "lap_micros", F.explode(F.array(duration_micros(F.col("lap_time"))))
    )
