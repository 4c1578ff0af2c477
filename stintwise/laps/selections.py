"""Filters that select the subsets of the lap fact table used to compute metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.racing import DRY_COMPOUNDS, is_championship_round, is_race
from stintwise.functions.text import normalise_label
from stintwise.operators.joins import join_summary

REQUIRED_COLUMNS = (
    "driver",
    "team",
    "session_type",
    "track_type",
    "lap_time_sec",
    "normalized_pace",
)


def filter_not_null(laps: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this is pushed down to the scan."""
    return laps.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def replace_nan_with_null(facts: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns. Archived facts use NaN for missing values."""
    return facts.withColumns(
        {
            name: F.nanvl(name, F.lit(None))
            for name, dtype in facts.dtypes
            if dtype == "double"
        }
    )


def complete_laps(facts: DataFrame) -> DataFrame:
    """Return laps with all required columns populated and the compound upper-cased. NaN is treated as null."""
    valid_laps = filter_not_null(facts, *REQUIRED_COLUMNS).filter(
        ~F.isnan("lap_time_sec") & ~F.isnan("normalized_pace")
    )
    return replace_nan_with_null(valid_laps).withColumn(
        "compound", normalise_label(F.col("compound"))
    )


def race_laps(laps: DataFrame) -> DataFrame:
    """Return race laps with a non-null ``race_name``."""
    return filter_not_null(laps.filter(is_race()), "race_name")


def race_stint_laps(laps: DataFrame) -> DataFrame:
    """Return `race_laps` with non-null ``stint`` and ``lap_in_stint``."""
    return filter_not_null(race_laps(laps), "stint", "lap_in_stint")


def dry_laps(laps: DataFrame) -> DataFrame:
    """Filter `complete_laps` output to dry tyre compounds, across all session types."""
    return laps.filter(F.col("compound").isin(*DRY_COMPOUNDS))


def with_round_number(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``round_number`` by joining to championship rounds on season and race name. Unmatched laps are dropped."""
    rounds = schedule.filter(is_championship_round()).withColumnRenamed(
        "event_name", "race_name"
    )
    return join_summary(
        laps,
        rounds.select("season", "race_name", "round_number"),
        ["season", "race_name"],
        "inner",
    )
