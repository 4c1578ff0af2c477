"""Transform raw exports into lap facts: validate, trim outliers, normalise, classify and number.

The order of steps matters. Outlier trimming considers only accurate laps, and session baselines and
lap positions within a stint are computed over the laps that remain.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.racing import DEFAULT_TRACK_TYPE, is_race
from stintwise.functions.text import duration_micros, seconds
from stintwise.laps.fields import SECTORS, duration_columns, with_lap_micros
from stintwise.operators.groups import (
    Groups,
    SmallGroups,
    apply_per_group,
    quantile_summary,
)
from stintwise.operators.joins import Lookup, collect_lookup
from stintwise.schemas import EXPORT_KEYS, LAP_FACTS, SESSION_KEYS, STINT_KEYS
from stintwise.session import max_group_rows
from stintwise.workspace import materialise

TRIM_PERCENT = 99


def lap_time_counts(raw: DataFrame) -> DataFrame:
    """Count ``laps`` by session, accuracy flag and lap time.

    Cutoffs, baselines and audits are all derived from this table, so they share a single scan of the
    exports. Its size is bounded by the number of sessions and the timing resolution, not by the lap count.
    """
    lap_micros = duration_micros(F.col("lap_time")).alias("lap_micros")
    return materialise(
        raw.groupBy(*SESSION_KEYS, "is_accurate", lap_micros).agg(
            F.count("*").alias("laps")
        )
    )


def accurate_timed_laps(laps: DataFrame) -> DataFrame:
    """Filter laps or lap time counts to accurate rows with a non-null time. A null flag counts as inaccurate."""
    return laps.filter(F.col("is_accurate") & F.isnotnull("lap_micros"))


def trim_cutoffs(
    counts: DataFrame, keys: Sequence[str] = EXPORT_KEYS, percent: int = TRIM_PERCENT
) -> DataFrame:
    """Compute the exact percentile of each group's valid lap times from `lap_time_counts`.

    A lap is below ``cutoff_sec`` if and only if its time in microseconds is below ``limit_micros``.
    """
    summary = quantile_summary(
        accurate_timed_laps(counts), keys, F.col("lap_micros"), percent, F.col("laps")
    )
    return summary.select(
        *keys,
        F.col("rows").alias("valid_laps"),
        F.col("rows_below").alias("kept_laps"),
        seconds("quantile").alias("cutoff_sec"),
        F.col("ceiling").alias("limit_micros"),
    )


def session_fastest_lap() -> Column:
    """Aggregate: the fastest valid time in a session's `lap_time_counts`. Null if ``race_name`` is null.

    Trimming removes only slow laps, so any session with laps remaining retains its fastest.
    """
    return F.min(
        F.when(F.col("is_accurate") & F.isnotnull("race_name"), F.col("lap_micros"))
    )


@dataclass(frozen=True)
class LapTimes:
    """Lap time statistics over the full exports, required to clean individual laps."""

    counts: DataFrame
    cutoffs: DataFrame

    @classmethod
    def of(cls, raw: DataFrame, percent: int = TRIM_PERCENT) -> "LapTimes":
        """Eagerly compute `lap_time_counts` and `trim_cutoffs` for the exports."""
        counts = lap_time_counts(raw)
        return cls(counts, collect_lookup(trim_cutoffs(counts, percent=percent)).frame)

    @cached_property
    def sessions(self) -> Lookup:
        """Per-session lookup of ``session_rows``, the ``fastest_micros`` baseline and the export's ``limit_micros``."""
        aggregations = F.sum("laps").alias("session_rows"), session_fastest_lap().alias(
            "fastest_micros"
        )
        limits = self.cutoffs.select(*EXPORT_KEYS, "limit_micros")
        return collect_lookup(
            self.counts.groupBy(*SESSION_KEYS)
            .agg(*aggregations)
            .join(limits, list(EXPORT_KEYS))
        )


def quantile_trim(laps: DataFrame, sessions: Lookup) -> DataFrame:
    """Join laps to `LapTimes.sessions` and keep those strictly below the cutoff for their season and session type."""
    return sessions.join_to(laps, SESSION_KEYS, "inner").filter(
        F.col("lap_micros") < F.col("limit_micros")
    )


def normalised_pace(laps: DataFrame) -> DataFrame:
    """Add the lap time in seconds and its ratio to the session's fastest, which is comparable across circuits."""
    lap_time = seconds("lap_micros")
    pace = F.try_divide(lap_time, seconds("fastest_micros"))
    return laps.withColumns({"lap_time_sec": lap_time, "normalized_pace": pace})


def track_type(
    laps: DataFrame, track_types: DataFrame, default: str = DEFAULT_TRACK_TYPE
) -> DataFrame:
    """Add ``track_type`` by joining on the exact circuit name, using `default` for unmatched circuits.

    The lookup is a stored table, so Spark can broadcast it automatically based on its size statistics.
    """
    return (
        laps.join(track_types, "circuit", "left")
        .select(*laps.columns, "track_type")
        .fillna({"track_type": default})
    )


def lap_in_stint(laps: DataFrame, size_reference: DataFrame | None) -> DataFrame:
    """Number each race stint's laps consecutively from 1. Missing laps leave no gaps, so this is not tyre age.

    `size_reference`, such as the unfiltered laps, is used to detect oversized stints. Pass None if there are none.
    """
    is_in_stint = (
        is_race()
        & F.isnotnull("race_name")
        & F.isnotnull("driver")
        & F.isnotnull("stint")
    )
    # Salt laps outside any stint with their row ID, so null keys don't skew a single partition.
    salt = F.when(~is_in_stint, F.col("row_id"))

    def add_lap_in_stint(df: DataFrame, stints: Groups) -> DataFrame:
        numbered = stints.with_row_number(
            df, [F.asc_nulls_last("lap_number"), "row_id"], "lap_in_stint"
        )
        return numbered.withColumn(
            "lap_in_stint", F.when(is_in_stint, F.col("lap_in_stint").cast("int"))
        )

    keys = (*STINT_KEYS, "loner")
    salted_laps = laps.withColumn("loner", salt)
    if size_reference is None:
        return add_lap_in_stint(salted_laps, SmallGroups(keys)).drop("loner")
    return apply_per_group(
        salted_laps, keys, add_lap_in_stint, size_reference.withColumn("loner", salt)
    ).drop("loner")


def clean_laps(
    raw: DataFrame, track_types: DataFrame, lap_stats: LapTimes
) -> DataFrame:
    """Build all lap fact columns except ``lap_in_stint``, without shuffling the laps."""
    return (
        with_lap_micros(raw)
        .transform(accurate_timed_laps)
        .transform(quantile_trim, lap_stats.sessions)
        .transform(normalised_pace)
        .transform(track_type, track_types)
        .withColumns(duration_columns(SECTORS))
        .select(*(name for name in LAP_FACTS.names if name != "lap_in_stint"))
    )


def lap_facts(
    raw: DataFrame, track_types: DataFrame, lap_stats: LapTimes | None = None
) -> DataFrame:
    """Build the lap fact table from race and qualifying exports. Laps are not deduplicated.

    If `lap_stats` covers the full exports, `raw` may contain only a subset of their sessions.
    """
    lap_stats = lap_stats or LapTimes.of(raw)
    # A stint can be too large for one task only if its session is.
    max_session_rows = max(
        (session.session_rows for session in lap_stats.sessions.frame.collect()),
        default=0,
    )
    size_reference = (
        raw if max_session_rows > max_group_rows(raw.sparkSession) else None
    )
    return lap_in_stint(clean_laps(raw, track_types, lap_stats), size_reference).select(
        *LAP_FACTS.names
    )
