"""Data quality audits of the timing feed and of the ingest filters applied to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.racing import QUICK_LAP_PERCENT, is_quick, is_scored_session
from stintwise.functions.text import (
    MICROS_PER_SECOND,
    duration_micros,
    flag,
    seconds,
    whole_number,
)
from stintwise.laps.cleaning import trim_cutoffs
from stintwise.laps.feed import (
    filter_championship_rounds,
    apply_per_driver_session,
    session_report,
    split_by_key_validity,
    with_fastest_micros,
)
from stintwise.laps.fields import SECTORS, with_lap_micros
from stintwise.operators.groups import Groups
from stintwise.operators.joins import join_summary
from stintwise.schemas import ENTRANT_KEYS, EVENT_KEYS, EXPORT_KEYS, FEED_SESSION_KEYS
from stintwise.workspace import materialise

LATE_AFTER_SECONDS = 600
SWEEP_PERCENTS = (103, 105, 107, 110, 120)

# 2^14 entries keep a sketch under 140 kB, and its standard error under 0.8%.
_SKETCH_LG_K = 14


def _sum_if(condition: Column, count_col: str = "laps") -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def feed_quality(
    raw_laps: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Count duplicate deliveries, corrections, missing times, sector mismatches and late records per session."""
    lap_micros = F.col("lap_micros")
    sector_sum_micros = sum(
        (duration_micros(F.col(sector)) for sector in SECTORS), F.lit(0)
    )
    delay_micros = F.unix_micros("sent_ts") - F.unix_micros("lap_start_ts") - lap_micros
    quality_flags = {
        "untimed": lap_micros.isNull(),
        "sector_mismatches": sector_sum_micros != lap_micros,
        "late_records": delay_micros > late_after_seconds * MICROS_PER_SECOND,
    }
    records = (
        with_lap_micros(raw_laps)
        .withColumns(quality_flags | {"lap_number": whole_number(F.col("lap_number"))})
        .groupBy(
            *FEED_SESSION_KEYS, "record_id", "driver", "lap_number", *quality_flags
        )
        .agg(F.count("*").alias("deliveries"))
    )
    has_valid_key = F.isnotnull("driver") & F.isnotnull("lap_number")
    return records.groupBy(*FEED_SESSION_KEYS).agg(
        F.sum("deliveries").alias("landed_rows"),
        (F.sum("deliveries") - F.count("*")).alias("redelivered_rows"),
        F.count_if(~has_valid_key).alias("unidentified"),
        (F.count_if(has_valid_key) - F.count_distinct("driver", "lap_number")).alias(
            "superseded"
        ),
        *(F.count_if(flag_name).alias(flag_name) for flag_name in quality_flags),
    )


def missing_lap_ranges(raw_laps: DataFrame) -> DataFrame:
    """Return the ranges of missing lap numbers per driver and session, up to the highest lap received."""

    def with_gaps(laps: DataFrame, driver_sessions: Groups) -> DataFrame:
        lagged = driver_sessions.with_previous(laps, ["lap"], previous=F.col("lap"))
        return lagged.withColumn(
            "missing_laps", F.col("lap") - F.zeroifnull("previous") - 1
        )

    valid_laps, _ = split_by_key_validity(raw_laps)
    received_laps = valid_laps.select(
        *ENTRANT_KEYS, whole_number(F.col("lap_number")).alias("lap")
    ).distinct()
    gaps = apply_per_driver_session(received_laps, raw_laps, with_gaps).filter(
        F.col("missing_laps") > 0
    )
    return gaps.select(
        *ENTRANT_KEYS,
        (F.col("lap") - F.col("missing_laps")).alias("first_missing_lap"),
        (F.col("lap") - 1).alias("last_missing_lap"),
        "missing_laps",
    )


def quick_lap_cutoffs(
    raw_laps: DataFrame, percent: int = QUICK_LAP_PERCENT
) -> DataFrame:
    """Return each session's quick-lap cutoff, with counts of quick laps and of drivers without one."""
    by_driver = (
        with_fastest_micros(with_lap_micros(raw_laps))
        .groupBy(*FEED_SESSION_KEYS, "fastest_micros", "driver")
        .agg(
            F.count("lap_micros").alias("timed"),
            F.count_if(is_quick(percent=percent)).alias("quick"),
        )
    )
    sessions = by_driver.groupBy(*FEED_SESSION_KEYS, "fastest_micros").agg(
        F.sum("timed").alias("timed_laps"),
        seconds("fastest_micros").alias("fastest_sec"),
        seconds(F.col("fastest_micros") * percent / 100).alias("cutoff_sec"),
        F.sum("quick").alias("quick_laps"),
        F.count("driver").alias("drivers"),
        F.count_if(F.isnotnull("driver") & (F.col("quick") == 0)).alias(
            "drivers_without_quick_lap"
        ),
    )
    return sessions.drop("fastest_micros")


def threshold_sweep(
    raw_laps: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute the retained lap count, driver count and mean pace for each quick-lap threshold."""
    scored_laps = with_lap_micros(
        filter_championship_rounds(raw_laps).filter(is_scored_session())
    )
    pace = F.try_divide("lap_micros", "fastest_micros")

    def aggregate_for_threshold(percent: int) -> Column:
        within_threshold = is_quick(percent=percent)
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count_if(within_threshold).alias("kept"),
            F.sum(F.when(within_threshold, pace)).alias("pace_sum"),
        )

    by_driver = (
        with_fastest_micros(scored_laps.filter(F.isnotnull("lap_micros")))
        .groupBy(*EXPORT_KEYS, "driver")
        .agg(
            F.count("*").alias("timed"),
            F.array(*map(aggregate_for_threshold, percents)).alias("thresholds"),
        )
    )
    return (
        by_driver.select(*EXPORT_KEYS, "driver", "timed", F.inline("thresholds"))
        .groupBy(*EXPORT_KEYS, "threshold_pct")
        .agg(
            F.sum("timed").alias("timed_laps"),
            F.sum("kept").alias("kept_laps"),
            F.count_if(F.isnotnull("driver") & (F.col("kept") > 0)).alias(
                "kept_drivers"
            ),
            F.try_divide(F.sum("pace_sum"), F.sum("kept")).alias("avg_pace"),
        )
    )


def stage_row_counts(raw_laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count the race and qualifying records remaining after each stage of the reporting pipeline."""
    sessions = session_report(raw_laps, schedule).select(
        *FEED_SESSION_KEYS, F.isnull("reason").alias("is_loaded"), "fastest_micros"
    )
    is_loaded_and_quick = F.col("is_loaded") & is_quick()
    counts = materialise(
        join_summary(
            with_lap_micros(raw_laps.filter(is_scored_session())),
            sessions,
            FEED_SESSION_KEYS,
        )
        .groupBy(
            *EXPORT_KEYS,
            "is_loaded",
            F.when(is_loaded_and_quick, F.col("lap_micros")).alias("lap_micros"),
            (is_loaded_and_quick & flag(F.col("is_accurate"))).alias("is_accurate"),
            ((F.col("driver") != "") & (F.col("team") != "")).alias("is_named"),
        )
        .agg(F.count("*").alias("laps"))
    )
    is_clean = F.col("is_accurate") & (F.col("lap_micros") < F.col("limit_micros"))
    return (
        join_summary(counts, trim_cutoffs(counts), EXPORT_KEYS)
        .groupBy(*EXPORT_KEYS)
        .agg(
            F.sum("laps").alias("landed_rows"),
            _sum_if(F.isnotnull("is_loaded")).alias("scheduled_rows"),
            _sum_if(F.col("is_loaded")).alias("loaded_rows"),
            _sum_if(F.isnotnull("lap_micros")).alias("quick_rows"),
            _sum_if(F.col("is_accurate")).alias("accurate_rows"),
            _sum_if(is_clean).alias("clean_rows"),
            _sum_if(is_clean & F.col("is_named")).alias("complete_rows"),
        )
    )


def field_sketches(raw_laps: DataFrame) -> DataFrame:
    """Build mergeable theta sketches of each round's distinct drivers and teams."""

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, which count as names here, so hash the values first.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_LG_K
        )

    return raw_laps.groupBy(*EVENT_KEYS).agg(
        F.count("*").alias("landed_rows"),
        build_sketch("driver").alias("drivers"),
        build_sketch("team").alias("teams"),
    )


def field_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct driver and team counts per round, per season and overall from `field_sketches` output."""
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(column, _SKETCH_LG_K)).alias(column)
        for column in ("drivers", "teams")
    )
    grain = F.get(F.lit(["round", "season", None, "all"]), F.grouping_id().cast("int"))
    sizes = sketches.rollup(*EVENT_KEYS).agg(
        grain.alias("grain"), F.sum("landed_rows").alias("landed_rows"), *estimates
    )
    return sizes.select("grain", *EVENT_KEYS, "landed_rows", "drivers", "teams")
