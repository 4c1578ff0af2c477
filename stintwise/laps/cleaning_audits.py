"""Data quality audits that measure the effect of cleaning on raw exports and validate stored fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.racing import DEFAULT_TRACK_TYPE
from stintwise.functions.text import loose_name, seconds
from stintwise.laps.cleaning import (
    TRIM_PERCENT,
    LapTimes,
    accurate_timed_laps,
    lap_time_counts,
    track_type,
    trim_cutoffs,
)
from stintwise.laps.fields import with_lap_micros
from stintwise.laps.selections import (
    REQUIRED_COLUMNS,
    filter_not_null,
    race_laps,
    replace_nan_with_null,
)
from stintwise.operators.groups import top_n_per_group
from stintwise.operators.joins import join_summary
from stintwise.operators.shaping import assemble_features
from stintwise.schemas import EXPORT_KEYS, SEASON_KEYS, SESSION_KEYS, STINT_KEYS

PACE_TOLERANCE = 1e-6


def validation_audit(lap_stats: LapTimes) -> DataFrame:
    """Count the rows that validation removes from each export, by rejection reason."""
    is_accurate = F.col("is_accurate").eqNullSafe(True)
    rejection_counts = lap_stats.counts.groupBy(*EXPORT_KEYS).agg(
        F.sum("laps").alias("input_rows"),
        F.sum(F.when(~is_accurate, F.col("laps")).otherwise(0)).alias(
            "inaccurate_rows"
        ),
        F.sum(
            F.when(is_accurate & F.isnull("lap_micros"), F.col("laps")).otherwise(0)
        ).alias("untimed_rows"),
    )
    retained_count = F.zeroifnull("kept_laps")
    return rejection_counts.join(lap_stats.cutoffs, list(EXPORT_KEYS), "left").select(
        *rejection_counts.columns,
        (F.zeroifnull("valid_laps") - retained_count).alias("outlier_rows"),
        (F.col("input_rows") - retained_count).alias("removed_rows"),
        retained_count.alias("kept_rows"),
        "cutoff_sec",
    )


def trim_bias(raw: DataFrame) -> DataFrame:
    """Compare the number of laps trimmed from each race by the season-wide cutoff and by a per-race cutoff.

    A season-wide percentile of raw lap times disproportionately trims the circuits with the longest laps.
    """
    race_keys = [*EXPORT_KEYS, "race_name"]
    counts = lap_time_counts(raw)
    named_race_counts = filter_not_null(counts, "race_name")
    trimmed_count = F.when(
        F.col("lap_micros") >= F.col("limit_micros"), F.col("laps")
    ).otherwise(0)
    season_trim_counts = (
        join_summary(
            accurate_timed_laps(named_race_counts), trim_cutoffs(counts), EXPORT_KEYS
        )
        .groupBy(*race_keys, F.col("cutoff_sec").alias("season_cutoff_sec"))
        .agg(F.sum(trimmed_count).alias("removed_by_season_cutoff"))
    )
    return season_trim_counts.join(
        trim_cutoffs(named_race_counts, race_keys), race_keys
    ).select(
        *race_keys,
        "valid_laps",
        "season_cutoff_sec",
        F.col("cutoff_sec").alias("race_cutoff_sec"),
        "removed_by_season_cutoff",
        (F.col("valid_laps") - F.col("kept_laps")).alias("removed_by_race_cutoff"),
    )


def approx_trim_cutoffs(
    raw: DataFrame, percent: int = TRIM_PERCENT, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate trim cutoffs (rank error at most ``1 / accuracy``) and exact counts of retained laps."""
    valid_laps = accurate_timed_laps(with_lap_micros(raw))
    cutoffs = valid_laps.groupBy(*EXPORT_KEYS).agg(
        F.percentile_approx("lap_micros", percent / 100, accuracy).alias("limit")
    )
    return (
        join_summary(valid_laps, cutoffs, EXPORT_KEYS)
        .groupBy(*EXPORT_KEYS)
        .agg(
            F.count("*").alias("valid_laps"),
            seconds(F.max("limit")).alias("cutoff_sec"),
            F.count_if(F.col("lap_micros") < F.col("limit")).alias("kept_laps"),
        )
    )


def session_fastest_laps(raw: DataFrame) -> DataFrame:
    """Return each session's fastest clean lap (its baseline), along with its fastest time before cleaning."""
    counts = lap_time_counts(raw)
    is_clean = F.col("is_accurate") & (F.col("lap_micros") < F.col("limit_micros"))
    session_stats = (
        join_summary(
            filter_not_null(counts, "race_name"), trim_cutoffs(counts), EXPORT_KEYS
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.sum(F.when(is_clean, F.col("laps"))).alias("clean_laps"),
            seconds(F.min("lap_micros")).alias("raw_fastest_sec"),
            F.min(F.when(is_clean, F.col("lap_micros"))).alias("lap_micros"),
        )
    )
    fastest_laps = join_summary(
        accurate_timed_laps(with_lap_micros(raw)),
        session_stats,
        [*SESSION_KEYS, "lap_micros"],
        "inner",
    )
    return top_n_per_group(fastest_laps, SESSION_KEYS, ["row_id"]).select(
        *SESSION_KEYS,
        "clean_laps",
        seconds("lap_micros").alias("fastest_sec"),
        "driver",
        "team",
        "lap_number",
        "compound",
        "raw_fastest_sec",
    )


def track_type_coverage(raw: DataFrame, track_types: DataFrame) -> DataFrame:
    """List each season's circuits and track types, suggesting near matches for those missing from the lookup."""
    normalised_names = track_types.groupBy(loose_name("circuit").alias("loose")).agg(
        F.min("circuit").alias("listed_as")
    )
    is_listed = F.isnotnull("track_type")
    return (
        raw.groupBy("season", "circuit")
        .agg(F.count("*").alias("laps"))
        .join(track_types, "circuit", "left")
        .withColumn("loose", loose_name("circuit"))
        .join(normalised_names, "loose", "left")
        .select(
            "season",
            "circuit",
            "laps",
            is_listed.alias("is_listed"),
            F.coalesce("track_type", F.lit(DEFAULT_TRACK_TYPE)).alias("track_type"),
            F.when(~is_listed, F.col("listed_as")).alias("near_match"),
        )
    )


def _count_row_violations(facts: DataFrame, track_types: DataFrame) -> DataFrame:
    baselines = (
        filter_not_null(facts, *SESSION_KEYS)
        .groupBy(*SESSION_KEYS)
        .agg(F.min("lap_time_sec").alias("fastest"))
    )
    pace_error = F.abs(
        F.col("normalized_pace") - F.try_divide("lap_time_sec", "fastest")
    )
    return (
        join_summary(facts, baselines.filter(F.col("fastest") > 0), SESSION_KEYS)
        .withColumn("is_incomplete", F.greatest(*map(F.isnull, REQUIRED_COLUMNS)))
        .withColumnRenamed("track_type", "stored_type")
        .transform(track_type, track_types)
        .groupBy("season")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if("is_incomplete").alias("incomplete_rows"),
            F.count_if(pace_error > PACE_TOLERANCE).alias("pace_mismatches"),
            F.count_if(F.col("stored_type") != F.col("track_type")).alias(
                "track_type_mismatches"
            ),
        )
    )


def _count_misnumbered_stints(facts: DataFrame) -> DataFrame:
    row_count = F.count("*")
    has_expected_range = (F.min("lap_in_stint") == 1) & (
        F.max("lap_in_stint") == row_count
    )
    is_sequential = (F.count_distinct("lap_in_stint") == row_count) & has_expected_range
    stints = (
        filter_not_null(race_laps(facts), *STINT_KEYS)
        .groupBy(*STINT_KEYS)
        .agg(is_sequential.alias("is_sound"))
    )
    return stints.groupBy("season").agg(
        F.count_if(~F.col("is_sound")).alias("misnumbered_stints")
    )


def lap_facts_audit(facts: DataFrame, track_types: DataFrame) -> DataFrame:
    """Count the fact rows and stints that violate each cleaning rule, per season. NaN is treated as null."""
    facts = replace_nan_with_null(facts)
    distinct_counts = (
        facts.drop("row_id")
        .distinct()
        .groupBy("season")
        .agg(F.count("*").alias("distinct_rows"))
    )
    return assemble_features(
        SEASON_KEYS,
        _count_row_violations(facts, track_types),
        distinct_counts,
        _count_misnumbered_stints(facts),
    ).select(
        "season",
        "fact_rows",
        "incomplete_rows",
        (F.col("fact_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "pace_mismatches",
        F.zeroifnull("misnumbered_stints").alias("misnumbered_stints"),
        "track_type_mismatches",
    )
