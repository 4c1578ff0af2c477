"""Estimate the stability of each driver's cluster assignment by bootstrapping.

Each season's races are resampled with replacement. Features, scaling and clusters are recomputed for
each resample, and the resulting clusters are matched to the baseline clusters from the report. Laps are
read only once for all resamples: each resample just reweights the per-race summaries.
"""

from collections import defaultdict
from dataclasses import replace
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.profiles import driver_features, driver_points
from stintwise.analytics.segments import (
    CLUSTER_LABELS,
    NUM_CLUSTERS,
    SEED,
    fit_kmeans_by_season,
    label_clusters,
)
from stintwise.analytics.tyres import stint_slopes
from stintwise.functions.numeric import (
    round_float_noise,
    most_frequent,
    pooled_mean,
    pooled_std,
    sum_squared_deviations,
)
from stintwise.functions.racing import is_qualifying, is_race
from stintwise.operators.joins import join_summary, join_parameters, join_groups
from stintwise.schemas import BIGINT, DRIVER_KEYS, INT, schema
from stintwise.session import target_parallelism
from stintwise.workspace import collect_small, materialise

RESAMPLES = 25

_RACE_KEYS = ("season", "race_name")
_RESAMPLE_KEYS = ("season", "resample")


def race_summaries(laps: DataFrame) -> DataFrame:
    """Pre-aggregate laps per driver and event into the statistics needed to compute any resample's features."""
    group_keys = [*DRIVER_KEYS, "race_name"]

    def count_and_average(name: str, value: Column) -> list[Column]:
        return [F.count(value).alias(f"{name}_count"), F.avg(value).alias(name)]

    pace = F.col("normalized_pace")
    lap_time = F.col("lap_time_sec")
    lap_stats = laps.groupBy(*group_keys).agg(
        *count_and_average("pace", pace),
        *count_and_average("race_pace", F.when(is_race(), pace)),
        *count_and_average("quali_pace", F.when(is_qualifying(), pace)),
        F.avg(lap_time).alias("time"),
        sum_squared_deviations(lap_time).alias("squares"),
    )
    slope_stats = (
        stint_slopes(laps)
        .groupBy(*group_keys)
        .agg(*count_and_average("slope", F.col("degradation_slope_sec_per_lap")))
    )
    return join_groups(lap_stats, slope_stats, group_keys, "left")


def resample_calendars(summaries: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Sample each season's events with replacement and count the ``times`` each occurs per ``resample``.

    Unsampled events have no row. A null race name is not sampled; every resample includes it exactly once.
    """
    season_events = summaries.groupBy("season").agg(
        F.sort_array(F.collect_set("race_name")).alias("events")
    )

    def sample_event(_: Column, index: Column) -> Column:
        sample_hash = F.xxhash64(F.lit(seed), *_RESAMPLE_KEYS, index)
        return F.get("events", F.pmod(sample_hash, F.array_size("events")).cast("int"))

    sampled_events = F.array_append(
        F.transform("events", sample_event), F.lit(None).cast("string")
    )
    return (
        season_events.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
        )
        .select(*_RESAMPLE_KEYS, F.explode(sampled_events).alias("race_name"))
        .groupBy(*_RESAMPLE_KEYS, "race_name")
        .agg(F.count("*").alias("times"))
    )


def resampled_features(summaries: DataFrame, event_weights: DataFrame) -> DataFrame:
    """Compute each driver's four features for every resample that contains at least one of their events."""
    weight = F.col("times")

    def weighted_mean(name: str) -> Column:
        return pooled_mean(weight * F.col(f"{name}_count"), F.col(name))

    features = {
        "avg_normalized_pace": weighted_mean("pace"),
        "consistency_std_sec": pooled_std(
            weight * F.col("pace_count"), F.col("time"), weight * F.col("squares")
        ),
        "avg_degradation_slope_sec_per_lap": weighted_mean("slope"),
        "race_minus_quali_delta": weighted_mean("race_pace")
        - weighted_mean("quali_pace"),
    }
    # Repartition by driver before the join to avoid shuffling the rows replicated for each resample.
    replicated = join_summary(
        summaries.repartition(*DRIVER_KEYS), event_weights, _RACE_KEYS, "inner"
    )
    return replicated.groupBy(*_RESAMPLE_KEYS, "driver").agg(
        *(round_float_noise(value).alias(name) for name, value in features.items())
    )


def _with_matched_clusters(assignments: DataFrame) -> DataFrame:
    """Add each resampled cluster's baseline ID as ``twin``, matching one-to-one to maximise driver overlap."""
    overlaps = defaultdict(lambda: np.zeros((NUM_CLUSTERS, NUM_CLUSTERS)))
    counts = (
        assignments.dropna()
        .groupBy(*_RESAMPLE_KEYS, "resampled_id", "cluster_id")
        .count()
    )
    for season, resample, resampled_id, baseline_id, num_drivers in collect_small(
        counts
    ):
        overlaps[season, resample][resampled_id, baseline_id] = num_drivers
    matches = []
    for resample_key, overlap in overlaps.items():
        scores = {
            pairing: overlap[range(NUM_CLUSTERS), pairing].sum()
            for pairing in permutations(range(NUM_CLUSTERS))
        }
        matches += [
            (*resample_key, resampled_id, baseline_id)
            for resampled_id, baseline_id in enumerate(max(scores, key=scores.get))
        ]
    match_schema = schema(season=INT, resample=INT, resampled_id=BIGINT, twin=INT)
    return join_parameters(
        assignments, matches, match_schema, [*_RESAMPLE_KEYS, "resampled_id"], "left"
    )


def cluster_stability(
    laps: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return each driver's baseline cluster, the share of resamples that agree, and the most frequent alternative.

    The ``resamples`` column counts resamples in which the driver has laps; ``stability`` is null if there are none.
    """
    points = driver_points(driver_features(laps))
    baseline = label_clusters(points, fit_kmeans_by_season(points)).select(
        *DRIVER_KEYS, "cluster_id", "cluster_label"
    )

    summaries = materialise(race_summaries(laps))
    resampled_points = driver_points(
        resampled_features(summaries, resample_calendars(summaries, resamples, seed)),
        _RESAMPLE_KEYS,
    )
    # Range-partition so that each task updates only the models of the few resamples in its partition.
    partitioned = resampled_points.frame.repartitionByRange(
        target_parallelism(laps.sparkSession), *_RESAMPLE_KEYS, "driver"
    )
    resampled_points = replace(resampled_points, frame=materialise(partitioned))
    resampled = label_clusters(
        resampled_points, fit_kmeans_by_season(resampled_points)
    ).select(*_RESAMPLE_KEYS, "driver", F.col("cluster_id").alias("resampled_id"))
    assignments = materialise(baseline.join(resampled, list(DRIVER_KEYS), "left"))

    is_same_cluster = F.col("twin") == F.col("cluster_id")
    count = F.col("count")
    same_cluster_count = F.sum(F.when(is_same_cluster, count).otherwise(0))
    reassigned_count = F.when(~is_same_cluster, count).otherwise(0)
    runner_up = most_frequent(F.when(~is_same_cluster, F.col("twin")), reassigned_count)
    return (
        _with_matched_clusters(assignments)
        .groupBy(*DRIVER_KEYS, "cluster_id", "cluster_label", "twin")
        .agg(F.count("twin").alias("count"))
        .groupBy(*DRIVER_KEYS, "cluster_id", "cluster_label")
        .agg(
            F.sum(count).alias("resamples"),
            same_cluster_count.alias("same_cluster"),
            F.try_divide(same_cluster_count, F.sum(count)).alias("stability"),
            F.get(F.lit(list(CLUSTER_LABELS)), runner_up).alias("runner_up_label"),
            F.try_divide(F.max(reassigned_count), F.sum(count)).alias(
                "runner_up_share"
            ),
        )
    )
