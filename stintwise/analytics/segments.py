"""Segment each season's drivers into labelled performance clusters with k-means."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stintwise.functions.numeric import integer_divide
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.joins import join_parameters
from stintwise.operators.kmeans import Fit, cluster_means, fit_kmeans, run_lloyd
from stintwise.operators.points import (
    Group,
    Points,
    nearest_centre,
    squared_distance,
    squared_norm,
)
from stintwise.schemas import BIGINT, DOUBLE, DRIVER_KEYS, INT, STRING, schema
from stintwise.workspace import literal_table

# Cluster labels, ordered from best to worst. Any additional clusters reuse the last label.
CLUSTER_LABELS = (
    "Elite All-Rounders",
    "Strong Race Managers",
    "Balanced Midfield",
    "Developing / Volatile",
)
NUM_CLUSTERS = 4
NUM_STARTS = 20
SEED = 42

# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.003

_CLUSTER_SCHEMA = schema(
    index=INT,
    place=INT,
    label=STRING,
    size=BIGINT,
    mean=ArrayType(DOUBLE),
    score=DOUBLE,
    within_ss=DOUBLE,
)


def fit_kmeans_by_season(
    points: Points,
    k: int = NUM_CLUSTERS,
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> dict[Group, Fit]:
    """Return each season's best fit, with fewer than `k` clusters only if it has fewer distinct points."""
    fits_by_group = fit_kmeans(points, [k], num_starts, seed, tolerance)
    return {
        group: fit for group, fits in fits_by_group.items() for fit in fits.values()
    }


def _describe_clusters(fit: Fit, labels: Sequence[str]) -> list[dict]:
    """Rank and label a fit's clusters. Lower feature values are better, and empty clusters rank last."""
    scores = -fit.means.sum(axis=1)
    ranks = np.lexsort((-scores.round(12), fit.sizes == 0)).argsort() + 1
    return [
        {
            "index": index,
            "place": int(rank),
            "label": labels[min(rank, len(labels)) - 1],
            "size": round(fit.sizes[index]),
            "mean": fit.means[index].tolist(),
            "score": float(scores[index]),
            "within_ss": float(fit.within_ss[index]),
        }
        for index, rank in enumerate(ranks)
    ]


def _key_schema(points: Points) -> StructType:
    return points.frame.select(*points.keys).schema


def _assign_clusters(
    points: Points, fits: Mapping[Group, Fit], labels: Sequence[str]
) -> DataFrame:
    """Assign each point to its nearest centroid and add that cluster's summary as a ``cluster`` struct."""
    model_schema = schema(
        *_key_schema(points),
        centres=ArrayType(ArrayType(DOUBLE)),
        clusters=ArrayType(_CLUSTER_SCHEMA),
    )
    models = (
        (*group, fit.centres.tolist(), _describe_clusters(fit, labels))
        for group, fit in fits.items()
    )
    cluster = F.get("clusters", nearest_centre(points.features, F.col("centres")))
    with_models = join_parameters(points.frame, models, model_schema, points.keys)
    return with_models.select(*points.frame.columns, cluster.alias("cluster"))


def label_clusters(
    points: Points, fits: Mapping[Group, Fit], labels: Sequence[str] = CLUSTER_LABELS
) -> DataFrame:
    """Add ``cluster_label`` and ``cluster_id`` to each point. IDs are zero-based ranks, best cluster first."""
    return _assign_clusters(points, fits, labels).select(
        *points.frame.columns,
        (F.col("cluster.place") - 1).cast("long").alias("cluster_id"),
        F.col("cluster.label").alias("cluster_label"),
    )


def cluster_profiles(
    points: Points, fits: Mapping[Group, Fit], labels: Sequence[str] = CLUSTER_LABELS
) -> DataFrame:
    """Return one row per cluster with its label, size, centroid, score and within-cluster sum of squares."""
    rows = (
        (*group, *cluster.values())
        for group, fit in fits.items()
        for cluster in _describe_clusters(fit, labels)
    )
    clusters = literal_table(
        points.frame.sparkSession, rows, schema(*_key_schema(points), *_CLUSTER_SCHEMA)
    )
    return clusters.select(
        *points.keys,
        "place",
        F.col("label").alias("cluster_label"),
        F.col("size").alias("drivers"),
        *(
            F.col("mean")[index].alias(feature)
            for index, feature in enumerate(points.features)
        ),
        F.col("score").alias("cluster_score"),
        "within_ss",
    )


def deterministic_clusters(
    points: Points, k: int = NUM_CLUSTERS, max_iterations: int = 30
) -> DataFrame:
    """Cluster drivers deterministically with Lloyd's algorithm, initialised from equal-frequency pace buckets."""

    def with_pace_bucket(drivers: DataFrame, seasons: Groups) -> DataFrame:
        numbered = seasons.with_row_number(drivers, ["z_pace", "driver"], "place")
        with_counts = seasons.with_aggregates(numbered, field=F.count("*"))
        num_drivers = F.col("field")
        return with_counts.withColumn(
            "band",
            integer_divide(
                (F.col("place") - 1) * F.least(num_drivers, F.lit(k)), num_drivers
            ),
        )

    initial_centres = cluster_means(
        replace(
            points, frame=apply_per_group(points.frame, points.keys, with_pace_bucket)
        ),
        "band",
    )
    return _assign_clusters(
        points, run_lloyd(points, initial_centres, max_iterations), CLUSTER_LABELS
    ).select(
        *DRIVER_KEYS,
        F.col("cluster.index").alias("segment_id"),
        F.col("cluster.label").alias("segment_label"),
        squared_distance(points.features, F.col("cluster.mean")).alias(
            "squared_distance"
        ),
    )


def evaluate_cluster_counts(
    points: Points, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Score each candidate number of clusters per season by its variance ratio (Calinski-Harabasz index)."""
    fits_by_season = fit_kmeans(points, k_values, NUM_STARTS, SEED, TOLERANCE)
    costs = [
        (*season, k, fit.cost)
        for season, fits in fits_by_season.items()
        for k, fit in fits.items()
    ]
    season_stats = points.frame.groupBy("season").agg(
        F.count("*").alias("drivers"),
        F.count_distinct(*points.features).alias("distinct_points"),
        F.sum(squared_norm(points.features)).alias("total_ss"),
    )
    k, within_ss = F.col("k"), F.col("within_ss")
    ratio = F.try_divide(
        (F.col("total_ss") - within_ss) * (F.col("drivers") - k), within_ss * (k - 1)
    )
    rank_window = Window.partitionBy("season").orderBy(F.desc("variance_ratio"), k)
    return (
        literal_table(
            points.frame.sparkSession,
            costs,
            schema(season=INT, k=INT, within_ss=DOUBLE),
        )
        .join(season_stats, "season")
        .filter(k < F.col("distinct_points"))
        .select(
            "season", k, "drivers", "total_ss", within_ss, ratio.alias("variance_ratio")
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
