"""Feature vectors per driver and season: pace, consistency, tyre degradation and race-minus-qualifying delta.

Lower is better for all four features.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics import pace, tyres
from stintwise.functions.numeric import correlation
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.neighbours import nearest_neighbours
from stintwise.operators.points import Points
from stintwise.operators.projection import principal_components
from stintwise.operators.scaling import impute_and_standardise
from stintwise.operators.shaping import assemble_features
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS
from stintwise.workspace import materialise, materialise_and_count

Z_SCORE_BY_FEATURE = {
    "avg_normalized_pace": "z_pace",
    "consistency_std_sec": "z_consistency",
    "avg_degradation_slope_sec_per_lap": "z_degradation",
    "race_minus_quali_delta": "z_session_delta",
}
FEATURES = tuple(Z_SCORE_BY_FEATURE)
Z_SCORE_COLUMNS = tuple(Z_SCORE_BY_FEATURE.values())


def driver_features(laps: DataFrame) -> DataFrame:
    """Compute the four features per driver and season. A feature is null if there is not enough lap data."""
    measures = pace.aggregate_by_driver(
        laps,
        pace.mean_pace().alias("avg_normalized_pace"),
        *pace.consistency_measures(),
        *pace.session_measures(),
    )
    degradation = pace.aggregate_by_driver(
        tyres.stint_slopes(laps),
        tyres.mean_degradation().alias("avg_degradation_slope_sec_per_lap"),
    )
    return assemble_features(
        DRIVER_KEYS, pace.with_session_delta(measures), degradation
    ).select(*DRIVER_KEYS, *FEATURES)


def cluster_features(
    drivers: DataFrame, keys: tuple[str, ...] = SEASON_KEYS
) -> DataFrame:
    """Impute null `driver_features` with the season median and add their z-scores."""
    return impute_and_standardise(
        materialise_and_count(drivers), keys, Z_SCORE_BY_FEATURE
    ).select(*drivers.columns, *Z_SCORE_COLUMNS)


def driver_points(drivers: DataFrame, keys: tuple[str, ...] = SEASON_KEYS) -> Points:
    """Return `cluster_features` as `Points`, materialised for algorithms that make multiple passes."""
    return Points(
        materialise(cluster_features(drivers, keys)), keys, "driver", Z_SCORE_COLUMNS
    )


def similar_drivers(points: Points, k: int = 5) -> DataFrame:
    """Find each driver's `k` approximate nearest neighbours within the same season. Recall is about 99%."""
    return nearest_neighbours(points, k).withColumnRenamed(
        "neighbour", "similar_driver"
    )


def style_components(points: Points) -> DataFrame:
    """Project each driver onto the first two principal components of their season."""
    return principal_components(points, count=2)


def feature_correlations(drivers: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of `driver_features`, excluding nulls pairwise."""
    keys = ["season", "feature_a", "feature_b"]

    def build_pair_struct(a: str, b: str) -> Column:
        both_not_null = F.isnotnull(a) & F.isnotnull(b)
        name_columns = F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b")
        return F.struct(
            *name_columns,
            F.when(both_not_null, F.col(a)).alias("a"),
            F.when(both_not_null, F.col(b)).alias("b"),
        )

    def with_ranks(df: DataFrame, pair_groups: Groups) -> DataFrame:
        return pair_groups.with_rank(
            pair_groups.with_rank(df, "a", "rank_a", "ties_a"), "b", "rank_b", "ties_b"
        )

    def mean_rank(side: str) -> Column:
        return F.col(f"rank_{side}") + (F.col(f"ties_{side}") - 1) / 2

    feature_pairs = drivers.select(
        "season",
        F.inline(
            F.array(*(build_pair_struct(a, b) for a, b in combinations(FEATURES, 2)))
        ),
    )
    return (
        apply_per_group(materialise_and_count(feature_pairs), keys, with_ranks)
        .groupBy(*keys)
        .agg(
            F.count("a").alias("drivers"),
            correlation(F.col("a"), F.col("b")).alias("pearson"),
            correlation(mean_rank("a"), mean_rank("b")).alias("spearman"),
        )
    )
