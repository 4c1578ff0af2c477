"""Feature imputation and standardisation for distance-based methods.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` the sample standard deviation, and
neither works per group, so these steps use exact aggregates instead. The statistics are kept in the
``<feature>_median``, ``<feature>_mean`` and ``<feature>_scale`` columns for downstream reuse.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.groups import Groups, apply_per_group
from stintwise.workspace import MaterialisedFrame

STATISTICS = ("median", "mean", "scale")

# A standard deviation this small is floating-point noise in a constant feature, which scaling would amplify.
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def fill_nulls_with_median(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Fill each feature's nulls from its ``<feature>_median`` column."""
    return df.withColumns(
        {feature: F.coalesce(feature, f"{feature}_median") for feature in features}
    )


def add_z_scores(df: DataFrame, score_columns: Mapping[str, str]) -> DataFrame:
    """Add a z-score for each ``{feature: score_column}`` from the mean and scale columns; 0 for constant features."""
    columns = {}
    for feature, score_column in score_columns.items():
        deviation = F.col(feature) - F.col(f"{feature}_mean")
        scale = F.col(f"{feature}_scale")
        columns[score_column] = F.when(
            scale > _CONSTANT_FEATURE_THRESHOLD, deviation / scale
        ).otherwise(0.0)
    return df.withColumns(columns)


def impute_median(df: DataFrame, groups: Groups, features: Sequence[str]) -> DataFrame:
    """Fill each feature's nulls with its exact group median. A feature that is all null in a group stays null."""
    medians = {f"{feature}_median": F.col(feature) for feature in features}
    return fill_nulls_with_median(groups.with_medians(df, **medians), features)


def standardise(
    df: DataFrame, groups: Groups, score_columns: Mapping[str, str]
) -> DataFrame:
    """Apply `add_z_scores` using each feature's group mean and population standard deviation."""
    with_means_df = groups.with_means(
        df, **{f"{feature}_mean": feature for feature in score_columns}
    )
    scales = {f"{feature}_scale": F.stddev_pop(feature) for feature in score_columns}
    return add_z_scores(groups.with_aggregates(with_means_df, **scales), score_columns)


def impute_and_standardise(
    materialised: MaterialisedFrame,
    keys: Sequence[str],
    score_columns: Mapping[str, str],
) -> DataFrame:
    """Apply `impute_median`, then `standardise`, within each group."""

    def preprocess(group_df: DataFrame, groups: Groups) -> DataFrame:
        return standardise(
            impute_median(group_df, groups, list(score_columns)), groups, score_columns
        )

    return apply_per_group(materialised, keys, preprocess)
