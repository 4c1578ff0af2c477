"""Poisson bootstrap confidence intervals for group means (Hanley and MacGibbon, 2006).

Each resample gives every row a Poisson-distributed weight derived from a hash of its id. Rows are weighted
independently, so every resampled mean is a plain aggregate, regardless of group size.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.numeric import clamp, stable_mean
from stintwise.operators.joins import join_groups

# Each copy of a row serves this many resamples, which are aggregated together.
_RESAMPLES_PER_COPY = 8
_RANDOM_BITS = 32
# The Poisson(1) CDF scaled to the range of the random draws. Weights above 13 have a probability below 2**-32.
_POISSON_CDF_THRESHOLDS = [
    round(2**_RANDOM_BITS * cdf)
    for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(13))
]


def _poisson_weight(draw_col: str) -> Column:
    cases = " ".join(
        f"WHEN {draw_col} < {bound} THEN {weight}"
        for weight, bound in enumerate(_POISSON_CDF_THRESHOLDS)
    )
    return F.expr(f"CASE {cases} ELSE {len(_POISSON_CDF_THRESHOLDS)} END")


def resampled_means(
    df: DataFrame, keys: Sequence[str], value_col: str, num_resamples: int, seed: int
) -> DataFrame:
    """Return at least `num_resamples` ``resampled_mean`` rows per group. The mean of an empty resample is null."""
    indices = range(_RESAMPLES_PER_COPY)
    num_copies = math.ceil(num_resamples / _RESAMPLES_PER_COPY)
    hashes = (
        F.xxhash64(F.lit(seed), "row_id", F.col("copy") * _RESAMPLES_PER_COPY + i)
        for i in indices
    )
    uniform_draws = {
        f"ticket{i}": F.shiftrightunsigned(hashed, 64 - _RANDOM_BITS)
        for i, hashed in enumerate(hashes)
    }
    weights = {
        f"weight{i}": _poisson_weight(draw_col)
        for i, draw_col in enumerate(uniform_draws)
    }
    means = (
        F.try_divide(F.sum(F.col(weight) * F.col(value_col)), F.sum(weight))
        for weight in weights
    )
    return (
        # Range partitioning splits large groups and colocates small ones, so their many sums are shuffled only once.
        df.select(*keys, "row_id", value_col)
        .repartitionByRange(*keys, "row_id")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1))))
        .withColumns(uniform_draws)
        .withColumns(weights)
        .groupBy(*keys, "copy")
        .agg(F.array(*means).alias("means"))
        .select(*keys, F.explode("means").alias("resampled_mean"))
    )


def bootstrap_mean_interval(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    num_resamples: int,
    seed: int,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's ``rows``, ``mean``, ``std_error``, and ``low`` and ``high`` confidence bounds.

    Requires a unique ``row_id`` and non-null values. The last three columns are null for single-row groups.
    A group's empty resamples are ignored: about one in seven for a two-row group.
    """
    value, row_count = F.col(value_col), F.col("rows")
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        stable_mean(value).alias("mean"),
        (F.stddev_samp(value) / F.sqrt(F.count("*"))).alias("std_error"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    percentiles = F.percentile(
        "resampled_mean", [(1 - confidence) / 2, (1 + confidence) / 2]
    ).alias("ends")
    intervals = (
        resampled_means(df, keys, value_col, num_resamples, seed)
        .groupBy(*keys)
        .agg(percentiles)
    )
    bounds = (
        F.when(
            row_count > 1, clamp(F.col("ends")[i], F.col("lowest"), F.col("highest"))
        ).alias(name)
        for i, name in enumerate(("low", "high"))
    )
    return join_groups(group_stats, intervals, keys).select(
        *keys, row_count, "mean", "std_error", *bounds
    )
