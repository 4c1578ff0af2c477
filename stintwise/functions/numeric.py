"""Numeric expressions whose results don't depend on how Spark partitions the rows.

The low-order bits of a floating-point sum depend on summation order. That is enough to break a tie
in a ranking, or to move a driver across a threshold between runs.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT_SCALE = float(2**20)
_NOISE_PLACES = 12


def split_for_sum(value: Column) -> tuple[Column, Column]:
    """Split a value into high- and low-order parts, each with few enough bits to be summed exactly.

    Exact sums are order-independent. A sum that exceeds double precision is simply rounded.
    """
    high = F.rint(value * _SPLIT_SCALE) / _SPLIT_SCALE
    return high, value - high


def mean_from_sums(high_sum: Column, low_sum: Column, count: Column) -> Column:
    """Compute the mean from the summed parts of `split_for_sum`. Null if the count is zero."""
    return F.try_divide(high_sum, count) + F.try_divide(low_sum, count)


def stable_mean(value: Column) -> Column:
    """Aggregate: like ``avg``, but deterministic regardless of row order."""
    high, low = split_for_sum(value)
    return mean_from_sums(F.sum(high), F.sum(low), F.count(value))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the way NumPy does: scale, round half to even, scale back. Never returns negative zero."""
    scale = float(10**decimals)
    return F.rint(value * scale) / scale + 0.0


def round_float_noise(value: Column) -> Column:
    """Round floating-point summation error out of a deviation or slope, so that equal values tie."""
    return round_half_even(value, _NOISE_PLACES)


def stable_std(value: Column) -> Column:
    """Aggregate: the sample standard deviation, rounded for deterministic ranking. Null for a single value."""
    return round_float_noise(F.stddev_samp(value))


def sum_squared_deviations(value: Column) -> Column:
    """Aggregate: the sum of squared deviations from the mean."""
    return F.var_pop(value) * F.count(value)


def pooled_mean(count: Column, mean: Column) -> Column:
    """Aggregate: the overall mean, computed from subgroup counts and means."""
    return F.try_divide(F.sum(count * mean), F.sum(count))


def pooled_std(count: Column, mean: Column, ss_within: Column) -> Column:
    """Aggregate: the overall sample standard deviation, computed from subgroup summary statistics.

    `ss_within` is each subgroup's `sum_squared_deviations`. The between-group term is expressed with
    covariances, which Spark accumulates without the catastrophic cancellation of a naive sum of squares.
    """
    ss_between_per_group = F.covar_pop(count * mean, mean) - pooled_mean(
        count, mean
    ) * F.covar_pop(count, mean)
    ss_between = F.greatest(F.count(mean) * ss_between_per_group, F.lit(0.0))
    return F.sqrt(F.try_divide(F.sum(ss_within) + ss_between, F.sum(count) - 1))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether the group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's correlation. Null for a constant column, where ``corr`` raises in ANSI mode."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        clamp(coefficient, F.lit(-1.0), F.lit(1.0)),
    )


def clamp(value: Column, lower: Column, upper: Column) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def dot_product(values: Column | str, weights: Column | list[float]) -> Column:
    """Return the weighted sum of an array column's elements."""
    products = F.zip_with(values, F.lit(weights), lambda value, weight: value * weight)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without an intermediate cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def coerce_numeric(value: Column) -> Column:
    """Cast to double. Non-numeric strings become null, as does NaN, which would propagate through aggregates."""
    return F.nanvl(value.try_cast("double"), F.lit(None).cast("double"))


def label_of_smallest(values_by_label: Mapping[str, Column]) -> Column:
    """Return the label of the smallest value. Nulls are ignored, and ties go to the label listed first."""
    min_value = F.least(*values_by_label.values())
    return F.coalesce(
        *(F.when(value == min_value, label) for label, value in values_by_label.items())
    )


def most_frequent(value: Column | str, count: Column) -> Column:
    """Aggregate: the mode, computed from value counts. Ties go to the smallest value."""
    return F.min_by(value, F.struct((-count).alias("rarity"), value))
