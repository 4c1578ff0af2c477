"""Ranks, row numbers, running totals and exact quantiles for groups of any size.

Window functions, ``median`` and ``percentile`` all shuffle each group to a single task. That is the
cheapest plan for a stint, but doesn't scale to a season, or to a stint that holds a third of the table because
of duplicates from a faulty feed. `apply_per_group` detects oversized groups and runs the same transform twice:
with windows for normal-sized groups (`SmallGroups`), and distributed across many tasks for the rest
(`LargeGroups`). Both give the same results.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.numeric import split_for_sum, integer_divide
from stintwise.operators.joins import join_summary, join_groups, materialise_lookup
from stintwise.session import target_parallelism, max_group_rows
from stintwise.workspace import MaterialisedFrame, materialise, materialise_and_count

Order = Sequence[Column | str]

# Expected number of rows sampled from a group at the size limit when estimating group sizes.
_SAMPLE_ROWS = 200


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


@dataclass(frozen=True)
class Groups(ABC):
    """Interface for operations on rows grouped by `keys`. Null is treated as a regular key value."""

    keys: tuple[str, ...]

    def by(self, *extra_keys: str) -> Self:
        """Return a copy that also groups by `extra_keys`."""
        return replace(self, keys=self.keys + extra_keys)

    def with_means(self, rows: DataFrame, **values: str) -> DataFrame:
        """Add the group mean of each named column to every row. The result is independent of row order."""
        partial_means, means = {}, {}
        for name, value in values.items():
            partial_means[f"_coarse_{name}"], partial_means[f"_fine_{name}"] = map(
                F.avg, split_for_sum(F.col(value))
            )
            means[name] = F.col(f"_coarse_{name}") + F.col(f"_fine_{name}")
        return (
            self.with_aggregates(rows, **partial_means)
            .withColumns(means)
            .drop(*partial_means)
        )

    @abstractmethod
    def with_aggregates(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        """Add simple group aggregates, such as a sum or a minimum, to every row."""

    @abstractmethod
    def with_medians(self, rows: DataFrame, /, **values: Column) -> DataFrame:
        """Add the exact group median of each value to every row."""

    @abstractmethod
    def with_rank(
        self, rows: DataFrame, value_col: str, output_col: str, ties: str | None = None
    ) -> DataFrame:
        """Rank a column in ascending order, with ties sharing the lowest rank (1, 1, 3). Nulls get a null rank.

        `ties` names an optional output column for the number of rows that share the rank.
        """

    @abstractmethod
    def with_row_number(
        self, rows: DataFrame, order: Order, output_col: str
    ) -> DataFrame:
        """Number each group's rows from 1. Rows that tie on `order` get consecutive numbers."""

    @abstractmethod
    def with_previous(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        """Add each value lagged by one row. The first row of a group gets nulls."""

    @abstractmethod
    def with_running_totals(
        self, rows: DataFrame, order: Order, **amounts: Column
    ) -> DataFrame:
        """Add inclusive running totals of non-null amounts. `order` must be unique within each group."""

    @abstractmethod
    def summarise(
        self, rows: DataFrame, medians: Mapping[str, Column], **aggregates: Column
    ) -> DataFrame:
        """Return one row per group with exact medians and other aggregates, of which at least one is required."""


@dataclass(frozen=True)
class SmallGroups(Groups):
    """Operations on groups known to fit in one task. All operations share a single shuffle."""

    def with_aggregates(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_medians(self, rows: DataFrame, /, **values: Column) -> DataFrame:
        return self.with_aggregates(
            rows, **{name: F.median(value) for name, value in values.items()}
        )

    def with_rank(
        self, rows: DataFrame, value_col: str, output_col: str, ties: str | None = None
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(F.asc_nulls_last(value_col))
        ranked = rows.withColumn(
            output_col,
            F.when(F.isnotnull(value_col), F.rank().over(window).cast("long")),
        )
        return (
            ranked.withColumn(
                ties, F.count(value_col).over(window) - F.col(output_col) + 1
            )
            if ties
            else ranked
        )

    def with_row_number(
        self, rows: DataFrame, order: Order, output_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumn(output_col, F.row_number().over(window).cast("long"))

    def with_previous(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(*order)
        return rows.withColumns(
            {name: F.lag(value).over(window) for name, value in values.items()}
        )

    def with_running_totals(
        self, rows: DataFrame, order: Order, **amounts: Column
    ) -> DataFrame:
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return rows.withColumns(
            {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        )

    def summarise(
        self, rows: DataFrame, medians: Mapping[str, Column], **aggregates: Column
    ) -> DataFrame:
        median_exprs = {name: F.median(value) for name, value in medians.items()}
        return rows.groupBy(*self.keys).agg(*_alias_columns(aggregates | median_exprs))


@dataclass(frozen=True)
class LargeGroups(Groups):
    """Operations on groups too large for one task.

    Ordered operations split the rows into `slices` range partitions. Each task processes its own range, and adds
    an offset for the preceding partitions from a table with one row per group and partition.
    """

    slices: int

    def with_aggregates(self, rows: DataFrame, /, **aggregates: Column) -> DataFrame:
        return join_summary(
            rows, rows.groupBy(*self.keys).agg(*_alias_columns(aggregates)), self.keys
        )

    def with_medians(self, rows: DataFrame, /, **values: Column) -> DataFrame:
        return join_summary(rows, self._medians(rows, values), self.keys)

    def with_rank(
        self, rows: DataFrame, value_col: str, output_col: str, ties: str | None = None
    ) -> DataFrame:
        counts = (
            rows.filter(F.isnotnull(value_col))
            .groupBy(*self.keys, value_col)
            .agg(F.count("*").alias("_ties"))
        )
        cumulative_counts = self.with_running_totals(
            counts, [value_col], _through=F.col("_ties")
        )
        columns = {output_col: F.col("_through") - F.col("_ties") + 1} | (
            {ties: F.col("_ties")} if ties else {}
        )
        ranks = cumulative_counts.select(
            *self.keys, value_col, *_alias_columns(columns)
        )
        return materialise(join_summary(rows, ranks, [*self.keys, value_col]))

    def with_row_number(
        self, rows: DataFrame, order: Order, output_col: str
    ) -> DataFrame:
        # A tiebreaker lets duplicates span partitions. Materialise it first, so that retried tasks see the same ids.
        with_tiebreaker = materialise(
            rows.withColumn("_copy", F.monotonically_increasing_id())
        )
        sort_keys = [*self.keys, *order, "_copy"]
        partitioned = materialise(
            with_tiebreaker.repartitionByRange(self.slices, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
            .drop("_copy")
        )
        offset = self._before_slice(F.count("*")) - F.min("_place") + 1
        offsets = partitioned.groupBy(*self.keys, "_slice").agg(offset.alias("_shift"))
        with_offsets = join_summary(partitioned, offsets, [*self.keys, "_slice"])
        return with_offsets.select(
            *rows.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
        )

    def with_previous(
        self, rows: DataFrame, order: Order, **values: Column
    ) -> DataFrame:
        numbered = self.with_row_number(rows, order, "_number")
        lagged = numbered.select(
            *self.keys, (F.col("_number") + 1).alias("_number"), *_alias_columns(values)
        )
        return join_groups(numbered, lagged, [*self.keys, "_number"], "left").drop(
            "_number"
        )

    def with_running_totals(
        self, rows: DataFrame, order: Order, **amounts: Column
    ) -> DataFrame:
        range_partitioned = rows.repartitionByRange(self.slices, *self.keys, *order)
        partitioned = materialise(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
        partition_groups = SmallGroups((*self.keys, "_slice"))
        offsets = partitioned.groupBy(*partition_groups.keys).agg(
            *(
                self._before_slice(F.sum(amount)).alias(f"_before_{name}")
                for name, amount in amounts.items()
            )
        )
        totals = {name: F.col(f"_before_{name}") + F.col(name) for name in amounts}
        local_totals = partition_groups.with_running_totals(
            partitioned, order, **amounts
        )
        return join_summary(local_totals, offsets, partition_groups.keys).select(
            *rows.columns, *_alias_columns(totals)
        )

    def summarise(
        self, rows: DataFrame, medians: Mapping[str, Column], **aggregates: Column
    ) -> DataFrame:
        summary = rows.groupBy(*self.keys).agg(*_alias_columns(aggregates))
        return join_groups(summary, self._medians(rows, medians), self.keys, "left")

    def _before_slice(self, total: Column) -> Column:
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(total).over(preceding))

    def _medians(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        unpivoted = rows.select(
            *self.keys, F.posexplode(F.array(*values.values())).alias("_which", "_each")
        )
        median_exprs = {
            name: F.max(F.when(F.col("_which") == index, F.col("quantile")))
            for index, name in enumerate(values)
        }
        summary = quantile_summary(
            unpivoted, [*self.keys, "_which"], F.col("_each"), 50
        )
        return summary.groupBy(*self.keys).agg(*_alias_columns(median_exprs))


def split_by_size(
    rows: DataFrame | MaterialisedFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, MaterialisedFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    Sizes are estimated from a small sample of the key columns. The estimate only chooses between two
    exact plans: every row ends up in one of the outputs. If `rows` is expensive to compute, pass
    `sized_by` to sample that DataFrame instead; its groups must be at least as large.
    """
    df = rows.frame if isinstance(rows, MaterialisedFrame) else rows
    limit = max_group_rows(df.sparkSession)
    if isinstance(rows, MaterialisedFrame) and rows.rows <= limit:
        return df, None
    fraction = min(1.0, _SAMPLE_ROWS / limit)
    sample = (
        (df if sized_by is None else sized_by).select(*keys).sample(fraction, seed=0)
    )
    oversized = materialise_lookup(
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > limit * fraction)
        .drop("count")
    )
    if oversized.rows == 0:
        return df, None
    return oversized.join_to(df, keys, "anti"), materialise_and_count(
        oversized.join_to(df, keys, "semi")
    )


def apply_per_group(
    rows: DataFrame | MaterialisedFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Groups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply a per-group transform, choosing the execution plan for each group by its size.

    Pass the result of an aggregate or a join as ``materialise_and_count(df)``, so that it is computed only once.
    """
    small, large = split_by_size(rows, keys, sized_by)
    result = transform(small, SmallGroups(tuple(keys)))
    if large is None:
        return result
    spark = result.sparkSession
    num_partitions = min(
        target_parallelism(spark), math.ceil(large.rows / max_group_rows(spark)) + 1
    )
    return result.unionByName(
        transform(large.frame, LargeGroups(tuple(keys), num_partitions))
    )


def competition_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank a column in ascending order per group. Ties share the lowest rank (1, 1, 3) and nulls get a null rank."""
    return apply_per_group(
        materialise_and_count(rows),
        keys,
        lambda df, groups: groups.with_rank(df, value_col, output_col),
    )


def quantile_summary(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentile: int,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the exact, linearly interpolated percentile of each group's non-null values.

    Equal values are counted before any shuffle, which suits a few large groups. `weight` is the number of
    rows that each input row represents. In addition to the keys and the ``quantile``, the result has:

    - ``ceiling``: the smallest value at or above the quantile. ``value < ceiling`` is equivalent to
      ``value < quantile`` without any rounding error.
    - ``rows`` and ``rows_below``: the total number of values, and the number strictly below the quantile.
    - ``mean``: the mean of the values.
    """
    count = F.col("_count")
    current = F.col("_value")
    cumulative_count = F.col("_through")

    def add_cumulative_counts(value_counts: DataFrame, groups: Groups) -> DataFrame:
        with_totals = groups.with_aggregates(value_counts, rows=F.sum(count))
        return groups.with_running_totals(with_totals, ["_value"], _through=count)

    value_counts = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, value.alias("_value"))
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("_count"))
    )
    index_hundredths = (F.col("rows") - 1) * percentile
    reaches_floor = cumulative_count > integer_divide(index_hundredths, 100)
    reaches_ceiling = cumulative_count > integer_divide(index_hundredths + 99, 100)
    floor = F.min(F.when(reaches_floor, current))
    ceiling = F.min(F.when(reaches_ceiling, current))
    return (
        apply_per_group(
            materialise_and_count(value_counts), keys, add_cumulative_counts
        )
        .groupBy(*keys, "rows")
        .agg(
            (floor + (ceiling - floor) * (F.pmod(index_hundredths, 100) / 100)).alias(
                "quantile"
            ),
            ceiling.alias("ceiling"),
            F.sum(F.when(reaches_ceiling, 0).otherwise(count)).alias("rows_below"),
            (F.sum(current.cast("double") * count) / F.col("rows")).alias("mean"),
        )
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, optionally numbered from 1 in `row_number_col`.

    Spark applies the limit in every task before the shuffle, so a skewed group is reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("_position", row_number).filter(F.col("_position") <= n)
    return (
        top_rows.withColumnRenamed("_position", row_number_col)
        if row_number_col
        else top_rows.drop("_position")
    )
