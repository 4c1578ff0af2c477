"""Broadcast and salted joins for joining summaries back to their source rows."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from stintwise.session import max_broadcast_bytes, max_group_rows
from stintwise.workspace import as_arrow, collect_small, materialise, observe_metrics

_FIELD_BYTES = 16
# Expected number of rows sampled from a key at the hot-key threshold.
_SAMPLE_ROWS = 100
# Salt at most this many of the most frequent keys. Any other key has under a ten-thousandth of the rows.
_MAX_HOT_KEYS = 10_000


def _variable_length_bytes(field: StructField) -> Column | None:
    """Estimate the bytes a field uses beyond its fixed slot in a row. Return None for fixed-width types."""
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return None
    return F.zeroifnull(F.octet_length(F.to_json(field.name))) * 4


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with its row count and estimated size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def join_to(self, rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join with a broadcast `join_groups` if the lookup is within the size limit, otherwise with `salted_join`."""
        if self.bytes <= max_broadcast_bytes(rows.sparkSession):
            return join_groups(rows, F.broadcast(self.frame), keys, how)
        return salted_join(rows, self.frame, keys, how)


def materialise_lookup(summary: DataFrame) -> Lookup:
    """Materialise and measure a summary, so that it is broadcast if, and only if, it is small enough.

    Otherwise Spark estimates an aggregate of a large table to be large too, and shuffles the large table by
    the summary's few keys before runtime statistics correct the estimate.
    """
    variable_sizes = (
        size for size in map(_variable_length_bytes, summary.schema) if size is not None
    )
    row_bytes = sum(
        variable_sizes, F.lit(_FIELD_BYTES * len(summary.columns)).cast("long")
    )
    summary, metrics = observe_metrics(
        summary, rows=F.count("*"), bytes=F.zeroifnull(F.sum(row_bytes))
    )
    return Lookup(materialise(summary), **metrics.get)


def _lookup_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> Lookup:
    table = as_arrow(rows, schema)
    return Lookup(spark.createDataFrame(table, schema), len(table), table.nbytes)


def collect_lookup(summary: DataFrame) -> Lookup:
    """Like `materialise_lookup`, but collect a calendar-bounded summary without writing files. Raise if it is large."""
    return _lookup_from_rows(
        summary.sparkSession, collect_small(summary), summary.schema
    )


def join_groups(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality, matching ``groupBy`` semantics. Preserve the column order of `rows`.

    A null-safe shuffle join also gives each side its own exchange. Adaptive query execution needs that
    to split a hot key, and a plain join against an aggregate on the same keys doesn't provide it.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    task_rows: float | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti `join_groups` as a shuffle join, salting skewed keys in `rows`.

    Keys with more than `task_rows` rows (default: the session's group size limit) are salted with a hash of
    `spread_by` (default: the partition id), and matching rows of `other` are replicated for each salt. Hot
    keys are detected by sampling, which affects only load balancing, not the result.
    """
    task_rows = task_rows or max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS / task_rows)
    salts_per_key = F.ceil(F.count("*") / (fraction * task_rows)).alias("_salts")
    skewed = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(salts_per_key)
        .filter(F.col("_salts") > 1)
    )
    hot_keys = skewed.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS).toArrow()
    if not len(hot_keys):
        return join_groups(rows, other, keys, how)
    hot_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys, skewed.schema))
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(spread_by or F.spark_partition_id()), num_salts)
    salted = join_groups(rows, hot_df, keys, "left").withColumn("_salt", salt)
    replicated = join_groups(other, hot_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_groups(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each group's summary to its rows, broadcasting a small summary to avoid shuffling the rows."""
    return materialise_lookup(summary).join_to(rows, keys, how)


def join_parameters(
    rows: DataFrame,
    parameters: Iterable[Sequence],
    schema: StructType,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like `join_summary`, but for model parameters already on the driver, which can be sized without a Spark job."""
    return _lookup_from_rows(rows.sparkSession, parameters, schema).join_to(
        rows, keys, how
    )
