"""Output table formatting: column selection, rounding and sorting."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.functions.numeric import round_float_noise, round_half_even

REPORT_PLACES = 6
PREVIEW_ROWS = 5


def union_sessions(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def assemble_features(
    keys: Sequence[str], base_df: DataFrame, *feature_dfs: DataFrame
) -> DataFrame:
    """Left join each feature DataFrame to `base_df` on `keys`. Unmatched keys get null features."""
    return reduce(
        lambda left, right: left.join(right, list(keys), "left"), feature_dfs, base_df
    )


def conform_columns(
    df: DataFrame, target_schema: StructType, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, order and cast to a schema. `aliases` maps target to source names; missing columns are null."""
    sources = {name: name for name in df.columns} | dict(aliases or {})
    values = (
        F.col(sources[field.name]) if field.name in sources else F.lit(None)
        for field in target_schema
    )
    return df.select(
        *(
            value.cast(field.dataType).alias(field.name)
            for field, value in zip(target_schema, values)
        )
    )


def round_for_report(df: DataFrame, places: int = REPORT_PLACES) -> DataFrame:
    """Round every double column for display. Do this last: ranks and labels need the unrounded values.

    Means of millisecond times often fall exactly on a rounding tie, so floating-point noise is removed first.
    """
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {
            name: round_half_even(round_float_noise(F.col(name)), places)
            for name in double_columns
        }
    )


def leaderboard(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` in ascending order, nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, keys))


def preview(
    df: DataFrame, keys: Sequence[str], num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `num_rows` rows ordered by `keys`."""
    return leaderboard(df, keys).limit(num_rows)
