"""Data quality profiling for output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.groups import top_n_per_group


def table_shape(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the rows and non-key columns, per group or for the whole table."""
    column_count = len(df.columns) - len(keys)
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.lit(column_count).alias("column_count")
    )


def null_profile(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each non-key column's ``null_count`` and the row count (``report_rows``) in a single pass."""
    columns = [name for name in df.columns if name not in keys]
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("report_rows"),
        F.array(*map(F.count, columns)).alias("filled"),
    )
    non_null_counts = F.explode(F.map_from_arrays(F.lit(columns), "filled")).alias(
        "column_name", "filled_rows"
    )
    return counts_df.select(*keys, "report_rows", non_null_counts).select(
        *keys,
        "column_name",
        (F.col("report_rows") - F.col("filled_rows")).alias("null_count"),
        "report_rows",
    )


def top_null_columns(df: DataFrame, keys: Sequence[str], n: int = 15) -> DataFrame:
    """Return each group's top `n` columns by null count, breaking ties by name. May include columns with no nulls."""
    ranked_df = top_n_per_group(
        null_profile(df, keys), keys, [F.desc("null_count"), "column_name"], n, "place"
    )
    return ranked_df.select(*keys, "place", "column_name", "null_count", "report_rows")


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count a low-cardinality column's values per group, including null, ranked by descending frequency."""
    counts_df = df.groupBy(*keys, column).agg(F.count("*").alias(count_column))
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(
            F.desc(count_column), F.asc_nulls_last(column)
        )
    )
    return counts_df.select(*keys, rank.alias("place"), column, count_column)
