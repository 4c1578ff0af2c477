"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.joins import salted_join

_MIN_TASK_ROWS = 100


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_row(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with `temp_cols`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_row(rows: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Restore the columns packed by `pack_row` and add `new_cols`, replacing any of the same name (ignoring case)."""
    new_names = {name.lower(): name for name in new_cols}
    packed = {
        new_names.get(name.lower(), name): F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (packed | new_cols).items())
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a `salted_join` that splits keys larger than half an average partition. `rows` should be materialised."""
    rows_per_task = rows.count() / num_shuffle_partitions(rows.sparkSession)
    return salted_join(
        rows, lookup, [key], how, salt_by, max(rows_per_task / 2, _MIN_TASK_ROWS)
    )
