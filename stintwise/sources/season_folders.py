"""Datasets partitioned into ``year=<season>`` folders, each of which can be overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.files import claim_output_path
from stintwise.workspace import observe_metrics


def write_seasons(
    frame: DataFrame,
    folder: str,
    seasons: Sequence[int] | None = None,
    **options: object,
) -> int:
    """Write a DataFrame partitioned by season with the given format and options, and return the row count written.

    Overwrites the whole dataset by default. If `seasons` is given, only those partitions are overwritten,
    even if `frame` has no rows for them.
    """

    def write(df: DataFrame, path: str, *partition_by: str) -> int:
        df, observation = observe_metrics(df, rows=F.count("*"))
        df.write.partitionBy(*partition_by).save(path, mode="overwrite", **options)
        return observation.get["rows"]

    claim_output_path(frame.sparkSession, folder)
    if seasons is None:
        return write(frame.withColumn("year", F.col("season")), folder, "year")
    return sum(
        write(frame.filter(F.col("season") == season), f"{folder}/year={season}")
        for season in set(seasons)
    )


def read_seasons(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Read the given seasons of a Parquet dataset, or all seasons by default."""
    folders = (
        [folder]
        if seasons is None
        else [f"{folder}/year={season}" for season in set(seasons)]
    )
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
