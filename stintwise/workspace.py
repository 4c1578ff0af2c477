"""Helpers for persisting intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise.files import Location, claim_output_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stintwise-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint directory. It is deleted when the application exits."""
    folder = Location(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder.path


def materialise(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage so that all downstream readers see the same rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, which allows column pruning and gives the planner its actual size.

    Loops must use this instead of `materialise`: a checkpoint inherits its plan's size estimate, which every
    join multiplies.
    """
    return _stage_to_parquet(frame, create_scratch_folder(frame.sparkSession, "staged"))


def _stage_to_parquet(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


class LoopState:
    """Stages the state of each loop iteration, then deletes the previous iteration's folder."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def stage(self, frame: DataFrame) -> DataFrame:
        """Stage a DataFrame as Parquet. The DataFrame returned by the previous call becomes unreadable."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            frame.sparkSession, "loop"
        )
        staged = _stage_to_parquet(frame, self._folder)
        if previous_folder:
            fs, path = Location(frame.sparkSession, previous_folder).hadoop()
            fs.delete(path, True)
        return staged


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    claim_output_path(frame.sparkSession, path)
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def observe_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the DataFrame's next action, avoiding an extra job."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


class MaterialisedFrame(NamedTuple):
    """A materialised DataFrame and its row count."""

    frame: DataFrame
    rows: int


def materialise_and_count(frame: DataFrame) -> MaterialisedFrame:
    """Materialise a DataFrame and count its rows in the same pass."""
    frame, observation = observe_metrics(frame, rows=F.count("*"))
    return MaterialisedFrame(materialise(frame), observation.get["rows"])


def collect_small(frame: DataFrame, limit: int = 100_000) -> list[Row]:
    """Collect a small result, such as a summary or model parameters. Raises if it exceeds ``limit`` rows."""
    # Without coalesce, limit would compute the partitions a few at a time, expecting to stop early.
    rows = frame.limit(limit + 1).coalesce(1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of ({', '.join(frame.columns)})"
        )
    return rows


def as_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert tuples to an Arrow table with the given schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike one created from a list, it needs no Python worker."""
    return spark.createDataFrame(as_arrow(rows, schema), schema)
