"""The streaming feed source and micro-batch processing shared by all live tables.

Deduplication state and streaming aggregates are kept in Spark's RocksDB state store, where a micro-batch
looks up only its own keys. There is no watermark, because records can arrive days late and must still be
processed. Each batch commits its changes to stored tables with the batch ID as the version, so replays
after a restart are idempotent.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stintwise.schemas import BIGINT, EVENT_KEYS, INT, LANDED_LAPS, STRING, schema
from stintwise.session import unless_set
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import materialise

SESSION_COLUMNS = schema(season=INT, round_number=INT, session_type=STRING)
RECORD_COLUMNS = schema(*schema(record_id=BIGINT), *SESSION_COLUMNS)

_DEFAULT_BATCH_BYTES = 256 * 1024**3
# State is unbounded, so keep it on disk without preallocation and checkpoint only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _path_to_glob(path: str) -> str:
    """Return a glob that matches only `path`. The streaming file source accepts a single file only as a glob."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", path.rstrip("/"))
    parent, slash, name = escaped.rpartition("/")
    return parent + slash + "{" + name + "}"


def read_feed_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Read landed records as a stream from a Parquet folder or a single file.

    Each micro-batch reads up to `max_files` files, or up to 256 GiB by default.
    """
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": _DEFAULT_BATCH_BYTES}
    )
    # By default, Spark ignores files with a modification time more than a week older than the newest file's.
    reader = spark.readStream.schema(LANDED_LAPS).options(
        maxFileAge="36500d", **rate_limit
    )
    return reader.parquet(_path_to_glob(path))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``record_id``, regardless of how late duplicates arrive."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["record_id"], return_index=True)[1])

    # Streaming dropDuplicates has no map-side combine, so it would shuffle every copy of a hot key to one task.
    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        ["record_id"]
    )


class LiveTable(ABC):
    """Base class for results updated incrementally from the feed. Tables and the checkpoint share one folder.

    The final result is independent of record order and micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, feed: DataFrame) -> DataFrame:
        """Build this table's input stream: either records or aggregates emitted in update mode."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows. Must be idempotent, as any interruption can cause a replay."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` such as ``"30 seconds"``, or with ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .trigger(**trigger)
        )
        with unless_set(self.spark, _STATE_STORE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Materialise the batch so it is computed and its state committed once, however often `update` reads it."""
        self.update(materialise(batch), batch_id)

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all data that has landed since the last run, then stop and return the result."""
        self.start(feed).awaitTermination()
        return self.read()

    def _table(
        self,
        name: str,
        columns: StructType,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = EVENT_KEYS,
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", columns, keys, partition_by
        )
