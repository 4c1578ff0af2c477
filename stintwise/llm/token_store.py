"""Store a tokenised corpus as raw binary shards, with a minimal perfect hash index from keys to locations.

Texts are shuffled once to range-partition them by key, and each task streams its partition through the tokenizer
into one shard. Only document locations are shuffled again, to build the index segment by segment. Index entries
store a 63-bit fingerprint instead of the key, which is used to reject unknown keys. See `token_files` for the format.

The folder must be accessible to PyArrow on every executor, such as a shared mount, HDFS or S3.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stintwise.files import Location
from stintwise.llm.batches import (
    SLICE_SIZE,
    to_list_array,
    lengths_to_offsets,
    broadcast_model,
    slices,
    sanitise_text,
)
from stintwise.llm.frames import num_shuffle_partitions
from stintwise.llm.token_files import (
    MANIFEST,
    INDEX_ENTRY_DTYPE,
    Manifest,
    key_hashes,
    new_file,
    serialise_segment,
)
from stintwise.llm.word_cache import LibraryEncoder, WordCache, load_tokenizer
from stintwise.operators.groups import apply_per_group
from stintwise.workspace import collect_small, stage

_KEYS = "keys.parquet"
_LOCATION_DDL = "shard int, offset long, n_tokens int"
_KEYS_PER_SEGMENT = range(1_000, 1_000_000)
_MAX_FILES = 2_000_000


def _schema_with_key(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(ddl)])


def _with_hashes(keys: DataFrame) -> DataFrame:
    @F.arrow_udf("route long, fingerprint long")
    def hash_keys(key_strings: pa.Array, occurrences: pa.Array) -> pa.Array:
        pairs = list(map(key_hashes, key_strings.to_pylist(), occurrences.to_pylist()))
        return pa.array(
            pairs, pa.struct({"route": pa.int64(), "fingerprint": pa.int64()})
        )

    hashed = keys.withColumn(
        "hashes", hash_keys(F.col("key").cast("string"), "occurrence")
    )
    return hashed.select(*keys.columns, "hashes.*")


def _write_shards(
    texts: DataFrame, folder: str, tokenizer: Tokenizer, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per key range and return each document's ``key``, ``file``, ``offset`` and ``n_tokens``."""
    encoder_bc = broadcast_model(
        texts.sparkSession, WordCache(LibraryEncoder(tokenizer))
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slices(batches, "text")
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        if (first_chunk := next(chunks, None)) is None:
            return
        with new_file(folder, f"shards/{shard:07d}", "bin") as (name, file):
            for batch in chain([first_chunk], chunks):
                token_ids, offsets = encoder_bc.value.encode(batch["text"])
                file.write(np.insert(token_ids.astype(id_type), offsets[1:], end_id))
                shard_offsets = tokens_written + offsets + np.arange(len(offsets))
                tokens_written = shard_offsets[-1]
                locations = {
                    "offset": shard_offsets[:-1],
                    "n_tokens": np.diff(shard_offsets).astype(np.int32),
                }
                yield pa.record_batch(
                    {"key": batch["key"], "file": [name] * len(batch), **locations}
                )

    sort_keys = ["key", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return stage(
        sorted_texts.mapInArrow(
            write_shard,
            _schema_with_key(texts, "file string, offset long, n_tokens int"),
        )
    )


def _write_index(
    entries: DataFrame, folder: str, shard_files: list[str], n_docs: int
) -> list[tuple[str | None, int]]:
    """Write one index file per segment and return each segment's file name and key count."""
    spark = entries.sparkSession
    keys_per_segment = min(
        max(n_docs / num_shuffle_partitions(spark), _KEYS_PER_SEGMENT.start),
        _KEYS_PER_SEGMENT.stop,
    )
    n_segments = max(math.ceil(n_docs / keys_per_segment), 1)
    shard_files_bc = broadcast_model(spark, pa.array(shard_files, pa.string()))

    def write_segment(table: pa.Table) -> pa.Table:
        table = table.append_column(
            "shard", pc.index_in(table["file"], shard_files_bc.value)
        )
        routing_hashes = table["route"].to_numpy()
        records = np.rec.fromarrays(
            [table[name] for name in INDEX_ENTRY_DTYPE.names], INDEX_ENTRY_DTYPE
        )
        segment = routing_hashes[0] % n_segments
        with new_file(folder, f"index/{segment:07d}", "mph") as (name, file):
            file.write(serialise_segment(routing_hashes, records, n_segments))
        return pa.table({"segment": [segment], "file": [name], "keys": [len(table)]})

    segmented = (
        _with_hashes(entries)
        .drop("key")
        .withColumn("segment", F.col("route") % n_segments)
    )
    segment_files = segmented.groupBy("segment").applyInArrow(
        write_segment, "segment long, file string, keys long"
    )
    segments_by_id = {
        segment: (file, n_keys)
        for segment, file, n_keys in collect_small(segment_files, _MAX_FILES)
    }
    return [segments_by_id.get(segment, (None, 0)) for segment in range(n_segments)]


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. To read single documents without Spark, use ``Manifest.open(folder).get(key)``."""

    spark: SparkSession
    folder: str

    def keys(self) -> DataFrame:
        """Return each document's ``key`` and ``occurrence``, its zero-based index among documents with that key."""
        return self.spark.read.parquet(f"{self.folder}/{_KEYS}")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Look up `keys` (all keys by default) in the index and fetch the matching documents from the shards.

        `keys` has the same columns as `keys()`; a missing or null ``occurrence`` defaults to 0. Each distinct match
        returns one row with ``start`` (the document's global token offset) and ``token_ids``.
        """
        keys = self.keys() if keys is None else keys
        occurrence = (
            F.zeroifnull("occurrence") if "occurrence" in keys.columns else F.lit(0)
        )
        requested_keys = keys.select(
            "key", occurrence.cast("long").alias("occurrence")
        ).distinct()
        manifest = Manifest.open(self.folder)
        manifest_bc = broadcast_model(self.spark, manifest)

        def locate_documents(requests: pa.Table) -> pa.Table:
            found, entries = manifest_bc.value.locate(
                requests["route"].to_numpy(), requests["fingerprint"].to_numpy()
            )
            matched_keys = {
                name: requests[name].filter(found) for name in ("key", "occurrence")
            }
            return pa.table(
                matched_keys
                | {name: entries[name] for name in ("shard", "offset", "n_tokens")}
            )

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards, offsets, lengths = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                chunk_ids = np.cumsum(lengths, dtype=np.int64) // SLICE_SIZE + shards
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
                ):
                    shard, chunk = shards[start], slice(start, end)
                    token_ids = manifest_bc.value.payloads(
                        shard, offsets[chunk].tolist(), lengths[chunk].tolist()
                    )
                    columns = {
                        name: batch[name][chunk] for name in ("key", "occurrence")
                    }
                    columns["start"] = (
                        manifest_bc.value.shards[shard][1] + offsets[chunk]
                    )
                    columns["token_ids"] = to_list_array(
                        np.concatenate([*token_ids], dtype=np.int32),
                        lengths_to_offsets(lengths[chunk]),
                    )
                    yield pa.record_batch(columns)

        segmented = _with_hashes(requested_keys).withColumn(
            "segment", F.col("route") % len(manifest.segments)
        )
        locations = segmented.groupBy("segment").applyInArrow(
            locate_documents,
            _schema_with_key(keys, f"occurrence long, {_LOCATION_DDL}"),
        )
        # Set the partition count explicitly: these rows are small, but each expands to a whole document.
        partitioned = locations.repartition(
            num_shuffle_partitions(self.spark),
            "shard",
            F.floor(F.col("offset") * 16 / SLICE_SIZE),
        )
        output_schema = _schema_with_key(
            keys, "occurrence long, start long, token_ids array<int>"
        )
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            fetch_tokens, output_schema
        )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenStore:
    """Tokenise each full text, append `end_id`, and write the documents to a new folder in ascending id order.

    The manifest is published last, so readers never see a partial store. A null text is treated as empty and
    stored as `end_id` alone. A null id is a valid key and sorts first. Rows with duplicate ids are all stored,
    ordered by a hash of their text and distinguished by their occurrence. Other columns are ignored, and
    empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} isn't empty")
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    texts = docs.select(
        F.col(id_col).alias("key"), sanitise_text(text_col).alias("text")
    )
    locations = _write_shards(texts, folder, tokenizer, end_id, id_type)
    shard_stats = sorted(
        collect_small(
            locations.groupBy("file").agg(F.sum("n_tokens"), F.count("*")), _MAX_FILES
        )
    )
    shard_files, token_counts, doc_counts = (
        [row[field] for row in shard_stats] for field in range(3)
    )

    numbered = apply_per_group(
        locations,
        ["key"],
        lambda df, groups: groups.with_row_number(df, ["file", "offset"], "nth"),
    )
    entries = stage(numbered.withColumn("occurrence", F.col("nth") - 1).drop("nth"))
    entries.select("key", "occurrence").write.parquet(f"{folder}/{_KEYS}")
    manifest = {
        "id_type": id_type,
        "shards": list(zip(shard_files, accumulate(token_counts, initial=0))),
        "segments": _write_index(entries, folder, shard_files, sum(doc_counts)),
    }
    (Location(spark, folder) / MANIFEST).publish_json(manifest)
    return TokenStore(spark, folder)
