"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_MODEL_BYTES = 256 << 20
SLICE_SIZE = 2 << 20


class _Pickled:
    """Wrapper that unpickles to the object in `payload`. A plain broadcast would pickle classes by reference."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model after checking its size. Each Python worker loads it once and reuses it across tasks."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(payload)} bytes is too large to send to every executor"
        )
    return spark.sparkContext.broadcast(_Pickled(payload))


def sanitise_text(column: str) -> Column:
    """Sanitise operator input text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `slice_size` bytes or list elements of `column`."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = (
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace `column` with the results of `func`, declared in `result_ddl`. Same-named columns are overwritten."""
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*(name for name in result_schema.names if name != column))
    output_schema = StructType([*df.drop(column).schema, *result_schema])
    # Spark can't pass a column to Python if its name needs quoting, so use positional names.
    output_names = output_schema.names
    positional_names = [f"column{i}" for i in range(len(df.columns))]
    source_col = positional_names[df.columns.index(column)]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source_col, slice_size):
            yield pa.record_batch(
                [*batch.drop_columns(source_col).columns, *func(batch[source_col])],
                output_names,
            )

    return df.toDF(*positional_names).mapInArrow(map_batches, output_schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield batch.slice(0, last_group_start)
        pending = [batch.slice(last_group_start)]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning 0 for empty ones. Rounding error doesn't carry across segments."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and each string's offset. The array must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of `flatten_strings`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of numeric lists and each list's offset. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to a list array. Inverse of `lists_to_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
