"""Compact binary encodings of non-negative integer sequences, for shuffles and staged tables.

`pack` uses a fixed-width encoding: a one-byte width header, then each integer in that many little-endian bytes. This
suits integers of similar magnitude. For skewed data such as counts, `pack_varying` uses varints. Encoding is
vectorised over a whole column, so a million one-element sequences cost little more than one sequence of a million.
"""

import numpy as np
import pyarrow as pa

from stintwise.llm.batches import flatten_strings, lengths_to_offsets

_LONG_BYTES = 8
_BYTE_WIDTH_LIMITS = 256 ** np.arange(1, _LONG_BYTES, dtype=np.int64)
_DIGIT_BITS, _LARGEST_DIGIT = 7, 127
_VARINT_LIMITS = 1 << np.arange(_DIGIT_BITS, 63, _DIGIT_BITS, dtype=np.int64)


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def _flatten_binary(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_strings(
        pa.chunked_array([packed]).cast(pa.large_binary()).combine_chunks()
    )


def _low_bytes(
    numbers: np.ndarray, widths: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view with one row per integer, and a mask of the bytes within each sequence's width."""
    max_width = widths.max(initial=1)
    mask = np.repeat(np.arange(max_width) < widths[:, None], lengths, axis=0)
    return numbers.view(np.uint8).reshape(-1, _LONG_BYTES)[:, :max_width], mask


def pack(numbers: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each sequence delimited by `offsets` as one binary value, using the smallest byte width that fits.

    Without `offsets`, all the numbers form a single sequence.
    """
    numbers, offsets = numbers.astype("<i8"), (
        np.array([0, len(numbers)]) if offsets is None else offsets
    )
    lengths = np.diff(offsets)
    max_values = np.zeros(len(lengths), np.int64)
    max_values[lengths > 0] = np.maximum.reduceat(numbers, offsets[:-1][lengths > 0])
    widths = np.searchsorted(_BYTE_WIDTH_LIMITS, max_values, side="right") + 1
    byte_view, mask = _low_bytes(numbers, widths, lengths)
    data = np.insert(byte_view[mask], lengths_to_offsets(widths * lengths)[:-1], widths)
    return _to_binary_array(data, lengths_to_offsets(widths * lengths + 1))


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a flat integer array and sequence offsets."""
    data, byte_offsets = _flatten_binary(packed)
    widths = data[byte_offsets[:-1]]
    lengths = (np.diff(byte_offsets) - 1) // widths
    numbers = np.zeros(lengths.sum(), "<i8")
    byte_view, mask = _low_bytes(numbers, widths, lengths)
    byte_view[mask] = np.delete(data, byte_offsets[:-1])
    return numbers, lengths_to_offsets(lengths)


def pack_varying(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence as varints: seven bits per byte, least significant first, with a high continuation bit."""
    remaining = numbers.astype(np.int64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_LIMITS, remaining, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > _LARGEST_DIGIT
        data[positions] = remaining & _LARGEST_DIGIT | has_more << _DIGIT_BITS
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> _DIGIT_BITS
    return _to_binary_array(data, byte_offsets[offsets])


def unpack_varying(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_varying` into a flat integer array and sequence offsets."""
    data, byte_offsets = _flatten_binary(packed)
    ends = np.flatnonzero(data <= _LARGEST_DIGIT)
    numbers = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    active = np.arange(len(ends))
    for offset_from_end in range(1, widths.max(initial=1)):
        active = active[widths[active] > offset_from_end]
        numbers[active] = (
            numbers[active] << _DIGIT_BITS
            | data[ends[active] - offset_from_end] & _LARGEST_DIGIT
        )
    return numbers, np.searchsorted(ends, byte_offsets)


def pack_ascending(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each sequence and pack it with `pack_varying`. Each must be sorted in ascending order."""
    deltas = np.diff(numbers, prepend=0)
    starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[starts] = numbers[starts]
    return pack_varying(deltas, offsets)


def unpack_ascending(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_ascending` into a flat integer array and sequence offsets."""
    deltas, offsets = unpack_varying(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
