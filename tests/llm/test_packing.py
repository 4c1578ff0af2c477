"""Tests that packed integer sequences round-trip and use the minimum byte width."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm.batches import lengths_to_offsets
from stintwise.llm.packing import (
    pack,
    pack_ascending,
    pack_varying,
    unpack,
    unpack_ascending,
    unpack_varying,
)

NON_NEGATIVE_LONGS = st.integers(0, 63).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


@settings(deadline=None)
@given(st.lists(st.lists(NON_NEGATIVE_LONGS, max_size=6), max_size=6))
def test_fixed_width_encoding_round_trips_regardless_of_chunking(sequences):
    values = np.array([*chain(*sequences)], np.int64)
    offsets = lengths_to_offsets(np.array([*map(len, sequences)], np.int64))
    packed = pack(values, offsets)
    for column in (packed, pa.chunked_array([packed[:2], packed[2:]])):
        assert [part.tolist() for part in unpack(column)] == [
            values.tolist(),
            offsets.tolist(),
        ]


def test_each_sequence_uses_byte_width_of_its_max_value():
    packed = pack(np.array([0, 255, 256, 1, 65_536]), np.array([0, 2, 4, 4, 5]))
    assert [value.hex() for value in packed.to_pylist()] == [
        "0100ff",
        "0200010100",
        "01",
        "03000001",
    ]
    assert pack(np.array([True, False])).to_pylist() == [b"\1\1\0"]


@settings(deadline=None)
@given(
    st.lists(st.lists(NON_NEGATIVE_LONGS | st.just(2**63 - 1), max_size=6), max_size=6),
    st.booleans(),
)
def test_varint_and_delta_encodings_round_trip(sequences, ascending):
    encode, decode = (
        (pack_ascending, unpack_ascending)
        if ascending
        else (pack_varying, unpack_varying)
    )
    sequences = [*map(sorted, sequences)] if ascending else sequences
    values = np.array([*chain(*sequences)], np.int64)
    offsets = lengths_to_offsets(np.array([*map(len, sequences)], np.int64))
    packed = encode(values, offsets)
    for column in (packed, pa.chunked_array([packed[:2], packed[2:]])):
        assert [part.tolist() for part in decode(column)] == [
            values.tolist(),
            offsets.tolist(),
        ]
    assert decode(packed[2:])[0].tolist() == [*chain(*sequences[2:])]


def test_varint_width_is_independent_of_adjacent_values():
    values = np.array([1, 127, 128, 65_536, 65_537])
    offsets = np.array([0, 3, 3, 5])
    assert [value.hex() for value in pack_varying(values, offsets).to_pylist()] == [
        "017f8001",
        "",
        "808004818004",
    ]
    assert [value.hex() for value in pack_ascending(values, offsets).to_pylist()] == [
        "017e01",
        "",
        "80800401",
    ]
