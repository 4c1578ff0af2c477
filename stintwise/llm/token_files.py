"""Token store file format and I/O, shared by Spark tasks and data loaders. Numbers are little-endian.

``shards/*.bin``
    Raw token ids, 16 or 32 bits each, with documents stored contiguously.
``index/*.mph``
    One index segment: the pilots of a minimal perfect hash, then one `INDEX_ENTRY_DTYPE` record per key.
``manifest.json``
    The `Manifest`. Unlisted files are orphans from failed tasks and are not part of the store.
"""

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from stintwise.llm.perfect_hash import PILOT, bucket_count, find_pilots, compute_slots

MANIFEST = "manifest.json"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in the store for random-access reads."""
    fs, path = _resolve_path(f"{folder}/{name}")
    return fs.open_input_file(path)


@contextmanager
def new_file(
    folder: str, stem: str, extension: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file and yield its name and output stream.

    The name is unique per attempt, so a retried task never collides with a partially written file.
    """
    name = f"{stem}-{uuid.uuid4().hex[:12]}.{extension}"
    fs, path = _resolve_path(f"{folder}/{name}")
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(path, compression=None) as stream:
        yield name, stream


def key_hashes(key: object, occurrence: int) -> tuple[int, int]:
    """Return two independent 63-bit hashes: a routing hash that selects the segment and bucket, and a fingerprint."""
    digest = xxhash.xxh3_128_intdigest(
        (f"{occurrence}" if key is None else f"{occurrence}:{key}").encode()
    )
    return digest >> 65, digest & (2**63 - 1)


def _bucket_ids(routing_hashes: np.ndarray, n_segments: int, n_keys: int) -> np.ndarray:
    return routing_hashes // n_segments % bucket_count(n_keys)


def serialise_segment(
    routing_hashes: np.ndarray, entries: np.ndarray, n_segments: int
) -> bytes:
    """Serialise one index segment from its keys' routing hashes and `INDEX_ENTRY_DTYPE` records."""
    buckets = _bucket_ids(routing_hashes, n_segments, len(entries))
    fingerprints = entries["fingerprint"].copy()
    pilots = find_pilots(buckets, fingerprints)
    slots = np.empty_like(entries)
    slots[compute_slots(fingerprints, pilots[buckets], len(entries))] = entries
    return pilots.tobytes() + slots.tobytes()


def _read_records(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read the fixed-width records at `indices` with a single range read from the lowest index to the highest."""
    first = int(indices.min())
    last = int(indices.max())
    buffer = file.read_at(
        (last - first + 1) * dtype.itemsize, base_offset + first * dtype.itemsize
    )
    return np.frombuffer(buffer, dtype)[indices - first]


class Manifest(NamedTuple):
    """Token store metadata. `shards` lists (file, global token offset) pairs and `segments` (file, key count) pairs."""

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    segments: list[tuple[str | None, int]]

    @classmethod
    def open(cls, folder: str) -> Self:
        """Read a store's manifest. Does not require a Spark session."""
        with open_file(folder, MANIFEST) as file:
            return cls(folder, **json.loads(file.read()))

    def locate(
        self, routing_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys that belong to one segment, returning a mask of the keys found and their index entries."""
        name, n_keys = self.segments[routing_hashes[0] % len(self.segments)]
        if not n_keys:
            return np.zeros(len(routing_hashes), bool), np.empty(0, INDEX_ENTRY_DTYPE)
        with open_file(self.folder, name) as file:
            pilots = _read_records(
                file, 0, PILOT, _bucket_ids(routing_hashes, len(self.segments), n_keys)
            )
            entries = _read_records(
                file,
                bucket_count(n_keys) * PILOT.itemsize,
                INDEX_ENTRY_DTYPE,
                compute_slots(fingerprints, pilots, n_keys),
            )
        found = entries["fingerprint"] == fingerprints
        return found, entries[found]

    def payloads(
        self, shard: int, offsets: list[int], lengths: list[int]
    ) -> Iterator[np.ndarray]:
        """Yield the token ids for each offset and length in one shard."""
        bytes_per_token = np.dtype(self.id_type).itemsize
        with open_file(self.folder, self.shards[shard][0]) as file:
            for offset, length in zip(offsets, lengths):
                yield np.frombuffer(
                    file.read_at(length * bytes_per_token, offset * bytes_per_token),
                    self.id_type,
                )

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Takes at most three reads at any store size."""
        found, entries = self.locate(
            *(np.array([value]) for value in key_hashes(key, occurrence))
        )
        if not found[0]:
            return None
        (token_ids,) = self.payloads(
            entries["shard"][0],
            entries["offset"].tolist(),
            entries["n_tokens"].tolist(),
        )
        return token_ids
