"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot-based filtering.

Each distinct fingerprint gets a vector of Hamming distances to a set of reference fingerprints (pivots).
By the triangle inequality, the largest element-wise difference between two vectors is a lower bound on the
distance between their fingerprints (Micó, Oncina and Vidal, 1994). Pairs whose lower bound exceeds the
threshold are pruned, and the exact distance is computed only for the remaining candidates.

Pivot distances concentrate around 32, so they can't serve as a partition key. Fingerprints are instead
bucketed into cells: if the bits are split into more blocks than the maximum distance, near-duplicates match
exactly on the remaining blocks and share the cell keyed by them. Neither step produces false negatives.
"""

import random
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    lists_to_matrix,
    map_column,
    rebatch_by_key,
    sanitise_text,
)
from stintwise.llm.frames import skew_aware_join, unpack_row, pack_row
from stintwise.operators.components import connected_components
from stintwise.operators.groups import top_n_per_group
from stintwise.operators.joins import join_summary, materialise_lookup
from stintwise.workspace import stage

_BITS = 64
_HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535
# The block count grows until the expected number of unrelated fingerprints per cell is at most this.
_TARGET_BUCKET_ROWS = 256
_MAX_KEY_BLOCKS = 4


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with its SimHash ``fingerprint``, a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in more than half of
    the XXH64 hashes of the text's shingles, duplicates included. A text with fewer than `shingle_words` words
    is treated as one shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [
            pa.array(
                [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
            )
        ]

    return map_column(
        docs.withColumn(text_col, sanitise_text(text_col)),
        text_col,
        compute_fingerprints,
        "fingerprint long",
    )


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def add_pivot_distances(fingerprints: DataFrame, pivots: int) -> DataFrame:
    """Add ``distances``: the Hamming distances from each fingerprint to `pivots` seeded random fingerprints."""
    rng = random.Random(_HASH_SEED)
    pivot_values = [_to_signed(rng.getrandbits(_BITS)) for _ in range(pivots)]
    distances = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(pivot)).cast("tinyint")
        for pivot in pivot_values
    )
    return fingerprints.withColumn("distances", F.array(*distances))


def cell_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one mask."""
    n_key_blocks = 1
    while (
        n_key_blocks < _MAX_KEY_BLOCKS
        and n_fingerprints
        > _TARGET_BUCKET_ROWS
        * 2 ** (_BITS * n_key_blocks / (max_distance + n_key_blocks))
    ):
        n_key_blocks += 1
    n_blocks = max_distance + n_key_blocks
    block_masks = [
        sum(1 << bit for bit in range(first_bit, _BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        _to_signed(sum(key_blocks))
        for key_blocks in combinations(block_masks, n_key_blocks)
    ]


def _assign_tiles(
    distances_df: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Replicate each row to every ``tile`` it is compared in: a whole cell, or two slices of an oversized cell."""
    cells = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = distances_df.select(
        "fingerprint", "distances", F.explode(F.array(*cells)).alias("cell")
    )
    oversized_cells = (
        bucketed.groupBy("cell")
        .agg(F.ceil(F.count("*") * 2 / tile_rows).alias("slices"))
        .filter("slices > 2")
    )
    n_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    return (
        join_summary(bucketed, oversized_cells, ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .filter(F.isnull("slices") | (F.col("other") != slice_id))
        .select(
            F.xxhash64(
                "cell", F.least(slice_id, "other"), F.greatest(slice_id, "other")
            ).alias("tile"),
            *distances_df.columns,
        )
    )


def find_candidate_pairs(
    tiles: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of row pairs in the same tile whose pivot distances all differ by at most `max_distance`.

    Rows must be sorted by tile and first pivot distance, so that each row's forward scan can stop as soon as
    the difference in that distance exceeds the threshold.
    """
    first_dists, *other_dists = np.ascontiguousarray(distances.T)
    active = np.arange(len(tiles))
    for offset in count(1):
        active = active[active + offset < len(tiles)]
        in_range = (tiles[active + offset] == tiles[active]) & (
            first_dists[active + offset] - first_dists[active] <= max_distance
        )
        active = candidates = active[in_range]
        if not len(active):
            return
        for dists in other_dists:
            candidates = candidates[
                np.abs(dists[candidates + offset] - dists[candidates]) <= max_distance
            ]
        yield candidates, candidates + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each index pair's sets in place, compressing paths so every entry points to its set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _links(distances_df: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Return edges with the same connected components as the verified pairs, using fewer edges than rows per tile."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            fingerprints = batch["fingerprint"].to_numpy()
            roots = np.arange(len(batch))
            for left, right in find_candidate_pairs(
                batch["tile"].to_numpy(),
                lists_to_matrix(batch["distances"]),
                max_distance,
            ):
                verified = (
                    np.bitwise_count(
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                    )
                    <= max_distance
                )
                _union_sets(roots, left[verified], right[verified])
            non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[non_root],
                    "root": fingerprints[roots[non_root]],
                }
            )

    tiled = _assign_tiles(
        distances_df, cell_masks(distances_df.count(), max_distance), tile_rows
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions(
        "tile", F.col("distances")[0]
    )
    return sorted_tiles.mapInArrow(build_edges, "fingerprint long, root long")


def _with_components(
    fingerprints: DataFrame, max_distance: int, pivots: int, tile_rows: int
) -> DataFrame:
    """Label staged rows with their group's minimum ``fingerprint`` (``component``) and ``id`` (``component_id``)."""
    if not 0 <= max_distance < _BITS or pivots < 1:
        raise ValueError(
            f"The distance must be below {_BITS} bits, and at least one pivot is needed"
        )
    distinct = stage(
        add_pivot_distances(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
            pivots,
        )
    )
    edges = _links(distinct.drop("first_id"), max_distance, tile_rows)
    members = stage(
        distinct.join(
            connected_components(edges).toDF("fingerprint", "component"),
            "fingerprint",
            "left",
        ).select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_aware_join(
        members, component_ids, "component", "fingerprint"
    ).drop("first_id")
    return skew_aware_join(fingerprints, component_lookup, "fingerprint", "id")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    tile_rows: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `pivots` and `tile_rows`
    (the approximate maximum number of fingerprints per tile) affect only performance.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, and
    sharing an id does not connect rows. Rows with a null id are included, and a group of only such rows has a
    null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = _with_components(
        stage(with_fingerprints(texts, shingle_words)), max_distance, pivots, tile_rows
    )
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    pivots: int = 32,
    tile_rows: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id.

    All columns are preserved. Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    rows = pack_row(docs, id=F.col(id_col), digest=F.xxhash64(text_col))
    texts = rows.select("id", "digest", F.col("row")[text_col].alias("text"))
    groups = _with_components(
        stage(with_fingerprints(texts, shingle_words)), max_distance, pivots, tile_rows
    )
    min_id_rows = groups.filter(F.col("id").eqNullSafe(F.col("component_id")))
    representatives = stage(
        top_n_per_group(
            min_id_rows.groupBy("component", "id", "digest").count(),
            ["component"],
            ["digest"],
        )
    )
    join_keys = ["id", "digest"]
    deduplicated = join_summary(
        rows, representatives.filter("count = 1").select(join_keys), join_keys, "semi"
    )
    tied_keys = materialise_lookup(
        representatives.filter("count > 1").select(join_keys)
    )
    if tied_keys.rows:
        deduplicated = deduplicated.unionByName(
            top_n_per_group(
                tied_keys.join_to(rows, join_keys, "semi"),
                join_keys,
                [F.xxhash64(F.to_json("row"))],
            )
        )
    return unpack_row(deduplicated)
