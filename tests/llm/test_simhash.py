"""Tests for SimHash fingerprints and near-duplicate groups, checked against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stintwise.llm.simhash import (
    cell_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_candidate_pairs,
)
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    create_docs_from_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(rows, max_distance=4):
    """Return (doc_id, unsigned fingerprint, smallest ID in its group) for each row by comparing all pairs."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    sorted_by_id = sorted(pair for pair in doc_fingerprints if pair[0] is not None)
    return [
        (
            doc_id,
            fp,
            next(
                (
                    other_id
                    for other_id, other_fp in sorted_by_id
                    if other_fp in groups[fp]
                ),
                None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_near_duplicate_chain(seed, num_versions):
    """Yield successive one-word edits of a text, so that grouping depends on transitive matches."""
    rng = random.Random(seed)
    words = generate_sentence(seed, 250).split()
    for version in range(num_versions):
        words[rng.randrange(len(words))] = f"edit{version}"
        yield " ".join(words)


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"),
    [(4, 2048), (6, 8)],
    ids=["whole cells", "sliced cells"],
)
def test_groups_match_brute_force(spark, max_distance, tile_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            text
            for seed in range(12)
            for text in generate_near_duplicate_chain(seed, 25)
        ),
        *[generate_sentence(99)] * 150,
    ]
    rows = [
        *zip(random.Random(0).sample(range(-50, 900), len(texts)), texts),
        (None, generate_sentence(99)),
        (None, generate_sentence(98)),
    ]
    rows += rows[20:22]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
        actual = find_near_duplicate_groups(
            docs, max_distance=max_distance, tile_rows=tile_rows
        ).collect()
    expected = reference_simhash_groups(rows, max_distance)
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual], expected
    )
    assert (
        len({group_id for _, _, group_id in expected})
        < len({fp for _, fp, _ in expected}) - 100
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    text_a = generate_sentence(1)
    text_b = generate_sentence(2)
    text_c = generate_sentence(3)
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (4, text_b),
        (4, text_b),
        (4, text_c),
        (9, None),
        (8, ""),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [rows[1], rows[2], rows[4], rows[6], rows[7]],
    )


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([10, 10**7, 10**10, 10**13]),
)
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(
    flipped_bits, num_fingerprints
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(diff_mask & mask == 0 for mask in cell_masks(num_fingerprints, 4))


def test_pivot_filter_prunes_exactly_the_pairs_exceeding_max_distance_on_any_pivot():
    rng = np.random.default_rng(0)
    tile_ids, pivot_distances = np.sort(rng.integers(3, size=150)), rng.binomial(
        64, 0.5, (150, 5)
    ).astype(np.int8)
    pivot_distances = pivot_distances[np.lexsort((pivot_distances[:, 0], tile_ids))]
    expected = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if tile_ids[a] == tile_ids[b]
        and abs(pivot_distances[a] - pivot_distances[b]).max() <= 4
    ]
    assert (
        sorted(
            pair
            for batch in find_candidate_pairs(tile_ids, pivot_distances, 4)
            for pair in zip(*batch)
        )
        == expected
    )
