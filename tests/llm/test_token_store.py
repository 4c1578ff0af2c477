"""Tests that token store scans and key lookups return the same token IDs as the reference tokenizer."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from stintwise.llm.perfect_hash import bucket_count, find_pilots, compute_slots
from stintwise.llm.token_files import Manifest
from stintwise.llm.token_store import write_token_store
from stintwise.llm.word_cache import resolve_tokenizer_path
from tests.builders import settings, table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    create_docs_from_rows,
    with_conflicting_columns,
)

VOCABULARY = resolve_tokenizer_path("byte_bpe_50k.json")
ROWS = [
    *((i * 7919 % 2_503 - 9, generate_sentence(i, 5)) for i in range(2_500)),
    *((5_000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(None, "no id"), (4_000, "twice"), (4_000, "twice"), (4_000, "same id")],
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for key, text in ROWS
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("token store"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_token_store(
            with_conflicting_columns(create_docs_from_rows(spark, ROWS)),
            store_dir,
            VOCABULARY,
            end_id=0,
        )


def test_reads_all_documents_from_raw_shards_in_key_order(store, expected):
    rows = store.read().orderBy("start").collect()
    assert_same_rows([(row.key, row.token_ids) for row in rows], expected)
    assert [row.key for row in rows] == [
        None,
        *sorted(key for key, _ in ROWS if key is not None),
    ]
    assert [row.start for row in rows[1:]] == list(
        accumulate(len(row.token_ids) for row in rows[:-1])
    )
    assert [row.occurrence for row in rows if row.key == 4_000] == [0, 1, 2]

    manifest = Manifest.open(store.folder)
    stored_tokens = np.concatenate(
        [
            np.fromfile(Path(store.folder, filename), "<u2")
            for filename, _ in manifest.shards
        ]
    )
    assert stored_tokens.tolist() == [token for row in rows for token in row.token_ids]
    assert len(manifest.shards) > 1
    assert len(manifest.segments) > 1
    assert sum(num_keys for _, num_keys in manifest.segments) == len(ROWS)


def test_point_lookup_works_without_spark_and_returns_none_for_missing_keys(
    store, expected
):
    manifest = Manifest.open(store.folder)
    for key, token_ids in expected[:-3:50] + expected[-4:-3]:
        assert manifest.get(key).tolist() == token_ids
    assert all(manifest.get(key) is None for key in range(6_000, 6_300))
    assert manifest.get(4_000, occurrence=3) is None


def test_batch_lookup_returns_only_existing_keys(spark, store):
    keys_df = table(spark, [(5_001,), (5_001,), (123_456,)], "key long")
    assert [(row.key, row.token_ids) for row in store.read(keys_df).collect()] == [
        (5_001, [0])
    ]


def test_supports_string_keys_and_token_ids_wider_than_16_bits(spark, tmp_path):
    docs = table(spark, [("a/b", "!"), ("", None)], "name string, body string")
    write_token_store(
        docs,
        tmp_path.as_uri(),
        VOCABULARY,
        end_id=70_000,
        id_col="name",
        text_col="body",
    )
    assert [Manifest.open(str(tmp_path)).get(key).tolist() for key in ("a/b", "")] == [
        [0, 70_000],
        [70_000],
    ]


def test_write_raises_if_store_already_exists(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_docs_from_rows(spark, []), store.folder, VOCABULARY, end_id=0
        )


@pytest.mark.parametrize("keys", [*range(1, 12), 100, 50_000])
def test_perfect_hash_fills_every_slot_exactly_once(keys):
    rng = np.random.default_rng(keys)
    buckets = rng.integers(bucket_count(keys), size=keys)
    fingerprints = rng.integers(2**63, size=keys)
    assert sorted(
        compute_slots(fingerprints, find_pilots(buckets, fingerprints)[buckets], keys)
    ) == list(range(keys))
