"""Tests the backtracking encoder against a reference BPE merge, and the codec against the tokenizers library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stintwise.llm import word_cache
from stintwise.llm.backtracking import BacktrackingEncoder
from stintwise.llm.batches import to_list_array
from stintwise.llm.bpe import BytePairCodec
from stintwise.llm.word_cache import (
    LibraryEncoder,
    WordCache,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_rows,
    with_conflicting_columns,
)

# Synthetic fragments that produce token boundary edge cases when concatenated.
FRAGMENTS = [
    *" \n\t\r  　́\x1f'.Σéक語🙂1",
    "'s",
    "aaa",
    "the",
    "ing",
    "<|endoftext|>",
    "</w>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec(path)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def reference_bpe_merge(tokens, merges):
    """Repeatedly apply the highest-priority merge at its leftmost position until no merge applies."""
    merged_by_pair = {(left, right): merged for left, right, merged in merges}
    while candidates := [
        (merged_by_pair[pair], position)
        for position, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merged_by_pair
    ]:
        merged, position = min(candidates)
        tokens[position : position + 2] = [merged]
    return tokens


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.text("ab", max_size=60),
)
def test_backtracking_matches_reference_bpe_for_any_vocabulary(raw_pairs, text):
    pairs = []
    for left, right in raw_pairs:
        if (pair := (left % (len(pairs) + 2), right % (len(pairs) + 2))) not in pairs:
            pairs.append(pair)
    merges = [(*pair, token) for token, pair in enumerate(pairs, 2)]
    expected = reference_bpe_merge(["ab".index(symbol) for symbol in text], merges)
    assert BacktrackingEncoder({"a": 0, "b": 1}, merges).encode(text) == expected


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_codec_matches_library_ids_and_decoded_text(codec, library, texts):
    ids, offsets = codec.encoder.encode(pa.array(texts, pa.string()))
    actual = zip(
        to_list_array(ids, offsets).to_pylist(),
        codec.decoder.decode(ids, offsets).to_pylist(),
    )
    assert list(actual) == list(map(library, texts))


@pytest.fixture(scope="module")
def cached_library(path):
    return WordCache(LibraryEncoder(load_tokenizer(path)))


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_cached_library_encoding_matches_whole_text_encoding(
    cached_library, library, texts
):
    actual = to_list_array(*cached_library.encode(pa.array(texts, pa.string())))
    assert actual.to_pylist() == [library(text)[0] for text in texts]


def test_dataframe_round_trip_handles_edge_case_rows(spark, codec, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    expected = [(doc_id, *library(text), "extra") for doc_id, text in rows]
    assert (
        codec.round_trip(docs)
        .select("doc_id", "token_ids", "decoded", "`odd.name`")
        .collect()
        == expected
    )
    assert [row.decoded for row in codec.decode(codec.encode(docs)).collect()] == [
        row[2] for row in expected
    ]


def test_decode_skips_invalid_ids_and_matches_library_on_partial_characters(
    spark, codec, path
):
    encoded_docs = table(
        spark,
        [(None,), ([],), ([-1, None, 99_999, 64],), ([160, 64],)],
        "token_ids array<long>",
    )
    expected = Tokenizer.from_file(path).decode_batch([[], [], [64], [160, 64]])
    assert [row.decoded for row in codec.decode(encoded_docs).collect()] == expected


def test_word_is_encoded_once_until_cache_is_full(monkeypatch):
    encoded_words = []

    def encode_as_lengths(words):
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], word_cache.TOKEN_IDS_TYPE
        )

    cache = WordCache(encode_as_lengths)
    assert cache.encode(pa.array(["a bb bb"]))[0].tolist() == [1, 3, 3]
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 0)
    for _ in range(2):
        assert cache.encode(pa.array(["a ccc bb"]))[0].tolist() == [1, 4, 3]
    assert encoded_words == ["a", " bb", " ccc", " ccc"]


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str())
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(str(tmp_path / "other.json"))
