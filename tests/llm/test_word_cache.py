"""Tests that the word cache preserves token IDs and recovers its hit rate when the corpus changes."""

import pyarrow as pa

from stintwise.llm import word_cache


def test_full_cache_evicts_entries_when_vocabulary_shifts(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 2_000)
    encoded_words = []

    def encode_as_bytes(words):
        encoded_words.extend(words)
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()],
            word_cache.TOKEN_IDS_TYPE,
        )

    cache = word_cache.WordCache(encode_as_bytes)
    miss_counts = []
    for prefix in ["first"] * 2 + ["other"] * 12:
        text = " ".join(f"{prefix}{i}" for i in range(100))
        encoded_words.clear()
        assert bytes(cache.encode(pa.array([text]))[0].tolist()) == text.encode()
        miss_counts.append(len(encoded_words))
    assert miss_counts[:4] == [100, 0, 100, 100]
    assert miss_counts[-2:] == [0, 0]
