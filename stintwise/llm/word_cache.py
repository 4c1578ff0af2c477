"""Word-level tokenisation with a cache, so that a Python worker tokenises each frequent word only once.

The result is exact if no token spans from a visible character into the following whitespace, or from a
letter into a full stop or comma. This holds for the usual byte-level and end-of-word-suffix vocabularies.
"""

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stintwise.llm.batches import (
    to_list_array,
    to_string_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_BYTES = 24 << 20
# With this factor, refilling the cache after an unnecessary reset encodes about an eighth more words.
_CACHE_RESET_MISS_FACTOR = 8
_MAX_CACHE_CHUNKS = 256
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_BATCH = 4096
_WORDS_PER_RUN = 64
_PROBE_TEXT = "It's a probe,  with 12 words.\n\n\tCafé au lait! \n 日本語 and (more) to.the end \n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Raise if word-level encoding changes a probe text's tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe = " ".join([_PROBE_TEXT, *(f"a{token.content} b" for token in added_tokens)])
    words, _ = split_words(pa.array([probe]))
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *words.to_pylist()]
    )
    if text_ids != list(chain.from_iterable(word_ids)):
        raise ValueError(
            f"The tokens of {path} reach across words, which isn't supported"
        )
    return tokenizer


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions that no token can span, with an extra entry for the end."""
    whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data[np.maximum(whitespace - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    after_visible = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | (prev3 == 0xE0)
        | ((prev3 > 0xE3) & (prev3 < 0xF0))
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[np.maximum(punctuation - 1, 0)] | 0x20
    mask = np.zeros(len(data) + 1, bool)
    mask[whitespace[after_visible]] = mask[
        punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    ] = True
    return mask


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Also return the index of each text's first word."""
    data, offsets = flatten_strings(texts)
    is_boundary = _find_word_boundaries(data)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


class LibraryEncoder:
    """Word encoder backed by the ``tokenizers`` library.

    Per-call overhead exceeds the cost of encoding one word. When tokens match the text byte for byte, runs of
    words are therefore encoded in one call, and token lengths are used to map the tokens back to their words.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        vocabulary = tokenizer.get_vocab()
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        transforms = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            model.get("unk_token"),
        ]
        transforms += [
            model.get("end_of_word_suffix"),
            model.get("continuing_subword_prefix"),
        ]
        transforms += [
            token["lstrip"] or not token["content"].isascii()
            for token in config["added_tokens"]
        ]
        self._tokenizer = tokenizer
        self._is_literal = pre_tokenizer.get("type") == "ByteLevel" and not any(
            transforms
        )
        self._widths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)

    def _encode(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            TOKEN_IDS_TYPE,
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        if not self._is_literal:
            return self._encode(words)
        data, offsets = flatten_strings(words)
        is_run_start = ~_find_word_boundaries(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = flatten_lists(
            self._encode(to_string_array(data, offsets[is_run_start]))
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )


class WordCache:
    """A memory-bounded cache of token ids per word, which admits new words until it is full.

    The cache resets once misses total several times its size, so it adapts to a change of language or source.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": TOKEN_IDS_TYPE}
        ).empty_table()
        self._missed_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them. `texts` must not contain nulls."""
        # Otherwise Arrow retains the memory freed by earlier batches, which exceeds the size of the cache itself.
        pa.default_memory_pool().release_unused()
        words, first_word_indices = split_words(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids, word_offsets = flatten_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, word_offsets[first_word_indices]

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known["word"], value_set=distinct_words)
        hits = match_indices.drop_null().to_numpy()
        hit_ids = self._known["ids"].filter(match_indices.is_valid())
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct_words)) == 0)
        new_words = distinct_words.take(misses)
        batches = (
            new_words.slice(start, _WORDS_PER_BATCH)
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        new_ids = pa.chunked_array(
            map(self._encode_words, batches), TOKEN_IDS_TYPE
        ).combine_chunks()
        self._missed_bytes += new_words.nbytes + new_ids.nbytes
        if self._missed_bytes > _CACHE_RESET_MISS_FACTOR * max(
            self._known.nbytes, _CACHE_BYTES
        ):
            self._known, self._missed_bytes = self._known.schema.empty_table(), 0
        if self._known.nbytes < _CACHE_BYTES:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_LENGTH
            )
            cache = pa.concat_tables(
                [
                    self._known,
                    pa.table([new_words, new_ids], self._known.schema.names).filter(
                        is_short
                    ),
                ]
            )
            self._known = (
                cache.combine_chunks()
                if cache["word"].num_chunks > _MAX_CACHE_CHUNKS
                else cache
            )
        return pa.concat_arrays([*hit_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )
