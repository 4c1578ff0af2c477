"""Encode and decode a corpus with a byte-level BPE vocabulary in the ``tokenizer.json`` format.

Text is split into pre-tokens by the file's own normaliser and pre-tokeniser, which preserves its Unicode rules
exactly. `BacktrackingEncoder` encodes the pre-tokens to ids, and an offset table decodes ids back to text. Each
direction is a single scan with no shuffle.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stintwise.llm.backtracking import BacktrackingEncoder
from stintwise.llm.batches import (
    to_list_array,
    flatten_strings,
    flatten_lists,
    map_column,
    lengths_to_offsets,
    broadcast_model,
    sanitise_text,
)
from stintwise.llm.word_cache import TOKEN_IDS_TYPE, WordCache, load_tokenizer


def _char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable non-space bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class _WordEncoder:
    """Encodes words by splitting out special tokens, then pre-tokenising and BPE-encoding the remaining text."""

    # If the vocabulary has an end-of-word suffix, a pre-token's last byte gets a distinct symbol at this code point offset.
    _WORD_END_SHIFT = 0x400

    def __init__(self, tokenizer: Tokenizer, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("normalized", "single_word", "lstrip")
        ]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(unsupported)
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._at_end = {
            byte: chr(ord(byte) + self._WORD_END_SHIFT * bool(suffix))
            for byte in _char_to_byte_map()
        }
        alphabet = {byte: vocab[byte] for byte in self._at_end}
        alphabet |= {
            symbol: vocab[byte + suffix] for byte, symbol in self._at_end.items()
        }
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._pieces = BacktrackingEncoder(alphabet, merges)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        return pa.array(
            map(self._encode, words.to_numpy(zero_copy_only=False)), TOKEN_IDS_TYPE
        )

    def _encode(self, word: str) -> list[int]:
        ids = []
        for part in self._special.split(word):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            normalised = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalised):
                ids += self._pieces.encode(pre_token[:-1] + self._at_end[pre_token[-1]])
        return ids


class _OffsetTable:
    """Lookup table of concatenated token bytes with an offset per id. Unknown ids map to a final, empty entry."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The {decoder_type} decoder isn't supported")
        # Without a decoder, the raw vocabulary strings are joined with spaces.
        self._separator = b"" if decoder_type else b" "
        vocab = tokenizer.get_vocab()
        char_to_byte = _char_to_byte_map()
        entries = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            is_byte_level = decoder_type and char_to_byte.keys() >= set(token)
            entries[token_id] = self._separator + (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._bytes = b"".join(entries)
        self._offsets = lengths_to_offsets(np.array([len(entry) for entry in entries]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text, replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._offsets) - 2
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        table = pa.Array.from_buffers(pa.large_binary(), unknown_id + 1, buffers)
        data, token_starts = flatten_strings(
            table.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        )
        spans = zip(
            token_starts[offsets[:-1]] + len(self._separator), token_starts[offsets[1:]]
        )
        return pa.array(
            (str(data[start:end], "utf-8", "replace") for start, end in spans),
            pa.string(),
        )


class BytePairCodec:
    """BPE encoder and decoder for DataFrame columns. Output matches the ``tokenizers`` library.

    Text is encoded without truncation, padding or inserted tokens; a special token that appears in the text
    is encoded to its id. Null strings and lists are treated as empty, and null or out-of-vocabulary ids are
    skipped when decoding. Each input row, including duplicates, produces one output row. Each method replaces
    its input column, overwrites columns that share a name with its outputs, and passes the others through.
    """

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        self.encoder = WordCache(_WordEncoder(tokenizer, config))
        self.decoder = _OffsetTable(tokenizer, config)

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with its ``token_ids``."""
        encoder = broadcast_model(docs.sparkSession, self.encoder)
        texts = docs.withColumn(text_col, sanitise_text(text_col))
        return map_column(
            texts,
            text_col,
            lambda batch: [to_list_array(*encoder.value.encode(batch))],
            "token_ids array<int>",
        )

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Replace the ids column with its ``decoded`` text, including special tokens."""
        decoder = broadcast_model(df.sparkSession, self.decoder)
        ids = df.withColumn(
            ids_col, F.array_compact(F.col(ids_col).try_cast("array<int>"))
        )
        return map_column(
            ids,
            ids_col,
            lambda batch: [decoder.value.decode(*flatten_lists(batch))],
            "decoded string",
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with ``token_ids`` and ``decoded`` in a single pass through the Python worker."""
        codec = broadcast_model(docs.sparkSession, self)

        def encode_and_decode(batch: pa.Array) -> list[pa.Array]:
            ids, offsets = codec.value.encoder.encode(batch)
            return [
                to_list_array(ids, offsets),
                codec.value.decoder.decode(ids, offsets),
            ]

        texts = docs.withColumn(text_col, sanitise_text(text_col))
        return map_column(
            texts, text_col, encode_and_decode, "token_ids array<int>, decoded string"
        )
