"""Per-language text likelihoods using naive Bayes over hashed character trigrams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    slices,
    segment_sums,
    sanitise_text,
)
from stintwise.workspace import collect_small

_FEATURE_BITS = 16
_MAX_LANGUAGES = 400
_NGRAM_ORDER = 3
_PSEUDO_COUNT = 0.5
_SPACE = ord(" ")
# 2^32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that lower-cases BMP letters and maps all other code points to a space.

    The final entry covers every code point outside the BMP.
    """
    characters = map(chr, range(0x10000))
    return np.array(
        [
            *(
                ord(char.lower()[0]) if char.isalpha() else _SPACE
                for char in characters
            ),
            _SPACE,
        ],
        np.uint32,
    )


def _hash_trigrams(
    texts: pa.Array, lowercase_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index of the trigram centred on each letter, and each text's offset into that array."""
    data, _ = flatten_strings(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    code_points = np.frombuffer(f" {str(data, 'utf-8')} ".encode("utf-32-le"), "<u4")
    normalised = lowercase_table.take(code_points, mode="clip")
    hashes = (
        (normalised[:-2] * _HASH_MULTIPLIER ^ normalised[1:-1]) * _HASH_MULTIPLIER
        ^ normalised[2:]
    ) * _HASH_MULTIPLIER
    letter_indices = np.flatnonzero(normalised[1:-1] != _SPACE)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return (hashes[letter_indices] >> (32 - _FEATURE_BITS)).astype(
        np.intp
    ), np.searchsorted(letter_indices, text_offsets)


class TextModel(NamedTuple):
    """A naive Bayes model holding the feature log probabilities for each of the sorted `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray
    letters: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods with one row per text and one column per language. Texts without letters score 0.

        Each letter appears in three trigrams, so the sums are divided by three to count it once.
        """
        features, offsets = _hash_trigrams(texts, self.letters)
        sums = [
            segment_sums(log_probs[features], offsets)
            for log_probs in self.log_probabilities
        ]
        return np.array(sums).T.reshape(len(texts), -1) / _NGRAM_ORDER


def train_text_model(
    docs: DataFrame, text_col: str = "text", language_col: str = "lang"
) -> TextModel:
    """Train a model on per-language trigram counts of the full texts. Language labels are trimmed and lower-cased.

    Rows without a language are skipped, and duplicate rows are all counted. If no rows remain, the only language
    is ``und`` (undetermined). Counts are pre-aggregated per task before the shuffle, so language skew adds no cost.
    """
    label = F.lower(F.trim(F.col(language_col)))
    texts = docs.select(
        label.alias("language"), sanitise_text(text_col).alias("text")
    ).filter(F.col("language") != "")
    language_rows = collect_small(texts.select("language").distinct(), _MAX_LANGUAGES)
    languages = sorted(row.language for row in language_rows) or ["und"]
    lowercase_table = _build_lowercase_table()
    n_cells = len(languages) << _FEATURE_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in slices(batches, "text"):
            features, offsets = _hash_trigrams(batch["text"], lowercase_table)
            language_offsets = (
                pc.index_in(batch["language"], pa.array(languages)).to_numpy()
                << _FEATURE_BITS
            )
            np.add.at(
                counts, features + np.repeat(language_offsets, np.diff(offsets)), 1
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    cell_ids, cell_counts = (
        texts.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    counts = np.bincount(cell_ids.to_numpy(), cell_counts.to_numpy(), n_cells).reshape(
        len(languages), -1
    )
    return TextModel(languages, _smoothed_log_probs(counts), lowercase_table)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities with additive smoothing.

    Languages are first scaled to the same total; otherwise unseen trigrams would favour the one with the least data.
    """
    totals = counts.sum(axis=1, keepdims=True)
    scaled = (
        counts * (max(np.median(totals), 1) / np.maximum(totals, 1)) + _PSEUDO_COUNT
    )
    return np.log(scaled / scaled.sum(axis=1, keepdims=True)).astype(np.float32)
