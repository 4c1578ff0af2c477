"""Language-agnostic text statistics, such as character class ratios and repetition metrics."""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.batches import matrix_to_lists, broadcast_model, sanitise_text

# Character classes and their Unicode general category prefixes. The first match takes precedence.
_CHARACTER_CLASSES = {
    "capitals": ("Lu", "Lt"),
    "other_letters": ("L", "M"),
    "digits": ("N",),
    "punctuation": ("P",),
    "symbols": ("S",),
    "spaces": ("Z", "C"),
}
# Unicode classifies these as punctuation, but they count as symbols here because they don't punctuate prose.
_SYMBOL_MARKS = "#%&*@\\_"

STATISTICS = (
    "words",
    "chars_per_word",
    "words_per_line",
    *(f"share_of_{char_class}" for char_class in _CHARACTER_CLASSES),
    "stops_per_word",
    "share_of_plain_words",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_triples",
    "share_of_repeated_lines",
)


@cache
def _build_character_class_table() -> np.ndarray:
    categories = list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    class_by_category = {
        category: [
            category.startswith(prefixes) for prefixes in _CHARACTER_CLASSES.values()
        ].index(True)
        for category in set(categories)
    }
    table = np.fromiter(map(class_by_category.get, categories), np.uint8)
    table[list(map(ord, _SYMBOL_MARKS))] = list(_CHARACTER_CLASSES).index("symbols")
    return table


def _compute_statistics(text: str, class_table: np.ndarray) -> list[float]:
    words = text.lower().split()
    lines = [line for line in text.split("\n") if line.strip()]
    class_counts = np.bincount(
        class_table[np.frombuffer(text.encode("utf-32-le"), "<u4")],
        minlength=len(_CHARACTER_CLASSES),
    )
    word_lengths = np.fromiter(map(len, words), np.int64)
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    return [
        len(words),
        word_lengths.sum() * per_word,
        len(words) * per_line,
        *class_counts / max(len(text), 1),
        text.count(".") * per_word,
        sum(map(str.isalpha, words)) * per_word,
        np.count_nonzero(word_lengths <= 3) * per_word,
        len(word_counts) * per_word,
        max(word_counts.values(), default=0) * per_word,
        sum(map(str.__eq__, words, words[1:])) * per_word,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / max(n_trigrams, 1),
        (len(lines) - len(set(lines))) * per_line,
    ]


def text_statistics(spark: SparkSession, text_col: str) -> Column:
    """Return an array column of `STATISTICS` computed over the full text. All are 0 for a null or empty text."""
    class_table_bc = broadcast_model(spark, _build_character_class_table())

    @F.arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [
                _compute_statistics(text.as_py(), class_table_bc.value)
                for text in texts
            ]
            yield matrix_to_lists(
                np.array(rows, np.float64).reshape(-1, len(STATISTICS))
            )

    # Mark the UDF as nondeterministic so the optimiser doesn't inline it into a later filter and evaluate it twice.
    return statistics.asNondeterministic()(sanitise_text(text_col))
