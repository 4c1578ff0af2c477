"""Builders for small test corpora. All texts, addresses and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

# Synthetic tokeniser edge cases: null, blank and very long texts, rare whitespace, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "it's a  test,\n\n\n\tisn't it? \n",
    "a  b  c　 d\u0085 e\x1c f\x0b g \nh  i",
    "Café ́ ΟΔΟΣ İstanbul ẞ ﬁ ½ 12345 ٣٤",
    "日本語の文章 🙂 👩‍👩‍👧 हिन्दी भाषा \0 ﻿",
    "before  <|endoftext|>  after<|startoftext|><|endoftext|>\n\n <|ENDOFTEXT|>",
    "ab" * 20_000,
    "many words again " * 30_000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id key doc size score rate copies count line lines hashes digest fingerprint component group "
    "vector rank host language votes statistics label wanted chunk shard token_ids decoded removed_lines _salt"
).split()


def generate_sentence(
    seed: int, num_words: int = 40, syllables: str = "ka lo mi nu re sa ti vo za pe"
) -> str:
    """Generate a sentence of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
            for _ in range(num_words)
        )
        + "."
    )


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a documents DataFrame from texts, with ids starting at 0."""
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs."""
    return table(spark, rows, "doc_id long, text string")


def create_embeddings(
    spark: SparkSession,
    rows: np.ndarray | Iterable[Sequence],
    element_type: str = "double",
) -> DataFrame:
    """Create an embeddings DataFrame from (id, vector) pairs, or from a matrix using row indices as ids."""
    pairs = enumerate(rows.tolist()) if isinstance(rows, np.ndarray) else rows
    return table(spark, pairs, f"vec_id long, embedding array<{element_type}>")


def with_conflicting_columns(frame: DataFrame) -> DataFrame:
    """Add columns, all set to ``"extra"``, whose names collide with internal columns or need quoting."""
    return frame.withColumns(
        {name: F.lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "odd.name"]}
    )


def brute_force_top_k(
    costs: np.ndarray, query_ids: Iterable[int], k: int
) -> list[tuple[int, int, int, float]]:
    """Return (query id, rank, neighbour id, cost) for each query's k nearest neighbours, excluding itself.

    Neighbours are found by sorting the query's row of the full cost matrix.
    """
    return [
        (query_id, rank, neighbour_id, costs[query_id, neighbour_id].item())
        for query_id in query_ids
        for rank, neighbour_id in enumerate(
            [
                i
                for i in costs[query_id].argsort(kind="stable").tolist()
                if i != query_id
            ][:k],
            1,
        )
    ]
