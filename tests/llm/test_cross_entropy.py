"""Tests cross-entropy difference scoring against a pure-Python reference implementation."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.llm import cross_entropy
from stintwise.llm.cross_entropy import cross_entropy_difference
from tests.builders import table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    create_docs_from_texts,
    with_conflicting_columns,
)


def reference_cross_entropy(rows, smoothing):
    """Score each document with leave-one-out target and background bigram models."""
    words = [re.findall(r"\S+", (text or "").lower()) for _, text, _ in rows]
    target_counts = Counter(
        word
        for doc_words, (_, _, is_target) in zip(words, rows)
        if is_target
        for word in doc_words
    )
    bigrams = [
        list(
            pairwise(
                [
                    "<end>",
                    *(w if target_counts[w] >= 2 else "<unknown>" for w in doc_words),
                    "<end>",
                ]
            )
        )
        for doc_words in words
    ]
    vocab_size = 2 + sum(count >= 2 for count in target_counts.values())
    target_fraction = sum(
        len(doc_bigrams) for doc_bigrams, row in zip(bigrams, rows) if row[2]
    ) / sum(map(len, bigrams))

    def leave_one_out_entropy(doc_index, training_indices, weight):
        pairs = [
            pair
            for index in training_indices
            if index != doc_index
            for pair in bigrams[index]
        ]
        bigram_counts = Counter(pairs)
        context_counts = Counter(v for v, _ in pairs)
        unigram_counts = Counter(w for _, w in pairs)
        total = 0.0
        for v, w in bigrams[doc_index]:
            unigram_prob = (weight * unigram_counts[w] + 1) / (
                weight * len(pairs) + vocab_size
            )
            total -= math.log2(
                (weight * bigram_counts[v, w] + smoothing * unigram_prob)
                / (weight * context_counts[v] + smoothing)
            )
        return total / len(bigrams[doc_index])

    for doc_index, (doc_id, _, _) in enumerate(rows):
        target_entropy = leave_one_out_entropy(
            doc_index, [index for index, row in enumerate(rows) if row[2]], 1
        )
        background_entropy = leave_one_out_entropy(
            doc_index, range(len(rows)), target_fraction
        )
        yield doc_id, len(
            bigrams[doc_index]
        ), target_entropy, background_entropy, target_entropy - background_entropy


@pytest.mark.parametrize(
    "sizes",
    [{}, {"_SHARD_TOKENS": 10, "_CHUNK_TEXT_BYTES": 1_000}],
    ids=["usual", "many_shards"],
)
def test_scores_match_reference_implementation(spark, monkeypatch, sizes):
    for name, size in sizes.items():
        monkeypatch.setattr(cross_entropy, name, size)
    rows = [
        (doc_id, generate_sentence(doc_id, 60).title(), doc_id % 3 == 0)
        for doc_id in range(45)
    ]
    rows += [
        rows[0],
        (None, None, True),
        (50, " \n ", None),
        (51, " ka\tlo  ka lo\n" * 300, False),
        (52, "x", True),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, good boolean")
    ).repartition(5)
    assert_same_rows(
        cross_entropy_difference(docs, F.col("good"), smoothing=7).collect(),
        list(reference_cross_entropy(rows, 7)),
    )


def test_word_seen_twice_stays_in_vocabulary_for_large_target(spark):
    # Synthetic words: "zuri" appears twice in the target corpus and "qwxz" never does.
    texts = ["ka zuri", "ka qwxz", "ka zuri", "ka zuri", *["ka lo " * 50_000] * 21]
    scores = (
        cross_entropy_difference(
            create_docs_from_texts(spark, texts), F.col("doc_id") >= 2
        )
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].target_entropy < scores[1].target_entropy


def test_shard_round_trip_shuffles_under_eight_bytes_per_bigram(spark, monkeypatch):
    # Synthetic words with Zipf-distributed frequencies. Each text appears twice, so every word is in the vocabulary.
    words = np.random.default_rng(0).zipf(1.3, (20, 5_000))
    docs = create_docs_from_texts(
        spark, [" ".join(map(str, doc_words)) for doc_words in words] * 2
    ).coalesce(1)
    grouped_frames = []
    original_group_by = type(docs).groupBy
    monkeypatch.setattr(
        type(docs),
        "groupBy",
        lambda frame, *keys: grouped_frames.append(frame)
        or original_group_by(frame, *keys),
    )
    cross_entropy_difference(docs, F.lit(True))
    (requests,) = (frame for frame in grouped_frames if "firsts" in frame.columns)
    shuffled_rows = [
        *requests.collect(),
        *grouped_frames[-1].where(F.isnull("numbers")).collect(),
    ]
    shuffled_bytes = sum(
        len(value) for row in shuffled_rows for value in row if isinstance(value, bytes)
    )
    assert (
        0
        < shuffled_bytes
        < 8 * len({pair for doc_words in words for pair in pairwise(doc_words)})
    )


def test_unlabelled_texts_similar_to_target_score_lowest(spark):
    texts = [
        generate_sentence(doc_id, 150, "ba be bi" if doc_id % 2 else "ba du do")
        for doc_id in range(80)
    ]
    scores = cross_entropy_difference(
        create_docs_from_texts(spark, texts), F.col("doc_id") % 4 == 1
    ).toPandas()
    assert (
        scores.score[scores.doc_id % 4 == 3].max()
        < 0
        < scores.score[scores.doc_id % 2 == 0].min()
    )


def test_scores_are_zero_when_target_is_empty(spark):
    scores = (
        cross_entropy_difference(
            create_docs_from_texts(spark, EDGE_CASE_TEXTS), F.lit(False)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == [0] * len(EDGE_CASE_TEXTS)
    assert (scores[0].n_tokens, scores[-1].n_tokens) == (1, 90_001)
