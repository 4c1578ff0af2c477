"""Tests that entropy balancing meets its targets with exponentially tilted rates, regardless of partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stintwise.llm.mixing import (
    balance_sources,
    explode_copies,
    cyclic_weights,
    token_targets,
    word_count,
)
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    with_conflicting_columns,
)

WORD_COUNT_SCHEMA = "doc_id long, source string, words long"


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed corpus with heavy-tailed word counts and one dominant source."""
    word_counts = np.random.default_rng(0).lognormal(5, 1.2, 900).astype(int) + 1
    return table(
        spark,
        zip(range(900), ["hot", "hot", "hot", "b", "c", None] * 150, word_counts),
        WORD_COUNT_SCHEMA,
    )


def run_balance_sources(docs):
    weights = {"hot": 2, "b": 1.5, "c": 9, None: 0.1}
    return (
        balance_sources(docs, F.col("words"), weights, budget=0.9)
        .orderBy("doc_id")
        .toPandas()
    )


def test_weights_cycle_in_code_point_order_with_null_last():
    assert cyclic_weights(3, 1, 2)([None, "b", "Z", "é", "a"]) == {
        "Z": 3,
        "a": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = token_targets(
        {"a": 10, "b": 30, "c": 100, "d": 0},
        {"a": 3, "b": 1, "c": 2, "d": 3},
        210,
        max_copies=2,
    )
    assert targets == {"a": 20, "b": 60, "c": 130, "d": 0}


def test_word_count_splits_on_ascii_whitespace_only(spark):
    word_counts = (
        create_docs_from_texts(spark, EDGE_CASE_TEXTS)
        .orderBy("doc_id")
        .select(word_count(F.col("text")))
        .collect()
    )
    assert [count for (count,) in word_counts] == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(lopsided):
    mix = run_balance_sources(lopsided)
    by_source = mix.groupby("source", dropna=False)
    assert by_source.target.first().sum() == approx(0.9 * mix.words.sum())
    for _, group in by_source:
        target = group.target.iloc[0]
        unclipped = group[group.rate.between(1e-200, 2, inclusive="neither")]
        assert (group.rate * group.words).sum() == approx(target, rel=1e-6)
        assert abs(group.taken.sum() - target) <= group.words.max() / 2 + 1
        assert (np.log(unclipped.rate) / unclipped.words).round(9).nunique() <= 1
    assert set(mix.copies[mix.source == "c"]) == {2}
    assert ((mix.copies - mix.rate).abs() < 1).all()
    assert run_balance_sources(lopsided.repartition(7)).equals(mix)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 20),
        (2, "a", None),
        (3, "empty", 0),
        (4, "unwanted", 5),
    ]
    mix = balance_sources(
        with_conflicting_columns(table(spark, rows, WORD_COUNT_SCHEMA)),
        F.col("words"),
        {"a": 1, "empty": 1},
        budget=2,
    )
    actual = sorted(
        (row["size"], row.source_size, row.target, row.copies, row.taken)
        for row in mix.collect()
    )
    assert actual[:3] == [(0, 0, 0, 0, 0), (0, 40, 80, 0, 0), (5, 5, 0, 0, 0)]
    assert actual[3:] == [(10, 40, 80, 2, 20), (10, 40, 80, 2, 20), (20, 40, 80, 2, 40)]
    copies = explode_copies(mix).collect()
    assert sorted(row["copy"] for row in copies) == [0, 0, 0, 1, 1, 1]
    assert {(row["row"], row["odd.name"]) for row in copies} == {("extra", "extra")}


def test_rounding_meets_exact_target_for_equal_size_documents(spark):
    docs = table(spark, [(doc_id, "a", 10) for doc_id in range(100)], WORD_COUNT_SCHEMA)
    mix = balance_sources(docs, F.col("words"), {"a": 1}, budget=1.37).toPandas()
    assert (mix.taken.sum(), list(mix.rate)) == (1370, approx([1.37] * 100))
