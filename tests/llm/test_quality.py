"""Tests for the quality rule ensemble: lasso fitting, compiled rules, and held-out accuracy."""

import numpy as np
import pytest
from pytest import approx

from stintwise.llm.quality import fit_rule_ensemble
from stintwise.llm.rule_fitting import (
    evaluate_rule,
    fit_lasso_logistic,
    extract_tree_rules,
)
from stintwise.llm.text_statistics import STATISTICS, text_statistics
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    create_docs_from_rows,
    create_docs_from_texts,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labelled_document(doc_id):
    """Generate a synthetic text and its quality label. Three in every nine are corrupted, each in a different way."""
    text = generate_sentence(doc_id, 30 + doc_id % 50)
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{text.split()[0]} " * 40,
    ]
    return (corrupted_texts[doc_id % 9], 0) if doc_id % 9 < 3 else (text, 1)


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_from_texts(
        spark, [generate_labelled_document(doc_id)[0] for doc_id in range(400)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [
        (doc_id, generate_labelled_document(doc_id)[1]) for doc_id in range(300)
    ]
    return table(
        spark,
        [*label_rows, *label_rows[:9], (None, 0), (350, None), (351, 7), (9_999, 1)],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_rule_ensemble(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels),
        max_labelled=200,
    )


def test_classifies_held_out_texts_with_few_rules(model, docs):
    scored = model.score(docs.filter("doc_id >= 300")).collect()
    assert [round(row.score) for row in scored] == [
        generate_labelled_document(row.doc_id)[1] for row in scored
    ]
    assert 1 <= len(model.describe()) <= 12


def test_model_is_independent_of_partitioning(model, docs, labels):
    assert (
        fit_rule_ensemble(docs.repartition(7), labels.repartition(3), max_labelled=200)
        == model
    )


def test_compiled_rules_match_fitted_rules_on_edge_case_rows(spark, model):
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS[:4],
            *(generate_labelled_document(i)[0] for i in range(9)),
        ]
    ]
    docs = with_conflicting_columns(create_docs_from_rows(spark, rows))
    scored = (
        model.score(docs)
        .withColumn("measured", text_statistics(spark, "text"))
        .collect()
    )
    features = np.array([row.measured for row in scored])
    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert [row.score for row in scored] == approx(1 / (1 + np.exp(-log_odds)))
    assert [row.statistics for row in scored] == ["extra"] * len(rows)


def test_text_statistics_match_manual_calculation(spark):
    docs = create_docs_from_texts(
        spark, [None, "Go go go go.\n\nÉté 42 $\nÉté 42 $"]
    ).orderBy("doc_id")
    null_stats, text_stats = (
        values for (values,) in docs.select(text_statistics(spark, "text")).collect()
    )
    char_ratios = [count / 31 for count in (3, 11, 4, 1, 2, 10)]
    assert null_stats == [0] * len(STATISTICS)
    assert text_stats == approx(
        [10, 2.1, 10 / 3, *char_ratios, 0.1, 0.5, 1, 0.5, 0.3, 0.2, 1 / 8, 1 / 3]
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(3, 1), (4, 1)], 0.75), ([(3, 1), (3, 0)], 0.5)]
)
def test_predicts_base_rate_when_labels_are_uninformative(spark, docs, known, score):
    assert fit_rule_ensemble(docs, table(spark, known, LABEL_SCHEMA)).score(
        docs
    ).first().score == approx(score)


def test_lasso_converges_to_sparse_optimum_on_noisy_conjunctions():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 6))
    true_labels = (features[:, 0] > 0.5) & (features[:, 1] <= 0.6)
    labels = (true_labels ^ (rng.random(3_000) < 0.05)).astype(float)
    activations = np.array(
        [
            evaluate_rule(rule, features)
            for rule in extract_tree_rules(features, labels, trees=30, depth=3, seed=0)
        ]
    )
    intercept, weights = fit_lasso_logistic(activations, labels, penalty=0.005)
    probabilities = 1 / (1 + np.exp(-intercept - weights @ activations))
    gradient = activations @ (probabilities - labels) / 3_000
    assert gradient[weights != 0] == approx(
        -0.005 * np.sign(weights[weights != 0]), rel=0.011
    )
    assert np.abs(gradient).max() <= 0.00506
    assert np.count_nonzero(weights) < len(weights) / 10
    assert ((probabilities > 0.5) == true_labels).mean() > 0.99
