"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from stintwise.workspace import stage
from tests.builders import table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_sentence,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    clean = {
        doc_id: f"{generate_sentence(doc_id, 150)}\n{generate_sentence(500 + doc_id, 150)}"
        for doc_id in range(40)
    }
    # Synthetic low-quality documents, an exact duplicate, a partial duplicate, and a duplicate with different whitespace.
    low_quality = {
        100 + doc_id: clean[doc_id].replace(" ", "### ") for doc_id in range(20)
    }
    duplicates = {
        200: clean[0],
        201: f"{generate_sentence(201, 150)}\n{generate_sentence(501, 150)}",
        202: clean[2].replace("\n", " "),
    }
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*clean, *low_quality]
        if doc_id % 4
    ]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}", len(text))
        for doc_id, text in (clean | low_quality | duplicates).items()
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, [], DOCUMENT_SCHEMA).dtypes
        docs = stage(run_stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.orderBy("doc_id").toPandas())
    filtered, line_deduped, doc_deduped, mixed, encoded = stage_outputs

    assert list(filtered.doc_id) == [*clean, *duplicates]
    assert dict(zip(line_deduped.doc_id, line_deduped.text)) == clean | {
        201: generate_sentence(201, 150),
        202: duplicates[202],
    }
    assert list(line_deduped.n_chars) == list(line_deduped.text.str.len())
    assert list(doc_deduped.doc_id) == [*clean, 201]
    assert mixed.text.str.split().str.len().sum() == pytest.approx(
        1.5 * (40 * 300 + 150), abs=150
    )
    assert list(encoded.doc_id) == list(mixed.doc_id)
    assert list(encoded.n_tokens) == list(map(len, encoded.token_ids))


@pytest.mark.parametrize(
    ("name", "rows"), [*zip(dict(corpus_pipeline.STAGES), [14, 14, 11, None, 14])]
)
def test_stage_handles_edge_case_rows(spark, empty_corpus_dir, name, rows):
    edge_case_rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [*edge_case_rows, *[(99, generate_sentence(1), "xx", "a", 1)] * 2],
            DOCUMENT_SCHEMA,
        )
    )
    output_ids = [
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](
            spark, docs, empty_corpus_dir
        ).collect()
    ]
    assert len(output_ids) == rows if rows else output_ids.count(99) == 4


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
