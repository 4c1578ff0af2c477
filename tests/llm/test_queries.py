"""Tests for the named corpus queries on sample and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tokenizers import Tokenizer

from stintwise.llm import queries
from stintwise.llm.word_cache import resolve_tokenizer_path
from tests.compare import assert_same_rows, connect
from tests.llm.corpora import brute_force_top_k
from tests.llm.test_search import distances
from tests.llm.test_simhash import reference_simhash_groups

QUERIES = [
    queries.source_mix,
    queries.languages,
    queries.cross_entropy_scores,
    queries.simhash_groups,
    queries.quality_scores,
    queries.token_shards,
    queries.nearest_neighbours,
    queries.top_inner_products,
    queries.deduplicated_lines,
    queries.bpe_round_trip,
]


@pytest.fixture(scope="module")
def documents(medium_dir):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    return (
        pd.read_parquet(f"{medium_dir}/documents.parquet")
        .merge(labels, how="left")
        .sort_values("doc_id")
    )


def encode_with_reference_tokenizer(vocabulary, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return tokenizer, [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_source_mix_upsamples_corpus_by_50_percent(spark, medium_dir, documents):
    mix = queries.source_mix(spark, medium_dir).orderBy("doc_id").toPandas()
    by_source = mix.groupby("source")
    assert list(mix["size"]) == [len(text.encode().split()) for text in documents.text]
    assert by_source.target.first().sum() == approx(1.5 * mix["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_languages_match_document_labels_and_page_url_paths(
    spark, medium_dir, documents
):
    predictions = queries.languages(spark, medium_dir).toPandas()
    crawl = pd.read_parquet(f"{medium_dir}/pages.parquet")
    docs = predictions.merge(documents)
    pages = predictions.merge(crawl)
    assert (len(docs), len(pages), len(predictions)) == (
        len(documents),
        len(crawl),
        len(documents) + len(crawl),
    )
    assert (docs.language == docs.lang)[docs.quality == 1].mean() >= 0.98
    assert (pages.language == pages.url.str.split("/").str[3]).mean() >= 0.98


def test_low_quality_documents_have_higher_cross_entropy_scores(
    spark, medium_dir, documents
):
    scores = queries.cross_entropy_scores(spark, medium_dir).toPandas().merge(documents)
    high_quality_scores, low_quality_scores = (
        scores.score[scores.quality == label].to_numpy() for label in (1, 0)
    )
    assert len(scores) == len(documents)
    assert (high_quality_scores[:, None] < low_quality_scores).mean() >= 0.75


def test_simhash_groups_match_brute_force(spark, medium_dir, documents):
    groups = reference_simhash_groups([*zip(documents.doc_id, documents.text)])
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, medium_dir).collect(), expected)


def test_quality_scores_predict_held_out_labels(spark, medium_dir, documents):
    scores = queries.quality_scores(spark, medium_dir).toPandas().merge(documents)
    held_out = scores[scores.held_out].dropna(subset="quality")
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (held_out.predicted == held_out.quality).mean() >= 0.95


def test_token_shards_match_reference_tokenizer(spark, medium_dir, documents):
    ids_with_eos = [
        np.array([*ids, 0], "<u4")
        for ids in encode_with_reference_tokenizer(
            queries.BYTE_VOCABULARY, documents.text
        )[1]
    ]
    expected = zip(
        documents.doc_id,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert_same_rows(queries.token_shards(spark, medium_dir).collect(), list(expected))


def test_learned_index_recall_is_at_least_90_percent(spark, medium_dir):
    points = np.stack(
        pd.read_parquet(f"{medium_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            distances(points), range(0, len(points), 100), 10
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, medium_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.9 * len(expected)


def test_top_inner_products_match_reference_sql(spark, medium_dir):
    with connect(medium_dir) as connection:
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.top_inner_products(spark, medium_dir).collect(), expected)


def test_line_dedup_keeps_first_occurrences_and_empties_duplicate_documents(
    spark, medium_dir, documents
):
    result = queries.deduplicated_lines(spark, medium_dir).orderBy("doc_id").collect()
    seen = {""}
    for input_text, is_duplicate, output_row in zip(
        documents.text, documents.text.duplicated(), result, strict=True
    ):
        input_lines = {line.strip() for line in input_text.split("\n")}
        output_lines = {line.strip() for line in output_row.text.split("\n")}
        assert input_lines - seen <= output_lines
        assert all(len(line) < 20 for line in output_lines & seen)
        assert output_row.text == input_text or input_lines & seen - {""}
        assert not (is_duplicate and len(input_text) >= 30 and output_row.text.strip())
        seen |= input_lines


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, medium_dir, documents):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer, encoded = encode_with_reference_tokenizer(
        queries.WORD_VOCABULARY, documents.text
    )
    expected = [
        (
            doc_id,
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(documents.doc_id, encoded)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium_dir).collect(), expected)
