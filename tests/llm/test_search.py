"""Tests for exact and learned-index vector search, checked against a brute-force reference."""

import math

import numpy as np
import pytest

from stintwise.llm import exact_search
from stintwise.llm.exact_search import (
    Euclidean,
    IntegerInnerProduct,
    top_k_per_query,
    exact_top_k,
)
from stintwise.llm.graph_partition import partition_graph
from stintwise.llm.learned_index import build_index, recall
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    brute_force_top_k,
    create_embeddings,
    with_conflicting_columns,
)


def distances(points):
    return np.array([np.linalg.norm(points - point, axis=1) for point in points])


def generate_blobs(num_rows, num_clusters, seed=0):
    """Generate well-separated Gaussian clusters, with row i in cluster i % num_clusters."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 4, (num_clusters, 12))[
        np.arange(num_rows) % num_clusters
    ] + rng.normal(size=(num_rows, 12))


def test_inner_products_are_exact_across_blocks_and_shards_with_ties_and_duplicates(
    spark,
):
    points = np.random.default_rng(0).integers(-3, 4, (600, 4))
    points[::3] = [3, 3, -3, 0]
    vectors = with_conflicting_columns(create_embeddings(spark, points, "long"))
    actual = exact_top_k(
        vectors.filter("vec_id % 10 = 0"),
        vectors,
        IntegerInnerProduct(),
        k=7,
        shard_values=100,
    )
    expected = brute_force_top_k(-points @ points.T, range(0, 600, 10), 7)
    assert_same_rows([(*row[:3], -row.score) for row in actual.collect()], expected)


def test_tiled_distances_are_exact_far_from_origin(monkeypatch):
    monkeypatch.setattr(exact_search, "_TILE_QUERIES", 17)
    monkeypatch.setattr(exact_search, "_TILE_CANDIDATES", 33)
    points = 1e8 + np.random.default_rng(1).integers(0, 5, (100, 3)) / 8
    ids = np.arange(100)
    query_indices, costs, neighbour_ids = top_k_per_query(
        ids, points, ids, points, Euclidean(), 5
    )
    assert list(zip(query_indices, neighbour_ids, costs)) == [
        (query_id, *hit)
        for query_id, _, *hit in brute_force_top_k(distances(points), ids, 5)
    ]


def test_inner_products_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    vectors = create_embeddings(
        spark,
        [(0, [2**31 + 1, 1]), (1, [2**30 + 1, 1]), (2, [2**62, 0]), (3, [-(2**62), 0])],
        "long",
    )
    actual = (
        exact_top_k(vectors.filter("vec_id = 0"), vectors, IntegerInnerProduct())
        .orderBy("rank")
        .collect()
    )
    assert [row.score for row in actual] == [
        2**63 - 1,
        (2**31 + 1) * (2**30 + 1) + 1,
        1 - 2**63,
    ]


EDGE_CASE_VECTORS = [
    *[
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (3, [0.0, 0.0]),
        (None, [1.0, 0.0]),
    ],
    *[
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 0.0]),
        (7, [-math.inf, 0.0]),
        (8, [1.0]),
        (9, []),
    ],
]


def test_exact_search_excludes_invalid_vectors(spark):
    vectors = create_embeddings(spark, EDGE_CASE_VECTORS)
    actual = exact_top_k(
        vectors.filter("vec_id NOT IN (1, 2, 3)"), vectors, Euclidean()
    ).collect()
    assert_same_rows(actual, [(0, 1, 3, 1.0), (0, 2, 1, 3.0), (0, 3, 2, 3.0)])


def test_index_excludes_invalid_and_zero_vectors(spark):
    vectors = with_conflicting_columns(create_embeddings(spark, EDGE_CASE_VECTORS))
    actual = (
        build_index(vectors).search(vectors.filter("vec_id NOT IN (1, 2)")).collect()
    )
    assert_same_rows(actual, [(0, 1, 1, 3.0), (0, 2, 2, 3.0)])


def test_single_vector_has_no_neighbours(spark):
    vectors = create_embeddings(spark, [(0, [1.0])])
    assert build_index(vectors).search(vectors).collect() == []


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    points = generate_blobs(1_203, 6)
    nodes = np.arange(1_203)
    sources, _, targets = top_k_per_query(nodes, points, nodes, points, Euclidean(), 10)
    partition_ids = partition_graph(
        points, np.r_[sources, targets], np.r_[targets, sources], 6
    )
    assert set(np.bincount(partition_ids)) == {200, 201}
    assert (partition_ids[sources] == partition_ids[targets]).mean() > 0.97


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    vectors = create_embeddings(spark, generate_blobs(4_000, 40))
    queries = vectors.filter("vec_id % 49 = 0")
    index = build_index(vectors, partitions=20, sample_rows=1_500)
    assert index.partition_sizes.sum() == 4_000
    assert index.partition_sizes.max() < 2 * 4_000 / 20
    assert index.probes <= 4
    measured_recall = recall(
        index.search(queries), exact_top_k(queries, vectors, Euclidean())
    )
    assert measured_recall == pytest.approx(index.recall, abs=0.04)
    assert index.search(queries.limit(1), k=900, probes=1).count() == 900


def test_index_maintains_recall_on_unclustered_vectors_with_many_duplicates(spark):
    points = np.random.default_rng(2).normal(size=(1_500, 32))
    points[::3] = points[0]
    vectors = create_embeddings(spark, points)
    distance_matrix = distances(points)
    actual = build_index(vectors).search(vectors.filter("vec_id % 25 = 0")).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            distance_matrix, range(0, 1_500, 25), 10
        )
    }
    assert len(actual) == len(expected)
    assert np.mean([(row.query_id, row.vec_id) in expected for row in actual]) >= 0.9
    assert [row.score for row in actual] == pytest.approx(
        [distance_matrix[row.query_id, row.vec_id] for row in actual], abs=1e-12
    )
