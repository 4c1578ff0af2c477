"""Approximate nearest-neighbour search with learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is trained to extend
them to the whole space. Every row is stored in its most probable partition. A query probes several of its most
probable partitions, whose rows are reranked by exact Euclidean distance.

The number of probes is calibrated on held-out rows: a brute-force search over the whole table gives their true
neighbours, and the index uses the fewest probes that reach the target recall. Clustered vectors need few probes.
Unstructured vectors need most of the partitions, in which case no index saves much work.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.batches import (
    to_list_array,
    lists_to_matrix,
    lengths_to_offsets,
    broadcast_model,
)
from stintwise.llm.exact_search import (
    Euclidean,
    top_k_per_query,
    search_groups,
    select_valid_vectors,
)
from stintwise.llm.graph_partition import partition_graph
from stintwise.llm.router import Router, train_router
from stintwise.operators.joins import join_summary
from stintwise.workspace import collect_small, stage

_GRAPH_NEIGHBOURS = 10
_MIN_SAMPLE_PER_PART = 32


def _select_indexable_vectors(
    rows: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return select_valid_vectors(
        rows.filter(F.exists(vector_col, lambda value: value != 0)), id_col, vector_col
    )


@dataclass(frozen=True)
class LearnedIndex:
    """An index of materialised `rows`, partitioned by ``group``, with the `recall` measured at `probes` probes."""

    rows: DataFrame
    router: Router
    partition_sizes: np.ndarray
    probes: int
    recall: float

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        probes: int | None = None,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the approximate k nearest neighbours: ``query_id``, ``rank``, the id, and the distance as ``score``.

        Self-matches are excluded, and ties go to the smaller id. Extra partitions are probed as needed to return
        k neighbours, or all other rows if there are fewer. Queries that are not indexable return no rows.
        """
        model_bc, probes = (
            broadcast_model(queries.sparkSession, (self.router, self.partition_sizes)),
            probes or self.probes,
        )

        @F.arrow_udf("array<int>")
        def route(vectors: pa.Array) -> pa.Array:
            router, sizes = model_bc.value
            ranking = router.ranking(lists_to_matrix(vectors))
            rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
            return to_list_array(
                ranking[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
            )

        valid = _select_indexable_vectors(queries, id_col, vector_col).filter(
            F.size("vector") == len(self.router.centre)
        )
        routed = stage(valid.withColumn("group", route("vector"))).withColumn(
            "group", F.explode("group")
        )
        return search_groups(routed, self.rows, Euclidean(), k).withColumnRenamed(
            "id", id_col
        )


def _learn_router(sample: np.ndarray, partitions: int, seed: int) -> Router:
    """Partition the sample's k-NN graph and train a router on soft labels from each point and its neighbours."""
    nodes = np.arange(len(sample))
    sources, _, targets = top_k_per_query(
        nodes, sample, nodes, sample, Euclidean(), _GRAPH_NEIGHBOURS
    )
    scaled = sample / (np.abs(sample).max() or 1)
    labels = partition_graph(
        scaled, np.r_[sources, targets], np.r_[targets, sources], partitions
    )
    label_counts = np.zeros((len(sample), partitions))
    np.add.at(label_counts, (np.r_[nodes, sources], labels[np.r_[nodes, targets]]), 1)
    return train_router(
        sample, label_counts / label_counts.sum(axis=1, keepdims=True), seed
    )


def _recall_by_probes(
    rows: DataFrame, held_out: pa.Table, router: Router, partitions: int, k: int
) -> np.ndarray:
    """Return recall@k on the held-out rows for each probe count from 1 to `partitions`."""
    if not len(held_out):
        return np.ones(partitions)
    queries = rows.sparkSession.createDataFrame(held_out)
    exact = search_groups(
        *(df.withColumn("group", F.lit(0)) for df in (queries, rows)), Euclidean(), k
    )
    neighbour_groups = join_summary(
        rows, exact.select("query_id", "id"), ["id"], "inner"
    ).select("query_id", "group")
    ranks = dict(
        zip(
            held_out["id"].to_pylist(),
            np.argsort(router.ranking(lists_to_matrix(held_out["vector"])), axis=1),
        )
    )
    probe_ranks = [
        ranks[query_id][group]
        for query_id, group in collect_small(neighbour_groups, len(held_out) * k)
    ]
    return np.cumsum(np.bincount(probe_ranks, minlength=partitions)) / len(probe_ranks)


def build_index(
    vectors: DataFrame,
    *,
    partitions: int | None = None,
    sample_rows: int = 16_384,
    held_out_rows: int = 256,
    target_recall: float = 0.97,
    recall_at: int = 10,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> LearnedIndex:
    """Fit partitions on at most `sample_rows` rows, index all rows, and calibrate probes on `held_out_rows` others.

    `partitions` defaults to the square root of the row count. Each partition needs 32 distinct sampled vectors,
    so increase `sample_rows` for more than 512 partitions. Partitions of any size are searched in bounded shards.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped, as are vectors that
    don't have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Empty input gives an index that returns no results.
    """
    valid = stage(_select_indexable_vectors(vectors, id_col, vector_col))
    dimension_counts = collect_small(valid.groupBy(F.size("vector")).count())
    dimension, n_rows = max(dimension_counts, key=lambda row: row[::-1], default=(1, 0))
    valid = valid.filter(F.size("vector") == dimension)

    sampled = (
        valid.orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(sample_rows + held_out_rows)
        .toArrow()
    )
    held_out = sampled.slice(0, min(held_out_rows, len(sampled) // 4))
    train_set = sampled.slice(len(held_out), sample_rows)["vector"]
    sample = (
        np.unique(lists_to_matrix(train_set).astype(np.float64), axis=0)
        if n_rows
        else np.zeros((1, dimension))
    )
    partitions = max(
        min(partitions or math.isqrt(n_rows), len(sample) // _MIN_SAMPLE_PER_PART), 1
    )
    router = _learn_router(sample, partitions, seed)

    model_bc = broadcast_model(vectors.sparkSession, router)

    @F.arrow_udf("int")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.home(lists_to_matrix(batch)))

    rows = stage(valid.withColumn("group", assign_partition("vector")))
    sizes = dict(collect_small(rows.groupBy("group").count()))
    recalls = _recall_by_probes(rows, held_out, router, partitions, recall_at)
    probes = min(int(np.searchsorted(recalls, target_recall)) + 1, partitions)
    partition_sizes = np.array([sizes.get(group, 0) for group in range(partitions)])
    return LearnedIndex(
        rows, router, partition_sizes, probes, float(recalls[probes - 1])
    )


def recall(approximate: DataFrame, exact: DataFrame, id_col: str = "vec_id") -> float:
    """Return the fraction of exact neighbours present in the approximate results, or 1 if `exact` is empty."""
    join_keys = ["query_id", id_col]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
