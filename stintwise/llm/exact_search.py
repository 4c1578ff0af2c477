"""Exact top-k search using tiled matrix multiplication.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each task compares one
block with one shard. It multiplies them tile by tile, selects each query's best candidates without sorting the
tile, and emits one top-k list per query. The lists are then merged by tree reduction with a bounded fan-in.
"""

import math
from abc import ABC, abstractmethod
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.batches import to_list_array, lists_to_matrix, lengths_to_offsets
from stintwise.operators.joins import join_parameters
from stintwise.workspace import collect_small, stage

SHARD_VALUES = 2 << 20

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096
_PAIR_BATCH_SIZE = 8192
_MIN_SHARD_ROWS = 256
_FAN_IN = 16
_MAX_LONG = 2**63 - 1

Shortlist = tuple[np.ndarray, np.ndarray, np.ndarray]


def _kth_smallest(costs: np.ndarray, k: int) -> np.ndarray:
    kth = min(k, costs.shape[1]) - 1
    return np.partition(costs, kth, axis=1)[:, kth, None]


class Metric(ABC):
    """A vector comparison metric, expressed as a cost of SQL type `cost_type`. Lower means nearer."""

    cost_type: str

    @abstractmethod
    def shortlist(
        self, queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
    ) -> Shortlist:
        """Return the rows, columns and exact costs of tile entries covering each row's top k, including ties."""

    @abstractmethod
    def score(self, cost: Column) -> Column:
        """Convert a cost to the reported score."""


class IntegerInnerProduct(Metric):
    """Maximum inner product of integer vectors. Results are exact, but clamped to the range of a long."""

    cost_type = "long"

    def shortlist(
        self, queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
    ) -> Shortlist:
        left = queries.astype(np.float64)
        right = candidates.astype(np.float64)
        # Float64 products are exact while both norms are below 2^26. Larger norms use arbitrary-precision integers.
        large_left, large_right = (
            np.linalg.norm(side, axis=1) >= 2**26 for side in (left, right)
        )
        left[large_left] = right[large_right] = 0
        products = (left @ right.T).astype(np.int64)
        if large_left.any():
            products[large_left] = self._unbounded(queries[large_left], candidates)
        if large_right.any():
            products[:, large_right] = self._unbounded(queries, candidates[large_right])
        costs = np.where(excluded, _MAX_LONG, -products)
        rows, columns = np.nonzero((costs <= _kth_smallest(costs, k)) & ~excluded)
        return rows, columns, costs[rows, columns]

    @staticmethod
    def _unbounded(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return np.clip(
            queries.astype(object) @ candidates.astype(object).T, -_MAX_LONG, _MAX_LONG
        )

    def score(self, cost: Column) -> Column:
        return -cost


class Euclidean(Metric):
    """Euclidean distance. The matrix product only prunes candidates; distances are computed from vector differences."""

    cost_type = "double"

    def shortlist(
        self, queries: np.ndarray, candidates: np.ndarray, excluded: np.ndarray, k: int
    ) -> Shortlist:
        left = queries.astype(np.float64)
        right = candidates.astype(np.float64)
        sq_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
        sq_distances = sq_norms - 2 * (left @ right.T)
        error_bound = sq_norms * (left.shape[1] + 4) * 1e-15
        pruned = sq_distances - error_bound > _kth_smallest(
            np.where(excluded, np.inf, sq_distances + error_bound), k
        )
        rows, columns = np.nonzero(~pruned & ~excluded)
        distances = np.empty(len(rows))
        for start in range(0, len(rows), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            distances[batch] = np.sqrt(
                np.square(left[rows[batch]] - right[columns[batch]]).sum(axis=1)
            )
        return rows, columns, distances

    def score(self, cost: Column) -> Column:
        return cost


def top_k_per_query(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    metric: Metric,
    k: int,
) -> Shortlist:
    """Return query indices, costs and ids of each query's top k, excluding self-matches. Ties go to the smaller id."""
    results = []
    for query_start in range(0, len(queries), _TILE_QUERIES):
        query_slice = slice(query_start, query_start + _TILE_QUERIES)
        top_k = None
        for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
            candidate_slice = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            is_self_match = query_ids[query_slice, None] == ids[candidate_slice]
            rows, columns, costs = metric.shortlist(
                queries[query_slice], candidates[candidate_slice], is_self_match, k
            )
            entries = (rows + query_start, costs, ids[candidate_slice][columns])
            entries = (
                entries
                if top_k is None
                else tuple(map(np.concatenate, zip(top_k, entries)))
            )
            order = np.lexsort(entries[::-1])
            ranks = np.arange(len(order)) - np.searchsorted(
                entries[0][order], entries[0][order]
            )
            top_k = tuple(column[order[ranks < k]] for column in entries)
        results.append(top_k)
    return tuple(map(np.concatenate, zip(*results)))


def _plan_shards(
    queries: DataFrame, candidates: DataFrame, shard_values: int
) -> list[tuple[int, int, int, int]]:
    """Return (group, block count, shard count, first shard id) for each group with both queries and candidates."""
    combined = queries.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    stats = combined.groupBy("group").agg(
        F.count_if("asks"), F.count_if(~F.col("asks")), F.max(F.size("vector"))
    )
    sizes = [row for row in sorted(collect_small(stats)) if row[1] and row[2]]
    rows_per_task = (
        sum(row[2] for row in sizes)
        / queries.sparkSession.sparkContext.defaultParallelism
    )
    plan = []
    for group, n_queries, n_candidates, dimension in sizes:
        max_rows = max(shard_values // max(dimension, 1), 1)
        shard_rows = min(max_rows, max(rows_per_task, _MIN_SHARD_ROWS))
        plan.append(
            (
                group,
                math.ceil(n_queries / max_rows),
                math.ceil(n_candidates / shard_rows),
            )
        )
    return [
        (*row, first_shard)
        for row, first_shard in zip(
            plan, accumulate((row[2] for row in plan), initial=0)
        )
    ]


def _merge_top_k(partial_top_k: DataFrame, shards: int, k: int) -> DataFrame:
    """Merge each query's per-shard top-k lists into one, at most `_FAN_IN` lists at a time."""
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while shards > 1:
        partial_top_k = partial_top_k.groupBy(
            "query_id", F.floor(F.col("shard") / _FAN_IN).alias("shard")
        ).agg(merged)
        shards = math.ceil(shards / _FAN_IN)
    return partial_top_k


def search_groups(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Metric,
    k: int,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's top k candidates across the groups it belongs to.

    Both inputs are materialised DataFrames of ``group``, ``id`` and ``vector``. Each shard or block is limited to
    roughly `shard_values` vector components, regardless of group size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    plan = _plan_shards(queries, candidates, shard_values)
    plan_schema = StructType.fromDDL(
        "group int, blocks long, shards long, first_shard long"
    )

    def assign_partitions(rows: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned = join_parameters(rows, plan, plan_schema, ["group"]).withColumns(
            {"block": block, "shard": shard}
        )
        return assigned.select(
            "block",
            (F.col("first_shard") + F.col("shard")).alias("shard"),
            "id",
            "vector",
        )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({})
        query_ids = block["id"].to_numpy()
        vectors = lists_to_matrix(block["vector"])
        rows, costs, ids = top_k_per_query(
            query_ids,
            vectors,
            shard["id"].to_numpy(),
            lists_to_matrix(shard["vector"]),
            metric,
            k,
        )
        entries = pa.StructArray.from_arrays([costs, ids], ["cost", "id"])
        top_k = to_list_array(
            entries, lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        )
        return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_k})

    blocks = assign_partitions(
        queries, hash_bucket("blocks"), explode_buckets("shards")
    ).groupBy("block", "shard")
    shards = assign_partitions(
        candidates, explode_buckets("blocks"), hash_bucket("shards")
    ).groupBy("block", "shard")
    partial_top_k = blocks.cogroup(shards).applyInArrow(
        search,
        f"query_id long, shard long, best array<struct<cost: {metric.cost_type}, id: long>>",
    )
    merged = _merge_top_k(partial_top_k, sum(row[2] for row in plan), k)
    return merged.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias("id"),
        metric.score(F.col("hit.cost")).alias("score"),
    )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    return F.forall(
        vector,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )


def select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select rows with a non-null ``id`` and a finite ``vector``. Deduplicate by id, keeping the minimum vector."""
    renamed = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid = renamed.filter(F.isnotnull("id") & is_finite(F.col("vector")))
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    metric: Metric,
    k: int = 10,
    *,
    shard_values: int = SHARD_VALUES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top k candidates, excluding itself: ``query_id``, 1-based ``rank``, the id, and ``score``.

    Ties go to the smaller id, and a query with fewer than k candidates gets them all. Rows with a null id, a
    null vector, or a null or non-finite component are dropped. Each input is deduplicated by id, keeping the
    lexicographically smallest vector. Only vectors of the same dimension are compared. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    inputs = (
        select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    by_dimension = (stage(df.withColumn("group", F.size("vector"))) for df in inputs)
    return search_groups(*by_dimension, metric, k, shard_values).withColumnRenamed(
        "id", id_col
    )
