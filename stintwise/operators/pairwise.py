"""Fit one value per node to observed differences between pairs of nodes.

Used for head-to-head ratings and for driver and car effects. There is one coefficient per node, too many for
MLlib's solvers, which hold all coefficients on one machine. Here the values stay in a DataFrame. Each
iteration joins them to the links and aggregates the gradient by node; only a few metrics are collected.
The links are salted and partitioned once, so high-degree nodes don't cause skew in any iteration.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.numeric import dot_product
from stintwise.operators.joins import materialise_lookup
from stintwise.session import max_group_rows
from stintwise.workspace import LoopState, observe_metrics, stage

# The number of previous iterations used to extrapolate the next values.
_HISTORY_SIZE = 7


@dataclass(frozen=True)
class LinkLoss:
    """A link's convex loss, in terms of its own columns and of ``gap``, the value of ``a`` minus that of ``b``.

    `slope` is the derivative with respect to the gap, and `stiffness` is a global bound on the second derivative.
    """

    loss: Column
    slope: Column
    stiffness: Column


def _compute_node_stats(links: DataFrame, stiffness: Column) -> DataFrame:
    """Compute each node's total ``stiffness`` and the number of salt buckets (``salts``) for its links."""
    num_salts = F.ceil(F.count("*") / max_group_rows(links.sparkSession))
    endpoints_df = links.select(
        F.explode(F.array("a", "b")).alias("node"), stiffness.alias("stiffness")
    )
    return endpoints_df.groupBy("node").agg(
        (F.sum("stiffness") + 1.0).alias("stiffness"), num_salts.alias("salts")
    )


def _salt_links(links: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Add a salt for each endpoint, then repartition and sort the links for the join on ``a``."""
    skewed_nodes = materialise_lookup(
        nodes_df.filter(F.col("salts") > 1).select("node", "salts")
    )
    salt = F.pmod(F.xxhash64("a", "b"), F.coalesce("salts", F.lit(1)))
    num_partitions = max(links.rdd.getNumPartitions(), 1)
    for endpoint in "ab":
        joined_df = skewed_nodes.join_to(
            links.withColumn("node", F.col(endpoint)), ["node"], "left"
        )
        links = joined_df.withColumn(f"salt_{endpoint}", salt).drop("node", "salts")
    return links.repartition(2 * num_partitions, "a", "salt_a").sortWithinPartitions(
        "a", "salt_a"
    )


class _GradientStep:
    """One gradient descent iteration. The state has one row per node with its recent history, newest first.

    Each iteration records every node's gradient and its target, the value after a safe descent step.
    """

    def __init__(self, links: DataFrame, link_loss: LinkLoss) -> None:
        self._links, self._states = links, LoopState()
        self._both_ends = F.array(
            F.struct(
                F.col("a").alias("node"),
                link_loss.slope.alias("pull"),
                link_loss.loss.alias("loss"),
            ),
            F.struct(
                F.col("b").alias("node"),
                (-link_loss.slope).alias("pull"),
                F.lit(0.0).alias("loss"),
            ),
        )
        value = F.col("value")
        gradient = value + F.col("pull")
        self._history = {
            "gradients": F.slice(
                F.array_prepend("gradients", gradient), 1, _HISTORY_SIZE
            ),
            "targets": F.slice(
                F.array_prepend("targets", value - gradient / F.col("stiffness")),
                1,
                _HISTORY_SIZE,
            ),
        }
        self._totals = {
            "objective": F.sum(F.col("loss") + value * value / 2),
            "worst_gradient": F.zeroifnull(F.max(F.abs(gradient))),
            **{
                f"product{lag}": F.sum(gradient * F.get("gradients", lag))
                for lag in range(_HISTORY_SIZE)
            },
        }

    def step(self, state_df: DataFrame, estimate: Column) -> tuple[DataFrame, dict]:
        """Evaluate `estimate` for every node. Return the next state and the metrics aggregated over all nodes."""
        nodes_df = state_df.withColumn("value", estimate)
        values_df = nodes_df.select(
            "node", "value", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        gradients_df = (
            self._links.join(values_df.toDF("a", "value_a", "salt_a"), ["a", "salt_a"])
            .join(values_df.toDF("b", "value_b", "salt_b"), ["b", "salt_b"])
            .withColumn("gap", F.col("value_a") - F.col("value_b"))
            .select(F.inline(self._both_ends))
            .groupBy("node")
            .agg(F.sum("pull").alias("pull"), F.sum("loss").alias("loss"))
        )
        updated_df = nodes_df.join(gradients_df.hint("merge"), "node").withColumns(
            self._history
        )
        updated_df, observation = observe_metrics(updated_df, **self._totals)
        return self._states.stage(updated_df.drop("pull", "loss")), observation.get


class _AndersonAcceleration:
    """Anderson acceleration (Walker and Ni, 2011): weight recent iterates to minimise the combined gradient norm."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))
        self._objective = np.inf

    def _weights(self, inner_products: list[float], objective: float) -> np.ndarray:
        size = len(inner_products)
        gram_matrix = np.empty((size, size))
        gram_matrix[1:, 1:] = self._products[: size - 1, : size - 1]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        self._products = gram_matrix
        if objective > self._objective * (1 + 1e-9):
            # The extrapolation overshot. Fall back to the previous safe step, which always reduces the objective.
            self._objective = np.inf
            return np.eye(size)[1]
        self._objective = objective
        norms = np.sqrt(np.diag(gram_matrix))
        weights = (
            np.linalg.solve(
                gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(size), 1 / norms
            )
            / norms
        )
        return weights / weights.sum()

    def next_guess(self, metrics: dict) -> Column:
        """Return the next estimate as a weighted sum of each node's targets, given the latest iteration's metrics."""
        inner_products = [
            metrics[f"product{lag}"]
            for lag in range(min(len(self._products) + 1, _HISTORY_SIZE))
        ]
        return dot_product(
            "targets", self._weights(inner_products, metrics["objective"]).tolist()
        )


def fit_pairwise(
    links: DataFrame, link_loss: LinkLoss, tolerance: float, max_iterations: int = 500
) -> DataFrame:
    """Fit the ``value`` of each ``node`` to minimise the total link loss plus half the sum of squared values.

    `links` identifies its nodes in columns ``a`` and ``b``. The L2 penalty makes the Hessian diagonally dominant
    by 1, so once no gradient exceeds `tolerance`, every value is within `tolerance` of the optimum.
    """
    links = stage(links)
    empty_array = F.array().cast("array<double>")
    nodes_df = stage(_compute_node_stats(links, link_loss.stiffness))
    # Only caching preserves the partitioning. Lost partitions are recomputed from the staged links.
    salted_df = _salt_links(links, nodes_df).persist()
    descent = _GradientStep(salted_df, link_loss)
    accelerator = _AndersonAcceleration()
    state_df = nodes_df.withColumns({"gradients": empty_array, "targets": empty_array})
    estimate = F.lit(0.0)
    try:
        for _ in range(max_iterations):
            state_df, metrics = descent.step(state_df, estimate)
            if metrics["worst_gradient"] <= tolerance:
                return state_df.select("node", "value")
            estimate = accelerator.next_guess(metrics)
    finally:
        salted_df.unpersist()
    raise RuntimeError(
        f"The fit did not come within {tolerance} of its minimum in {max_iterations} passes"
    )
