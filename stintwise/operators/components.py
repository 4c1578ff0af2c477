"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long
chain needs only logarithmically many iterations, and the number of edges never grows. Each node's minimum
neighbour is found by aggregation, without collecting adjacency lists, so there is no limit on node degree.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.joins import join_groups, salted_join
from stintwise.session import max_group_rows
from stintwise.workspace import LoopState, observe_metrics

Join = Callable[..., DataFrame]


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return join(edges, _min_neighbours(edges, "low"), ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_reconnected = F.col("low") != F.col("lowest")
    return join(edges, _min_neighbours(edges, "high"), ["high"]).select(
        F.when(is_reconnected, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | is_reconnected).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the component's smallest node.

    The smallest nodes themselves are omitted from the result.
    """
    oriented = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    deduplicated, metrics = observe_metrics(
        oriented.filter(F.col("high") != F.col("low")).distinct(), links=F.count("*")
    )
    state = LoopState()
    current_edges = state.stage(deduplicated)
    while True:
        join = (
            salted_join
            if metrics.get["links"] > max_group_rows(edges.sparkSession)
            else join_groups
        )
        star_edges = _small_star(_large_star(current_edges, join), join)
        next_edges = star_edges.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        next_edges, metrics = observe_metrics(
            next_edges, links=F.count("*"), moved=F.count_if("moved")
        )
        current_edges = state.stage(next_edges.drop("moved"))
        if metrics.get["moved"] == 0:
            return current_edges.toDF("node", "component")
