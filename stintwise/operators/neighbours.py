"""Approximate nearest neighbour search for low-dimensional points, without a cross join.

Points are sorted along several randomly rotated Z-order curves, and each curve is split into cells of a few
dozen consecutive points. Bucketing by rank keeps the cells evenly sized, regardless of skew or data volume.
Each point is compared only with the other points in its cells, and two nearby points are very likely to
share a cell on at least one curve.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stintwise.functions.numeric import integer_divide
from stintwise.operators.groups import Groups, apply_per_group, top_n_per_group
from stintwise.operators.joins import join_parameters, join_groups
from stintwise.operators.points import Points, squared_distance
from stintwise.schemas import DOUBLE, INT, schema
from stintwise.session import target_parallelism
from stintwise.workspace import materialise, materialise_and_count

CURVES = 12
CELL_POINTS = 32

_CURVE_SCHEMA = schema(
    curve=INT, directions=ArrayType(ArrayType(DOUBLE)), shifts=ArrayType(DOUBLE)
)


def _z_order(features: Sequence[str]) -> dict[str, Column]:
    """Build columns for the quantised coordinates (``steps``) and the Z-order index (``coarse`` and ``fine``)."""
    num_dims = len(features)
    num_bits = 60 // max(len(features), 2)

    def quantise(direction: Column, shift: Column) -> Column:
        projection = sum(
            (F.col(feature) * direction[axis] for axis, feature in enumerate(features)),
            F.lit(0.0),
        )
        # The arctangent bounds the projection and is nearly linear in the range where most points lie.
        return F.floor(
            (F.atan(projection / 4) / np.pi + 0.5 + shift) * 2.0 ** (2 * num_bits - 1)
        )

    def interleave_bits(lowest_bit: int) -> Column:
        def append_bits(acc: Column, bit: Column) -> Column:
            axis_bits = (
                F.getbit(F.col("steps")[axis], bit).cast("long") * 2**axis
                for axis in range(num_dims)
            )
            return sum(axis_bits, F.shiftleft(acc, num_dims))

        return F.aggregate(
            F.sequence(F.lit(lowest_bit + num_bits - 1), F.lit(lowest_bit)),
            F.lit(0).cast("long"),
            append_bits,
        )

    return {
        "steps": F.zip_with("directions", "shifts", quantise),
        "coarse": interleave_bits(num_bits),
        "fine": interleave_bits(0),
    }


def _assign_cells(
    df: DataFrame, points: Points, num_curves: int, cell_size: int
) -> DataFrame:
    """Replicate each row per ``curve`` and assign its ``cell``. Cells hold fewer than twice `cell_size` rows."""
    rng = np.random.default_rng(0)
    num_dims = len(points.features)
    rotations = (
        np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q for _ in range(num_curves)
    )
    curve_params = [
        (curve, rotation.tolist(), rng.random(num_dims).tolist())
        for curve, rotation in enumerate(rotations)
    ]
    num_partitions = target_parallelism(df.sparkSession)
    exploded_df = df.repartition(num_partitions, "neighbour").withColumn(
        "curve", F.explode(F.lit([*range(num_curves)]))
    )
    indexed_df = join_parameters(exploded_df, curve_params, _CURVE_SCHEMA, ["curve"])
    for name, column in _z_order(points.features).items():
        indexed_df = indexed_df.withColumn(name, column)

    def bucket_by_rank(group_df: DataFrame, groups: Groups) -> DataFrame:
        ranked_df = groups.with_row_number(
            group_df, ["coarse", "fine", "neighbour"], "number"
        )
        num_cells = F.greatest(integer_divide(F.col("length"), cell_size), F.lit(1))
        cell = F.floor((F.col("number") - 1) / F.col("length") * num_cells).alias(
            "cell"
        )
        return groups.with_aggregates(ranked_df, length=F.count("*")).select(
            *df.columns, "curve", cell
        )

    materialised = materialise_and_count(
        indexed_df.select(*df.columns, "curve", "coarse", "fine")
    )
    return materialise(
        apply_per_group(
            materialised, [*points.keys, "curve"], bucket_by_rank
        ).repartition(num_partitions, "curve", "cell")
    )


def nearest_neighbours(
    points: Points, k: int, num_curves: int = CURVES, cell_size: int = CELL_POINTS
) -> DataFrame:
    """Find each point's approximate `k` nearest neighbours in its group: ``place``, ``neighbour``, ``distance``.

    Each point gets `k` neighbours, or all available if fewer, with exact distances. Recall is about 99% with four
    standardised features and improves with `num_curves`. Ties are broken by the smaller label, which must
    be unique within the group. The result doesn't depend on the partitioning.
    """
    keys = points.keys
    label = F.col(points.label)
    features = points.features
    location_keys = [*keys, *features]
    cell_keys = [*keys, "curve", "cell"]
    # Allow one extra candidate for the self-match. Among points with identical coordinates, only the first
    # k + 1 can be neighbours, and only the first is queried, since they all share its result.
    num_candidates = k + 1
    capped_df = top_n_per_group(
        points.frame.select(*location_keys, label.alias("neighbour")),
        location_keys,
        ["neighbour"],
        num_candidates,
        "turn",
    )
    bucketed_df = _assign_cells(
        capped_df, points, num_curves, max(cell_size, 2 * num_candidates)
    )
    queries_df = bucketed_df.filter(F.col("turn") == 1).select(*cell_keys, *features)
    candidates_df = bucketed_df.select(
        *cell_keys, "neighbour", F.array(*features).alias("position")
    )

    distance = F.sqrt(squared_distance(features, F.col("position"))).alias("distance")
    # dense_rank counts a neighbour found on several curves once. Spark applies the limit before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy(*location_keys).orderBy("distance", "neighbour")
    )
    nearest_df = (
        queries_df.join(candidates_df, cell_keys)
        .select(*location_keys, "neighbour", distance)
        .withColumn("place", rank)
        .filter(F.col("place") <= num_candidates)
        .groupBy(*location_keys)
        .agg(
            F.sort_array(F.collect_set(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate.neighbour != label), 1, k
    )
    return (
        join_groups(points.frame, nearest_df, location_keys)
        .select(*keys, label, F.posexplode(neighbours).alias("index", "other"))
        .select(
            *keys,
            label,
            (F.col("index") + 1).alias("place"),
            "other.neighbour",
            "other.distance"
        )
    )
