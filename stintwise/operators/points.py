"""Point representation and distance functions for low-dimensional feature spaces."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Group = tuple[int, ...]


@dataclass(frozen=True)
class Points:
    """A materialised DataFrame with one point per row.

    Integer `keys` identify the group, and `label` identifies a point within its group. Features must be non-null.
    """

    frame: DataFrame
    keys: Sequence[str]
    label: str
    features: Sequence[str]

    @cached_property
    def coordinates(self) -> DataFrame:
        """The key and feature columns only."""
        return self.frame.select(*self.keys, *self.features)


def squared_distance(features: Sequence[str], centre: Column) -> Column:
    """Return the squared Euclidean distance from each point to a centre given as an array."""
    diffs = [F.col(feature) - centre[axis] for axis, feature in enumerate(features)]
    return sum((diff * diff for diff in diffs), F.lit(0.0))


def squared_norm(features: Sequence[str]) -> Column:
    """Return the squared Euclidean distance from each point to the origin."""
    return squared_distance(features, F.lit([0.0] * len(features)))


def nearest_centre(features: Sequence[str], centres: Column) -> Column:
    """Return the zero-based index of the nearest centre in the `centres` array. Ties go to the lowest index."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        return F.struct(
            squared_distance(features, centre).alias("distance"), index.alias("index")
        )

    return F.array_min(F.transform(centres, distance_with_index))["index"]
