"""Batched k-means across many groups, cluster counts and random starts.

MLlib fits one model at a time, so twenty starts per season would take hundreds of jobs. Here all models share
each pass over the points. One aggregation samples the next k-means++ centre for every start, and one pass runs
an iteration of Lloyd's algorithm for every start: tasks compute partial sums per cluster, and only these sums
are collected. Every start is initialised from the full dataset and runs to convergence on the full dataset.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stintwise.operators.joins import join_parameters
from stintwise.operators.points import Group, Points, squared_distance
from stintwise.schemas import DOUBLE, INT, schema
from stintwise.workspace import collect_small

_MAX_PASSES = 1_000
_CONVERGENCE_EPSILON = 1e-13
# Each pass tries extrapolating by these multiples of the last step. Zero is the standard Lloyd update.
_EXTRAPOLATION_FACTORS = (0.0, 1.0, 3.0)
# Collect up to this many partial sums directly; above that, aggregate them with a shuffle first.
_DIRECT_ROWS = 100_000

# Identifies a run: (group, cluster count, start index).
Run = tuple[Group, int, int]


@dataclass(frozen=True)
class Fit:
    """Cluster statistics from assigning each point to the nearest of `centres`, with ties going to the first.

    An empty cluster has size 0, and its centre as its mean.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    within_ss: np.ndarray

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> "Fit":
        """Build a fit from `_cluster_sums` aggregated over all points."""
        sizes = sums[:, 0]
        squares = sums[:, 1]
        offsets = sums[:, 2:]
        shifts = offsets / np.where(sizes > 0, sizes, 1.0)[:, None]
        return cls(
            centres,
            sizes,
            centres + shifts,
            np.maximum(squares - sizes * (shifts**2).sum(axis=1), 0.0),
        )

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its cluster's mean."""
        return float(self.within_ss.sum())

    @property
    def shift(self) -> float:
        """The maximum distance that any centre moves in the next iteration."""
        return float(np.linalg.norm(self.means - self.centres, axis=1).max())

    @property
    def is_full(self) -> bool:
        """Whether all clusters are non-empty."""
        return bool(self.sizes.all())


def _cluster_sums(axes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's point count and the sums of squared distances and offsets from its centre."""
    distances = sum(
        (axis - centre_coords[:, None]) ** 2
        for axis, centre_coords in zip(axes, centres.T)
    )
    nearest = distances.argmin(axis=0)
    terms = (None, distances.min(axis=0), *(axes - centres.T[:, nearest]))
    return np.array([np.bincount(nearest, term, len(centres)) for term in terms]).T


def lloyd_step(points: Points, models: Sequence[tuple[Group, np.ndarray]]) -> list[Fit]:
    """Compute the `Fit` of every ``(group, centres)`` in a single pass over the points."""
    keys = list(points.keys)
    features = list(points.features)
    terms = ["size", "squares", *features]
    ends = np.cumsum([len(centres) for _, centres in models])
    slots = [
        slice(end - len(centres), end)
        for end, (_, centres) in zip(ends, models, strict=True)
    ]
    all_centres = np.vstack([centres for _, centres in models])
    slots_by_group = defaultdict(list)
    for slot, (group, _) in zip(slots, models, strict=True):
        slots_by_group[group].append(slot)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(all_centres), len(terms)))
        for batch in batches:
            for group, group_points in batch.groupby(keys):
                axes = np.ascontiguousarray(group_points[features].T)
                for slot in slots_by_group.get(group, ()):
                    sums[slot] += _cluster_sums(axes, all_centres[slot])
        yield pd.DataFrame(sums, columns=terms).reset_index(names="slot")[
            sums[:, 0] > 0
        ]

    output_schema = ", ".join(["slot long", *(f"{term} double" for term in terms)])
    partials = points.coordinates.mapInPandas(compute_partial_sums, output_schema)
    if points.coordinates.rdd.getNumPartitions() * len(all_centres) > _DIRECT_ROWS:
        partials = partials.groupBy("slot").sum(*terms)
    centre_indices, *sums = (column.to_numpy() for column in partials.toArrow().columns)
    totals = np.column_stack(
        [np.bincount(centre_indices, term, len(all_centres)) for term in sums]
    )
    return [Fit.from_sums(all_centres[slot], totals[slot]) for slot in slots]


def run_lloyd(
    points: Points, starts: Mapping[Group, np.ndarray], max_iterations: int
) -> dict[Group, Fit]:
    """Run Lloyd's algorithm from each group's initial centres until convergence or `max_iterations`."""
    fits: dict[Group, Fit] = {}
    active = dict(starts)
    for _ in range(max_iterations):
        if not active:
            break
        fits.update(zip(active, lloyd_step(points, list(active.items())), strict=True))
        active = {
            group: fits[group].means
            for group in active
            if fits[group].shift > _CONVERGENCE_EPSILON
        }
    return fits


def _add_next_centre(
    points: Points, runs: Mapping[Run, np.ndarray], seed: int
) -> dict[Run, np.ndarray]:
    """Add a k-means++ centre to each run, unless every point of its group is already a centre.

    Uses weighted sampling: each point gets an exponential key whose rate is its squared distance to the nearest
    centre, and the smallest key is selected. Randomness comes from hashing the label, so partitioning has no effect.
    """
    key_fields = points.frame.select(*points.keys).schema
    run_schema = schema(
        *key_fields, _run=INT, _start=INT, _centres=ArrayType(ArrayType(DOUBLE))
    )
    run_rows = [
        (*run[0], run_id, run[2], centres.tolist())
        for run_id, (run, centres) in enumerate(runs.items())
    ]
    weight = F.array_min(
        F.transform(
            "_centres", lambda centre: squared_distance(points.features, centre)
        )
    )
    hashed = F.xxhash64(F.lit(seed), "_start", F.size("_centres"), points.label)
    sample_key = F.try_divide(
        -F.log((F.shiftrightunsigned(hashed, 12) + 0.5) / 2.0**52),
        F.coalesce(weight, F.lit(1.0)),
    )
    candidates = join_parameters(
        points.frame, run_rows, run_schema, points.keys
    ).withColumn("_wait", sample_key)
    sampled_df = candidates.groupBy("_run").agg(
        *(F.min_by(feature, "_wait") for feature in points.features)
    )
    sampled = {
        run_id: [point]
        for run_id, *point in collect_small(sampled_df, len(runs))
        if None not in point
    }
    return {
        run: np.vstack([centres, *sampled.get(run_id, ())])
        for run_id, (run, centres) in enumerate(runs.items())
    }


def _openings(
    points: Points, k_values: Sequence[int], starts: int, seed: int
) -> dict[Run, np.ndarray]:
    """Initialise every run with k-means++. A run with k clusters uses the first k centres sampled for its start."""
    groups = sorted(
        map(tuple, collect_small(points.frame.select(*points.keys).distinct()))
    )
    empty_centres = np.empty((0, len(points.features)))
    runs = {
        (group, max(k_values), start): empty_centres
        for group in groups
        for start in range(starts)
    }
    for _ in range(max(k_values) if groups else 0):
        runs = _add_next_centre(points, runs, seed)
    return {
        (group, min(k, len(centres)), start): centres[:k]
        for (group, _, start), centres in runs.items()
        for k in k_values
    }


def _rounded_cost(fit: Fit) -> float:
    """Round the cost, so that floating-point noise can't break ties between equally good fits."""
    return float(f"{fit.cost:.9e}")


def _converge(
    points: Points,
    initial_centres: Mapping[Run, np.ndarray],
    seed: int,
    tolerance: float,
) -> dict[Run, Fit]:
    """Iterate all runs together until no cluster is empty and no centre would move by more than `tolerance`.

    Each run keeps the best of its `_EXTRAPOLATION_FACTORS`, so cost falls at least as fast as with plain Lloyd updates.
    """
    fits: dict[Run, Fit] = {}
    active = {run: [centres] for run, centres in initial_centres.items()}
    for _ in range(_MAX_PASSES):
        if not active:
            return fits
        results = iter(
            lloyd_step(
                points,
                [
                    (run[0], centres)
                    for run, trials in active.items()
                    for centres in trials
                ],
            )
        )
        best_fits = {
            run: min([next(results) for _ in trials], key=_rounded_cost)
            for run, trials in active.items()
        }
        active, to_reseed = {}, {}
        for run, fit in best_fits.items():
            if not fit.is_full:
                to_reseed[run] = np.delete(fit.means, fit.sizes.argmin(), axis=0)
            elif fit.shift > tolerance:
                step = fit.means - (fits[run].means if run in fits else fit.centres)
                active[run] = [
                    fit.means + factor * step for factor in _EXTRAPOLATION_FACTORS
                ]
        if to_reseed:
            active |= {
                run: [centres]
                for run, centres in _add_next_centre(points, to_reseed, seed).items()
            }
        fits |= best_fits
    raise RuntimeError(f"K-means did not converge in {_MAX_PASSES} passes")


def fit_all_starts(
    points: Points, k_values: Sequence[int], starts: int, seed: int, tolerance: float
) -> dict[Run, Fit]:
    """Return the converged fit for every start. Each k is capped at the group's number of distinct points."""
    return _converge(points, _openings(points, k_values, starts, seed), seed, tolerance)


def _select_best_fits(fits: Mapping[Run, Fit]) -> dict[Group, dict[int, Fit]]:
    best: dict[Group, dict[int, Fit]] = {}
    for run in sorted(
        fits, key=lambda run: (run[:2], _rounded_cost(fits[run]), run[2])
    ):
        best.setdefault(run[0], {}).setdefault(run[1], fits[run])
    return best


def fit_kmeans(
    points: Points, k_values: Sequence[int], starts: int, seed: int, tolerance: float
) -> dict[Group, dict[int, Fit]]:
    """Return the lowest-cost fit from `fit_all_starts` for each group and k. Features should be standardised.

    Cost never increases from k - 1 to k: where it would, an extra start is initialised from the k - 1 fit.
    The same points and seed give the same clusters, regardless of partitioning.
    """
    fits = fit_all_starts(points, k_values, starts, seed, tolerance)
    for _, k in pairwise(sorted(k_values)):
        warm_starts = {
            (group, k, starts): best[k - 1].means
            for group, best in _select_best_fits(fits).items()
            if best.keys() >= {k - 1, k} and best[k].cost > best[k - 1].cost
        }
        if warm_starts:
            fits |= _converge(
                points, _add_next_centre(points, warm_starts, seed), seed, tolerance
            )
    return _select_best_fits(fits)


def cluster_means(points: Points, cluster_col: str) -> Mapping[Group, np.ndarray]:
    """Return each group's cluster means, ordered by the cluster id in `cluster_col`."""
    means = defaultdict(list)
    for row in sorted(
        collect_small(
            points.frame.groupBy(*points.keys, cluster_col).avg(*points.features)
        )
    ):
        means[row[: len(points.keys)]].append(row[len(points.keys) + 1 :])
    return {group: np.array(rows) for group, rows in means.items()}
