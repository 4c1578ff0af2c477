"""Balanced partitioning of a nearest-neighbour graph with a small edge cut."""

import numpy as np

_POWER_STEPS = 60
_SWAP_PASSES = 12


def _spectral_order(
    sources: np.ndarray, targets: np.ndarray, init_vector: np.ndarray
) -> np.ndarray:
    """Sort nodes along the slowest-mixing direction of a lazy random walk, by power iteration from `init_vector`."""
    degrees = np.bincount(sources, minlength=len(init_vector))
    embedding = init_vector
    for _ in range(_POWER_STEPS):
        neighbour_sums = np.bincount(sources, embedding[targets], len(init_vector))
        embedding = (embedding + neighbour_sums) / (degrees + 1)
        embedding = embedding - np.average(embedding, weights=degrees + 1)
        embedding /= np.abs(embedding).max() or 1
    return np.argsort(embedding, kind="stable")


def _bisect(
    sources: np.ndarray, targets: np.ndarray, init_vector: np.ndarray, left_size: int
) -> np.ndarray:
    """Return the right-side mask of a spectral bisection, refined by balanced node swaps that reduce the edge cut."""
    is_right = np.ones(len(init_vector), bool)
    is_right[_spectral_order(sources, targets, init_vector)[:left_size]] = False
    max_swaps = min(left_size, len(init_vector) - left_size)
    for _ in range(_SWAP_PASSES):
        is_cut = is_right[sources] != is_right[targets]
        gains = np.bincount(sources, np.where(is_cut, 1, -1), len(init_vector))
        by_gain = np.argsort(-gains, kind="stable")
        to_right = by_gain[~is_right[by_gain]][:max_swaps]
        to_left = by_gain[is_right[by_gain]][:max_swaps]
        n_swaps = np.count_nonzero(gains[to_right] + gains[to_left] > 0)
        candidate = is_right.copy()
        candidate[to_right[:n_swaps]], candidate[to_left[:n_swaps]] = True, False
        if np.count_nonzero(
            candidate[sources] != candidate[targets]
        ) < np.count_nonzero(is_cut):
            is_right = candidate
        else:
            max_swaps = n_swaps // 2
    return is_right


def partition_graph(
    points: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_parts: int
) -> np.ndarray:
    """Return each node's 0-based partition label, using recursive bisection. Partition sizes differ by at most one.

    Every edge must be listed in both directions. `points` is only used to initialise the power iteration.
    """
    labels = np.zeros(len(points), np.int64)
    if n_parts == 1:
        return labels
    centred = points - points.mean(axis=0)
    init_vector = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    is_right = _bisect(
        sources, targets, init_vector, len(points) * (n_parts // 2) // n_parts
    )
    for mask, offset, count in (
        (~is_right, 0, n_parts // 2),
        (is_right, n_parts // 2, n_parts - n_parts // 2),
    ):
        new_ids = np.cumsum(mask) - 1
        edges = mask[sources] & mask[targets]
        labels[mask] = offset + partition_graph(
            points[mask], new_ids[sources[edges]], new_ids[targets[edges]], count
        )
    return labels
