"""Similarity sketches of shingle sets, and exact Jaccard matching of the sets within one task."""

import numpy as np

from marketstrata.llm.arrays import GOLDEN_RATIO_64, mix64, run_sums, hash_seeds
from marketstrata.llm.texts import Lists

EMPTY = np.iinfo(np.uint64).max


def fast_sketches(sets: Lists, size: int) -> np.ndarray:
    """Compute ``size`` coordinates per set. Two sets match on each with probability equal to their Jaccard similarity.

    Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each pass hashes every element
    to a random bin, and a bin keeps the minimum value from the earliest pass that reached it. From
    pass ``size`` on, all elements are assigned to each bin in turn, so that no bin stays empty. A set
    is done once its bins are full, which takes one pass for a large set. The number of matching
    coordinates obeys the same Chernoff bounds as with independent hash functions.
    """
    sketches = np.full((len(sets), size), EMPTY)
    pending = np.flatnonzero(sets.sizes)
    for pass_idx, seed in enumerate(hash_seeds(2 * size)):
        if not len(pending):
            break
        elements = sets.take(pending)
        hashes = mix64(elements.values + seed)
        bins = (
            ((hashes & 0xFFFFFF) * size >> 24).astype(np.int64)
            if pass_idx < size
            else pass_idx - size
        )
        flat_idx = np.repeat(pending * size, elements.sizes) + bins
        np.minimum.at(
            sketches.reshape(-1), flat_idx, (hashes >> 16) | np.uint64(pass_idx << 48)
        )
        pending = pending[(sketches[pending] == EMPTY).any(axis=1)]
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per sketch and band, hashed from the band's index and coordinates."""
    banded = sketches.reshape(len(sketches), num_bands, -1)
    keys = hash_seeds(num_bands)
    for row in range(banded.shape[2]):
        keys = mix64(keys * GOLDEN_RATIO_64 + banded[:, :, row])
    return keys.view(np.int64)


def are_similar(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_pct: int
) -> np.ndarray | bool:
    """Check whether the Jaccard similarity is at least ``threshold_pct`` percent, using integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def find_spanning_edges(
    sets: Lists, groups: np.ndarray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return pairs of similar sets that form a spanning forest of the similarity graph over ``groups``."""
    distinct, elements = np.unique(sets.values, return_inverse=True)
    element_groups = np.repeat(groups, sets.sizes)
    reference_group = np.empty(len(distinct), groups.dtype)
    reference_group[elements] = element_groups
    is_cross_group = np.zeros(len(distinct), bool)
    is_cross_group[elements[reference_group[elements] != element_groups]] = True
    cross_group_sets = Lists(elements, sets.bounds).where(is_cross_group[elements])
    # Prune sets that share too few elements with other groups to reach the threshold.
    candidates = np.flatnonzero(
        100 * cross_group_sets.sizes >= threshold_pct * sets.sizes
    )
    cross_group_sets = cross_group_sets.take(candidates)
    sizes = sets.sizes[candidates]
    groups = groups[candidates]

    _, group_idx, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    unvisited = np.ones(len(candidates), bool)
    in_src_set = np.zeros(len(distinct), np.int32)
    edges = []
    for src in np.argsort(group_sizes[group_idx], kind="stable"):
        unvisited[src] = False
        targets = np.flatnonzero(unvisited & (groups != groups[src]))
        if not len(targets):
            continue
        target_sets = cross_group_sets.take(targets)
        in_src_set[cross_group_sets[src]] = 1
        overlaps = run_sums(in_src_set[target_sets.values], target_sets.bounds)
        in_src_set[cross_group_sets[src]] = 0
        for dst in targets[
            are_similar(overlaps, sizes[targets] + sizes[src], threshold_pct)
        ]:
            if groups[dst] != groups[src]:
                groups[groups == groups[dst]] = groups[src]
                edges.append((candidates[src], candidates[dst]))
    return edges


def connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return nodes, nodes[roots]
