"""Numpy building blocks for the work inside a task."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_seeds(count: int) -> np.ndarray:
    """Fixed, odd, random-looking 64-bit values."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def run_ids_from_offsets(bounds: np.ndarray) -> np.ndarray:
    """For each element of such runs, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``begin, ..., begin + size - 1`` of all ranges, one range after the other."""
    bounds = offsets_from_sizes(sizes)
    indices = np.repeat(begins - bounds[:-1], sizes)
    indices += np.arange(bounds[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first row does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    filled = np.diff(bounds) > 0
    totals = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), totals.dtype)
    sums[filled] = totals
    return sums


def chunk_runs(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group whole runs into portions of up to ``size`` elements; a longer run is a portion of its own."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def lookup_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted array ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The 64-bit number that starts at each byte, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
