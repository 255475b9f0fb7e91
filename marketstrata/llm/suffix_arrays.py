"""Suffix arrays and longest previous factors (LPF) for the suffixes within one task."""

import numpy as np


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1. Values must be distinct and non-negative."""
    # Sparse table: minima[k][i] is the minimum of the 2 ** k values ending at index i, with a -1 sentinel prepended.
    minima = [np.concatenate([[-1], values], dtype=values.dtype)]
    while (span := 2 ** (len(minima) - 1)) <= len(values) // 2:
        next_level = minima[-1].copy()
        np.minimum(minima[-1][span:], minima[-1][:-span], out=next_level[span:])
        minima.append(next_level)
    positions = np.arange(len(values))
    for level in reversed(range(len(minima))):
        np.subtract(
            positions,
            2**level,
            out=positions,
            where=minima[level].take(positions) > values,
        )
    return positions - 1


def next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's next smaller value, or -1. Values must be distinct and non-negative."""
    reversed_idx = previous_smaller(values[::-1])[::-1]
    return np.where(reversed_idx < 0, -1, len(values) - 1 - reversed_idx)


def _common_prefix_lengths(
    sorted_suffixes: np.ndarray, other_idx: np.ndarray
) -> np.ndarray:
    differs = sorted_suffixes != sorted_suffixes.take(other_idx, axis=0)
    first_diff = differs.argmax(axis=1)
    return np.where(
        other_idx < 0,
        0,
        np.where(
            (first_diff > 0) | differs[:, 0], first_diff, sorted_suffixes.shape[1]
        ),
    )


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return, for each row of bytes, the length of the longest prefix it shares with an earlier row.

    The rows are suffixes in text order, truncated to the maximum match length. The best match among
    earlier suffixes is one of the two nearest in suffix order: the previous or next smaller entry of
    the suffix array (Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time", 2008).
    """
    suffix_array = np.argsort(
        suffixes.view(f"S{suffixes.shape[1]}")[:, 0], kind="stable"
    ).astype(np.int32)
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    prev_idx = previous_smaller(suffix_array)
    next_idx = next_smaller(suffix_array)
    factors = np.empty(len(suffixes), np.int64)
    factors[suffix_array] = np.maximum(
        _common_prefix_lengths(sorted_suffixes, prev_idx),
        _common_prefix_lengths(sorted_suffixes, next_idx),
    )
    return factors
