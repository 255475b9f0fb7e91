"""Partition the suffixes of a corpus so that those with the same prefix are processed by the same task.

A window is the first ``length`` bytes of a suffix. Its anchor (minimizer) is its fixed-width substring
with the smallest hash, so equal windows have equal anchors. Adjacent windows usually share an anchor
and are shuffled together as one contiguous stretch of text, which costs a few bytes per suffix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from marketstrata.llm.arrays import (
    offsets_from_sizes,
    run_start_mask,
    sliding_uint64,
    mix64,
    chunk_runs,
    ranges,
    run_offsets,
    hash_seeds,
)
from marketstrata.llm.suffix_arrays import longest_previous_factors

# A run of consecutive windows, starting at byte ``start`` of the text identified by ``doc_id`` and ``key``.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("key", "<i4"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("anchor", "<u4"),
    ]
)

_SCAN_BYTES = 2**17
_SORT_BYTES = 2**20
_POSITION_BITS = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class Stretches:
    """A batch of text stretches: their locations (``places``) and their zero-padded bytes (``rows``)."""

    places: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        return Stretches(self.places.take(indices), self.rows.take(indices, axis=0))

    @staticmethod
    def drained(chunks: list["Stretches"]) -> "Stretches":
        """Concatenate ``chunks`` and clear the input list to free their memory."""
        locations = np.concatenate(
            [chunk.places.view(np.uint8) for chunk in chunks]
        ).view(LOCATION_DTYPE)
        rows = np.concatenate([chunk.rows for chunk in chunks])
        chunks.clear()
        return Stretches(locations, rows)

    def packed(self) -> tuple[bytes, bytes]:
        return compress_locations(self.places), zstandard.compress(
            self.rows.tobytes(), 1
        )

    @staticmethod
    def unpacked(location_blob: bytes, row_blob: bytes) -> "Stretches":
        locations = decompress_locations(location_blob)
        return Stretches(
            locations,
            np.frombuffer(zstandard.decompress(row_blob), np.uint8).reshape(
                len(locations), -1
            ),
        )


def compress_locations(locations: np.ndarray) -> bytes:
    """Byte-transpose and compress locations, since most byte positions are constant across records."""
    return zstandard.compress(
        locations.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T.tobytes(), 1
    )


def decompress_locations(blob: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        LOCATION_DTYPE.itemsize, -1
    )
    return np.frombuffer(columns.T.tobytes(), LOCATION_DTYPE)


def _text_order_keys(locations: np.ndarray) -> np.ndarray:
    """Return a sort key for each location's first window, ordering by ``doc_id``, ``key`` and ``start``."""
    order = np.lexsort((locations["key"], locations["doc_id"]))
    doc_ranks = np.empty(len(locations), np.int64)
    doc_ranks[order] = np.cumsum(
        run_start_mask(locations["doc_id"][order], locations["key"][order])
    )
    return (doc_ranks << 32) + locations["start"]


def merge_locations(locations: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent locations into the fewest that cover the same windows."""
    starts = _text_order_keys(locations)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + locations["windows"])[order]
    )
    bounds = np.append(
        np.flatnonzero(starts > np.append(-1, ends)[:-1]), len(locations)
    )
    merged = locations.take(order[bounds[:-1]])
    merged["windows"], merged["anchor"] = ends[bounds[1:] - 1] - starts[bounds[:-1]], 0
    return merged


def folded(stretches: Stretches) -> tuple[Stretches, np.ndarray]:
    """Deduplicate stretches. Return the first occurrences and the locations of later copies, whose windows all repeat."""
    words = stretches.rows.view(np.uint64)
    hashes = words @ hash_seeds(words.shape[1])
    text_order = _text_order_keys(stretches.places)
    order = np.argsort(hashes)
    bounds = run_offsets(hashes[order])
    sizes = np.diff(bounds)
    candidates = order[np.repeat(sizes > 1, sizes)]
    candidates = candidates[np.lexsort((text_order[candidates], hashes[candidates]))]
    earlier = candidates[:-1]
    later = candidates[1:]
    window_counts = stretches.places["windows"]
    is_duplicate = (window_counts[earlier] == window_counts[later]) & (
        words[earlier] == words[later]
    ).all(axis=1)
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[later[is_duplicate]] = False
    # Duplicate input rows are the same document, so they do not count as repeats of each other.
    repeats = later[is_duplicate & (text_order[later] > text_order[earlier])]
    return stretches.take(np.flatnonzero(keep_mask)), merge_locations(
        stretches.places.take(repeats)
    )


def _batch_stretches(
    chunks: Iterable[Stretches], batch_size: int
) -> Iterator[Stretches]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(buffered.places) for buffered in buffer) >= batch_size:
            yield Stretches.drained(buffer)
    if buffer:
        yield Stretches.drained(buffer)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. ``width`` must be at least 8."""
    chunks = sliding_uint64(data) * hash_seeds(1)[0]
    chunks ^= chunks >> 32
    count = len(data) - width + 1
    offsets = [*range(0, width - 8, 8), width - 8]
    hashes = np.zeros(count, np.uint64)
    for offset, seed in zip(offsets, hash_seeds(len(offsets))):
        hashes += chunks[offset : offset + count] * seed
    return hashes


@dataclass(frozen=True)
class Windows:
    """Groups sliding windows of ``length`` bytes by anchor and finds the repeated ones.

    ``crowded`` lists the hot anchors for each of the narrower anchor widths: those that occur in too
    many distinct contexts for one task. To limit skew, their windows are repartitioned by the next
    wider anchor. The widest anchor is the window itself, which has no surrounding context.
    """

    length: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def anchor_widths(self) -> tuple[int, ...]:
        return max(8, self.length // 32 * 8), max(8, self.length * 3 // 4), self.length

    def _cut(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        text_locations: np.ndarray,
        width: int,
    ) -> Iterator[Stretches]:
        """Split ``text_locations`` into stretches. ``starts`` gives the offset of each one's first window in ``data``."""
        row_bytes = -(-(2 * self.length - self.anchor_widths[0]) // 8) * 8
        masks = np.tri(row_bytes + 1, row_bytes, -1, np.uint8) * np.uint8(255)
        ends = starts + text_locations["windows"]
        bounds = np.concatenate([starts, ends])
        for base in range(0, len(data) - self.length + 1, _SCAN_BYTES):
            chunk = data[base : base + _SCAN_BYTES + self.length - 1]
            hashes = _rolling_hashes(chunk, width)
            # The low bits hold the substring's position, so ties resolve to the leftmost one.
            candidates = hashes & ~_POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchors = _sliding_minima(candidates, self.length - width + 1)
            is_run_start = run_start_mask(anchors)
            is_run_start[
                bounds[(bounds >= base) & (bounds < base + len(anchors))] - base
            ] = True
            offsets = np.flatnonzero(is_run_start)
            counts = np.diff(offsets, append=len(anchors))
            text_idx = np.searchsorted(starts, base + offsets, "right") - 1
            in_bounds = base + offsets < ends[text_idx]
            offsets = offsets[in_bounds]
            counts = counts[in_bounds]
            text_idx = text_idx[in_bounds]

            locations = text_locations.take(text_idx)
            locations["start"] += base + offsets - starts[text_idx]
            locations["windows"], locations["anchor"] = (
                counts,
                mix64(hashes[anchors[offsets] & _POSITION_BITS]) >> 32,
            )
            rows = sliding_window_view(
                np.concatenate([chunk, np.zeros(row_bytes, np.uint8)]), row_bytes
            )[offsets]
            yield Stretches(
                locations, rows & masks.take(counts + self.length - 1, axis=0)
            )

    def cut_texts(
        self, data: np.ndarray, bounds: np.ndarray, ids: np.ndarray, keys: np.ndarray
    ) -> Iterator[Stretches]:
        """Split texts into stretches that contain every window exactly once."""
        locations = np.zeros(len(ids), LOCATION_DTYPE)
        locations["doc_id"], locations["key"], locations["windows"] = (
            ids,
            keys,
            np.maximum(np.diff(bounds) - self.length + 1, 0),
        )
        return self._cut(data, bounds[:-1], locations, self.anchor_widths[0])

    def settle(
        self, chunks: Iterable[Stretches], batch_size: int, level: int = 0
    ) -> Iterator[tuple[int, Stretches, np.ndarray]]:
        """Deduplicate about ``batch_size`` stretches at a time, and re-split those with a hot anchor.

        Yields the anchor width index, the remaining stretches, and the locations of known repeats.
        """
        for stretches, repeats in map(folded, _batch_stretches(chunks, batch_size)):
            if level < len(self.crowded):
                is_hot = np.isin(stretches.places["anchor"], self.crowded[level])
                hot = stretches.take(np.flatnonzero(is_hot))
                stretches = stretches.take(np.flatnonzero(~is_hot))
                starts = np.arange(len(hot.places)) * hot.rows.shape[1]
                resplit = self._cut(
                    hot.rows.reshape(-1),
                    starts,
                    hot.places,
                    self.anchor_widths[level + 1],
                )
                yield from self.settle(resplit, batch_size, level + 1)
            yield level, stretches, repeats

    def repeats(self, stretches: Stretches) -> Iterator[np.ndarray]:
        """Yield the locations of windows that have an earlier occurrence within ``stretches``."""
        order = np.argsort(stretches.places["anchor"])
        sizes = np.diff(run_offsets(stretches.places["anchor"][order]))
        # Skip anchors with a single stretch: its windows contain the anchor at different offsets, so none repeats.
        order = order[np.repeat(sizes > 1, sizes)]
        bounds = offsets_from_sizes(sizes[sizes > 1])
        window_bounds = offsets_from_sizes(stretches.places["windows"][order])[bounds]
        for start, end in chunk_runs(window_bounds, _SORT_BYTES // self.length):
            yield from self._sorted_repeats(
                stretches.take(order[bounds[start] : bounds[end]])
            )

    def _sorted_repeats(self, stretches: Stretches) -> Iterator[np.ndarray]:
        counts = stretches.places["windows"]
        row_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = ranges(np.zeros(len(counts), np.int64), counts)
        _, text_order = np.unique(
            _text_order_keys(stretches.places)[row_idx] + offsets, return_index=True
        )
        row_idx = row_idx[text_order]
        offsets = offsets[text_order]
        data = stretches.rows.reshape(-1)
        positions = row_idx * stretches.rows.shape[1] + offsets
        # If there are too many suffixes for one sort, bucket them by a hash of their leading bytes first.
        num_buckets = 1 + len(positions) * self.length // (16 * _SORT_BYTES)
        bucket_ids = (
            mix64(sliding_uint64(data)[positions]) % num_buckets
            if num_buckets > 1
            else np.zeros(len(positions), np.uint8)
        )
        for bucket in range(num_buckets):
            members = np.flatnonzero(bucket_ids == bucket)
            factors = longest_previous_factors(
                sliding_window_view(data, self.length)[positions[members]]
            )
            matches = members[factors == self.length]
            runs = run_offsets(
                row_idx[matches], offsets[matches] - np.arange(len(matches))
            )
            locations = stretches.places.take(row_idx[matches[runs[:-1]]])
            locations["start"] += offsets[matches[runs[:-1]]]
            locations["windows"] = np.diff(runs)
            yield locations
