"""SimHash fingerprints of sliding word windows, and an index for Hamming distance search."""

import numpy as np

from marketstrata.llm.arrays import offsets_from_sizes, ranges
from marketstrata.llm.texts import Words

_BLOCKS, _BLOCK_VALUES = 4, 2**16
# Short words are the most frequent in any language, so they get a third of the weight of longer words.
_SHORT_WORD_BYTES = 3
# A word's weighted vote on a bit, indexed by [is long word, hash bit]. Votes are centred on 1.5.
_VOTES = np.array([[1, 2], [0, 3]], np.uint8)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def ballots(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return each word's vote table indices: its eight hash bytes, offset by 256 for long words."""
    return (
        hashes.view(np.uint8).reshape(-1, 8)
        + ((words.lengths > _SHORT_WORD_BYTES) * np.uint16(256))[:, None]
    )


class SimHashPrefixSums:
    """Prefix sums of word votes, which give the fingerprint of any window with one subtraction."""

    def __init__(self, vote_indices: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(3 * max_window_size)
        # Several sums are packed into each uint64. They overflow across lanes, but their differences stay correct.
        table = (
            _VOTES[:, _BITS_OF_BYTE]
            .reshape(512, 8)
            .astype(self._lane, order="C")
            .view(np.uint64)
        )
        self._sums = np.zeros((len(vote_indices) + 1, 8 * table.shape[1]), np.uint64)
        np.cumsum(
            table.take(vote_indices, axis=0).reshape(self._sums[1:].shape),
            axis=0,
            out=self._sums[1:],
        )

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of each sliding window of ``window_size`` words."""
        votes = (self._sums[window_size:] - self._sums[:-window_size]).view(self._lane)
        return np.packbits(votes.reshape(-1) > 3 * window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query, by multi-index hashing.

    Fingerprints are split into four blocks. A matching pair differs by at most a quarter of the radius
    in at least one block, so each fingerprint is indexed under all block values within that distance
    (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block_idx, block in enumerate(
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
        ):
            # If every block exceeded its threshold, the total distance would exceed the radius.
            flip_masks = values[
                np.bitwise_count(values).astype(int) <= (radius - block_idx) // _BLOCKS
            ]
            bucket_keys = (block[:, None] ^ flip_masks).reshape(-1)
            counts = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(bucket_keys, kind="stable") // max(len(flip_masks), 1)
            self._tables.append(
                (
                    counts > 0,
                    offsets_from_sizes(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matches. A pair may appear once per block."""
        pairs = []
        for block, (has_entries, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, _BLOCKS).T, self._tables
        ):
            query_idx = np.flatnonzero(has_entries.take(block))
            bucket_keys = block.take(query_idx).astype(np.intp)
            starts = offsets.take(bucket_keys)
            counts = offsets.take(bucket_keys + 1) - starts
            query_idx = np.repeat(query_idx, counts)
            fingerprint_idx = entries.take(ranges(starts, counts))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(fingerprint_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append((query_idx[matches], fingerprint_idx[matches]))
        query_idx, fingerprint_idx = map(np.concatenate, zip(*pairs))
        return query_idx, fingerprint_idx
