"""Vectorized tokenization and shingling on the raw bytes of an Arrow batch."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketstrata.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_from_sizes,
    run_start_mask,
    sliding_uint64,
    mix64,
    run_ids_from_offsets,
    chunk_runs,
    ranges,
)

Batches = Iterator[pa.RecordBatch]

WHITESPACE = b" \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 2**19
_LONG_WORD_BYTES = 32
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list per text. The list for text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return run_ids_from_offsets(self.bounds)

    def take(self, indices: np.ndarray) -> "Lists":
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Lists(self.values[ranges(starts, sizes)], offsets_from_sizes(sizes))

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return the sorted distinct values of each list and their counts within that list."""
        sorted_values = self.values.copy()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            sorted_values[start:end].sort()
        is_run_start = run_start_mask(sorted_values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        starts = np.flatnonzero(is_run_start)
        return Lists(
            sorted_values[starts], np.searchsorted(starts, self.bounds)
        ), np.diff(starts, append=len(sorted_values))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with each list's bytes as one value."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )


def as_bytes(column: pa.Array) -> Lists:
    """Return a zero-copy view of a binary column's bytes. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries so that the binary columns of each slice total about ``target_bytes``."""
    for batch in batches:
        binary_columns = [
            column
            for column in batch.columns
            if column.type in (pa.binary(), pa.large_binary())
        ]
        row_bytes = sum(
            pc.binary_length(column).to_numpy().astype(np.int64)
            for column in binary_columns
        )
        for start, end in chunk_runs(offsets_from_sizes(row_bytes), target_bytes):
            yield batch.slice(start, end - start)


def lower_case(texts: Lists) -> Lists:
    """Lowercase ASCII letters only."""
    return Lists(
        texts.values + (texts.values - np.uint8(ord("A")) < 26) * np.uint8(32),
        texts.bounds,
    )


def range_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range."""
    chunks = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(hashes ^ (chunks[starts] & _LOW_BYTES.take(lengths, mode="clip")))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] & _LOW_BYTES.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index, start, length in zip(
        pending.tolist(), starts[pending].tolist(), lengths[pending].tolist()
    ):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of ``data``. ``bounds`` delimits the words of each text."""

    data: np.ndarray
    in_word: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each word."""
        return Lists(range_hashes(self.data, self.begins, self.lengths), self.bounds)

    def to_binary(self) -> pa.Array:
        return Lists(
            self.data[self.in_word], offsets_from_sizes(self.lengths)
        ).to_binary()


def split_words(column: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and tokenize into maximal runs of bytes that are not in ``separators``."""
    texts = lower_case(as_bytes(column))
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(texts.values.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word > continues_word[1:])
    return Words(
        texts.values,
        in_word,
        starts,
        inclusive_ends + 1 - starts,
        np.searchsorted(starts, texts.bounds),
    )


def folded_words(column: pa.Array) -> Words:
    """Case-fold and tokenize into runs of Unicode letters and digits. Invalid UTF-8 bytes act as separators."""
    casefolded = pa.array(
        [text.decode(errors="replace").casefold() for text in column.to_pylist()],
        pa.large_string(),
    )
    return split_words(
        pc.replace_substring_regex(casefolded, _OTHER_PUNCTUATION, " "), PUNCTUATION
    )


def shingles(words: Lists, width: int) -> Lists:
    """Hash every ``width`` consecutive words. A shorter text produces one shingle, and an empty text produces none."""
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    positions = ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    hashes = words.values[positions]
    for _ in range(1, width):
        positions += 1
        hashes *= GOLDEN_RATIO_64
        hashes += words.values.take(positions, mode="clip") * (positions < ends)
    return Lists(mix64(hashes), offsets_from_sizes(counts))
