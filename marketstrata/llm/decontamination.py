"""Detect benchmark contamination in training texts.

Sliding windows sized to the benchmark items scan each text with a stride of one word. A window is a
candidate if its SimHash is close to an item's, and candidates are verified by weighted shingle
similarity. Items of similar length share a window size and are indexed at every valid window offset.

Texts are never shuffled. The benchmark is broadcast in bounded-size parts, with one scan per part.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketstrata.llm.arrays import offsets_from_sizes, ranges
from marketstrata.llm.corpus import (
    doc_id,
    apply_keep_decisions,
    materialise_text_scan,
    text_bytes,
    text_key,
)
from marketstrata.llm.simhash import HammingIndex, SimHashPrefixSums, ballots
from marketstrata.llm.texts import Batches, Lists, folded_words, shingles, slices
from marketstrata.operators.joins import broadcast_if_small, join_on_key, measure_bytes
from marketstrata.sources.scratch import materialize_as_parquet

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
# Items up to this multiple of a window size share that window size.
_WINDOW_SIZE_RATIO = 1.25
_WINDOW_BATCH_SIZE = 2**14
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching text windows to benchmark items.

    A candidate's 64-bit fingerprint must be within Hamming distance ``radius`` of an item's. Similarity
    is the weighted Dice coefficient: the weight of the shared shingles divided by the mean weight of
    window and item. Shingles are weighted by the byte length of their words to discount short, common words.
    ``part_bytes`` is the amount of benchmark text matched per scan and does not affect the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 10
    part_bytes: int = 2**20


def window_sizes(item_sizes: np.ndarray, min_size: int) -> np.ndarray:
    """Return the largest window size that fits each item, from a geometric sequence starting at ``min_size``."""
    size_buckets = [min_size]
    while size_buckets[-1] < item_sizes.max(initial=0):
        size_buckets.append(math.ceil(size_buckets[-1] * _WINDOW_SIZE_RATIO))
    return np.array(size_buckets)[
        np.searchsorted(size_buckets, item_sizes, "right") - 1
    ]


class _TokenisedTexts:
    """A batch of texts tokenised into words for fingerprinting and shingling."""

    def __init__(self, texts: pa.Array):
        words = folded_words(texts)
        self.hashes = words.hashes()
        self.lengths = words.lengths
        self.ballots = ballots(words, self.hashes.values)

    def weighted_shingles(
        self, starts: np.ndarray, sizes: np.ndarray, width: int
    ) -> Iterator[dict[int, int]]:
        """Yield a mapping of shingle hash to weight for each span. Spans must have at least ``width`` words."""
        hashes = shingles(
            Lists(self.hashes.values[ranges(starts, sizes)], offsets_from_sizes(sizes)),
            width,
        )
        shingle_starts = ranges(starts, hashes.sizes)
        weights = Lists(
            sum(self.lengths[shingle_starts + offset] for offset in range(width)),
            hashes.bounds,
        )
        return (
            dict(zip(hashes[span].tolist(), weights[span].tolist()))
            for span in range(len(hashes))
        )

    def fingerprints(self, sizes: list[int]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield batches of (window size, start position, fingerprints) for each window size in ``sizes``."""
        max_size = max(sizes)
        for batch_start in range(0, len(self.ballots), _WINDOW_BATCH_SIZE):
            prefix_sums = SimHashPrefixSums(
                self.ballots[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + max_size - 1
                ],
                max_size,
            )
            for size in sizes:
                yield size, batch_start, prefix_sums.fingerprints(size)[
                    :_WINDOW_BATCH_SIZE
                ]


class BenchmarkIndex:
    """Benchmark items, indexed by the fingerprints of their windows."""

    def __init__(self, texts: pa.Array, matching: MatchConfig):
        self._matching = matching
        self._items = _TokenisedTexts(texts)
        self._by_size = {}
        words = self._items.hashes
        eligible_items = np.flatnonzero(words.sizes >= matching.shingle_words)
        sizes = window_sizes(words.sizes[eligible_items], matching.shingle_words)
        for size in np.unique(sizes).tolist():
            items = eligible_items[sizes == size]
            bucket_texts = _TokenisedTexts(texts.take(items))
            window_counts = bucket_texts.hashes.sizes - size + 1
            fingerprints = np.concatenate(
                [batch for _, _, batch in bucket_texts.fingerprints([size])]
            )
            index = HammingIndex(
                fingerprints[ranges(bucket_texts.hashes.bounds[:-1], window_counts)],
                matching.radius,
            )
            self._by_size[size] = (
                index,
                np.repeat(items, window_counts),
                ranges(np.zeros_like(window_counts), window_counts),
            )

    def _candidates(self, texts: _TokenisedTexts) -> np.ndarray:
        """Return distinct candidate matches as (row, item, start, end), using word offsets."""
        candidates = [np.zeros((0, 4), np.int64)]
        bounds = texts.hashes.bounds
        for size, batch_start, fingerprints in texts.fingerprints(list(self._by_size)):
            index, items, offsets = self._by_size[size]
            windows, entries = index.near(fingerprints)
            if not len(windows):
                continue
            rows = np.searchsorted(bounds, batch_start + windows, "right") - 1
            starts = batch_start + windows - offsets[entries]
            ends = np.minimum(
                starts + self._items.hashes.sizes[items[entries]], bounds[rows + 1]
            )
            spans = np.column_stack(
                [rows, items[entries], np.maximum(starts, bounds[rows]), ends]
            )
            candidates.append(
                np.unique(
                    spans[batch_start + windows + size <= bounds[rows + 1]], axis=0
                )
            )
        return np.unique(np.concatenate(candidates), axis=0)

    def leaks(self, column: pa.Array) -> list[tuple[int, int, int, int, float]]:
        """Return (row, item, first word, word count, similarity) for the best verified match per text and item."""
        if not self._by_size:
            return []
        texts = _TokenisedTexts(column)
        best_matches = {}
        width = self._matching.shingle_words
        candidates = self._candidates(texts)
        item_words = self._items.hashes
        for batch_start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
            _, items, starts, ends = batch.T
            window_shingles = texts.weighted_shingles(starts, ends - starts, width)
            item_shingles = self._items.weighted_shingles(
                item_words.bounds[items], item_words.sizes[items], width
            )
            for (row, item, start, end), window_weights, item_weights in zip(
                batch.tolist(), window_shingles, item_shingles
            ):
                shared_weight = sum(
                    map(item_weights.get, item_weights.keys() & window_weights.keys())
                )
                similarity = (
                    2
                    * shared_weight
                    / (sum(item_weights.values()) + sum(window_weights.values()))
                )
                if (
                    similarity >= self._matching.min_similarity
                    and similarity > best_matches.get((row, item), (0,))[-1]
                ):
                    best_matches[row, item] = (
                        start - int(texts.hashes.bounds[row]),
                        end - start,
                        similarity,
                    )
        return [(*pair, *window) for pair, window in best_matches.items()]


def _search_batches(
    part: Broadcast, matching: MatchConfig, batches: Batches
) -> Batches:
    item_ids, item_texts = (column.combine_chunks() for column in part.value.columns)
    index = BenchmarkIndex(item_texts, matching)
    for batch in slices(batches):
        if leaks := index.leaks(batch["text"]):
            rows, items, *match_columns = map(pa.array, zip(*leaks))
            id_columns = (
                batch["doc_id"].take(rows),
                batch["key"].take(rows),
                item_ids.take(items),
            )
            yield pa.record_batch([*id_columns, *match_columns], _LEAKS_SCHEMA)


def _find_keyed_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("long"), text_bytes())
    num_parts = (
        1
        + (items.agg(F.sum(F.length("text") + 8)).first()[0] or 0)
        // matching.part_bytes
    )
    texts = docs.select(doc_id(), text_key().alias("key"), text_bytes())
    leaks_by_part = []
    for part_id in range(num_parts):
        part_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part_id
        ).distinct()
        part = docs.sparkSession.sparkContext.broadcast(part_items.toArrow())
        leaks = texts.mapInArrow(
            partial(_search_batches, part, matching), from_arrow_schema(_LEAKS_SCHEMA)
        )
        leaks_by_part.append(materialise_text_scan(leaks, "leaks"))
        part.destroy()
    return reduce(DataFrame.union, leaks_by_part)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match per text and benchmark item as (doc_id, item_id, first_word, n_words, similarity).

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Words are runs of letters and digits
    in any script, compared case-insensitively. Verbatim items are always found, and ties resolve to the
    first window. Null and empty texts never match, nor do items or texts shorter than a shingle. Long
    inputs are not truncated, and null ids are preserved. Duplicate items count once, while duplicate
    document rows are each reported. If either input is empty, the result is empty.
    """
    return _find_keyed_leaks(docs, benchmark, matching).drop("key")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and maximum ``similarity``."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    matches = (
        _find_keyed_leaks(docs, benchmark, matching)
        .groupBy("doc_id", "key")
        .agg(item_ids, F.max("similarity").alias("best"))
    )
    matches = materialize_as_parquet(matches, "contaminated")
    keyed_docs = docs.select(doc_id(), text_key().alias("key"))
    keyed_docs = join_on_key(
        keyed_docs,
        broadcast_if_small(matches, measure_bytes(matches)),
        ["doc_id", "key"],
        "left",
    )
    return keyed_docs.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, preserving all columns."""
    return apply_keep_decisions(
        docs,
        text_key(),
        _find_keyed_leaks(docs, benchmark, matching).withColumn("kept", F.lit(False)),
    )
