"""Exact substring deduplication using suffix arrays and longest previous factors.

The suffix array of a corpus does not fit on one machine. However, whether a suffix has an earlier
match of ``min_length`` bytes depends only on the suffixes with the same prefix. Suffixes are therefore
sharded by content (see ``stretches``), and each shard is sorted independently. An initial pass over
the corpus sizes the shards and finds the hot anchors that would cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import run_offsets
from marketstrata.llm.corpus import doc_id, text_bytes, text_key
from marketstrata.llm.stretches import (
    Stretches,
    Windows,
    folded,
    merge_locations,
    compress_locations,
    decompress_locations,
)
from marketstrata.llm.texts import Batches, as_bytes, slices
from marketstrata.operators.joins import broadcast_if_small
from marketstrata.sources.scratch import materialize_as_parquet

_MAX_HOT_ANCHORS = 1_000_000
# An anchor is only counted in batches where it occurs in at least this many distinct stretches.
_LOCAL_FREQUENCY_THRESHOLD = 4
_ALL_ANCHORS = -1
_SHARDS_PER_TASK = 3


@dataclass(frozen=True)
class ShardingConfig:
    """Shard size and hot anchor threshold, in stretches of under 200 bytes. Neither affects the result."""

    stretches_per_shard: int = 150_000
    crowded_above: int = 30_000


def _extract_stretches(
    windows: Windows, sharding: ShardingConfig, batches: Batches
) -> Iterator[tuple]:
    def split_texts() -> Iterator[Stretches]:
        for batch in slices(batches, 2**22):
            texts = as_bytes(batch["text"])
            ids = batch["doc_id"].to_numpy()
            keys = batch["key"].to_numpy()
            yield from windows.cut_texts(texts.values, texts.bounds, ids, keys)

    return windows.settle(split_texts(), sharding.stretches_per_shard)


def _count_anchors(
    windows: Windows, sharding: ShardingConfig, batches: Batches
) -> Batches:
    for level, stretches, _ in _extract_stretches(windows, sharding, batches):
        anchors, counts = np.unique(stretches.places["anchor"], return_counts=True)
        is_frequent = (counts >= _LOCAL_FREQUENCY_THRESHOLD) & (
            level == len(windows.crowded)
        )
        anchors = np.append(anchors[is_frequent], _ALL_ANCHORS)
        counts = np.append(counts[is_frequent], counts.sum())
        yield pa.record_batch({"anchor": anchors, "count": counts})


def _plan_windows(
    texts_df: DataFrame, min_length: int, sharding: ShardingConfig
) -> tuple[Windows, int]:
    """Return a window configuration that splits up hot anchors, and the estimated number of stretches."""
    windows = Windows(min_length)
    for _ in windows.anchor_widths[1:]:
        counts_df = texts_df.mapInArrow(
            partial(_count_anchors, windows, sharding), "anchor long, count long"
        )
        totals_df = counts_df.groupBy("anchor").agg(F.sum("count").alias("count"))
        hot_anchors_df = totals_df.where(F.col("count") > sharding.crowded_above)
        # Hot anchors beyond the limit each stay in a single shard, which is slower but still exact.
        top_anchors = (
            hot_anchors_df.orderBy(F.desc("count"), "anchor")
            .limit(_MAX_HOT_ANCHORS + 1)
            .toArrow()
        )
        anchors = top_anchors["anchor"].to_numpy()
        counts = top_anchors["count"].to_numpy()
        if len(anchors) <= 1:
            break
        windows = Windows(min_length, (*windows.crowded, anchors[1:].astype(np.uint32)))
    return windows, int(counts[:1].sum())


def _partition_stretches(
    windows: Windows, sharding: ShardingConfig, num_shards: int, batches: Batches
) -> Batches:
    """Emit one compressed record per shard and batch of stretches. Records with null text hold known repeats."""
    schema = pa.schema(
        {"shard": pa.int64(), "places": pa.binary(), "text": pa.binary()}
    )
    for _, stretches, repeats in _extract_stretches(windows, sharding, batches):
        shard_ids = stretches.places["anchor"] % num_shards
        order = np.argsort(shard_ids, kind="stable")
        indices_by_shard = np.split(order, run_offsets(shard_ids[order]))[1:-1]
        records = [
            (int(shard_ids[indices[0]]), *stretches.take(indices).packed())
            for indices in indices_by_shard
        ]
        if len(repeats):
            records.append(
                (int(repeats["key"][0]) % num_shards, compress_locations(repeats), None)
            )
        yield pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))


def _find_shard_repeats(
    windows: Windows, sharding: ShardingConfig, batches: Batches
) -> Iterator[np.ndarray]:
    buffer = []
    count = 0
    buffer_limit = 2 * sharding.stretches_per_shard
    for batch in batches:
        for location_blob, text_blob in zip(
            batch["places"].to_pylist(), batch["text"].to_pylist()
        ):
            if text_blob is None:
                yield decompress_locations(location_blob)
                continue
            buffer.append(Stretches.unpacked(location_blob, text_blob))
            count += len(buffer[-1].places)
            if count > buffer_limit:
                stretches, repeats = folded(Stretches.drained(buffer))
                buffer = [stretches]
                count = len(stretches.places)
                buffer_limit = max(buffer_limit, 2 * len(stretches.places))
                yield repeats
    if buffer:
        stretches, repeats = folded(Stretches.drained(buffer))
        yield merge_locations(np.concatenate([repeats, *windows.repeats(stretches)]))


def _find_repeated_ranges(
    texts_df: DataFrame, min_length: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the byte ranges covered by repeated windows as (doc_id, key, start, end). Ranges may overlap."""
    windows, stretch_count = _plan_windows(texts_df, min_length, sharding)
    min_tasks = 1 + stretch_count // (sharding.stretches_per_shard * _SHARDS_PER_TASK)
    num_tasks = max(min_tasks, texts_df.sparkSession.sparkContext.defaultParallelism)
    num_shards = num_tasks * _SHARDS_PER_TASK

    def find_shard_ranges(batches: Batches) -> Batches:
        for locations in _find_shard_repeats(windows, sharding, batches):
            ends = locations["start"] + locations["windows"] + (min_length - 1)
            yield pa.record_batch(
                {
                    **{name: locations[name] for name in ("doc_id", "key", "start")},
                    "end": ends,
                }
            )

    sharded_df = texts_df.mapInArrow(
        partial(_partition_stretches, windows, sharding, num_shards),
        "shard long, places binary, text binary",
    )
    # Shards are evenly sized, so assign them round-robin; hash partitioning would overload some tasks.
    partitioned_df = sharded_df.withColumn(
        "task", (F.col("shard") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("task", "shard").applyInArrow(
        find_shard_ranges, "doc_id long, key int, start int, end int"
    )


def _remove_ranges(batches: Batches) -> Batches:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in slices(batches, 2**22):
        removed_spans, kept_texts = [], []
        for text, packed_ranges in zip(
            batch["text"].to_pylist(), batch["ranges"].to_pylist()
        ):
            # Start offsets of alternating kept and removed spans.
            offsets = [0]
            for start, end in (
                divmod(packed_range, 2**32)
                for packed_range in sorted(packed_ranges or ())
            ):
                if len(offsets) > 1 and start <= offsets[-1]:
                    offsets[-1] = max(offsets[-1], end)
                else:
                    offsets += start, end
            offsets.append(len(text))
            removed_spans.append(list(zip(offsets[1::2], offsets[2::2])))
            kept_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": as_bytes(batch["text"]).sizes,
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(kept_texts, pa.binary()),
            }
        )


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_length: int = 100,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` (start, end) byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes (at least 8) that also starts
    earlier, in a text with a smaller id or in the same text. Matches may overlap, never cross texts, and
    are evaluated against the original input. A span can end mid-character, so ``kept`` is binary.

    Null, empty and short texts are unchanged, and long texts are processed in full. Duplicate rows are
    treated as one document and get the same result; different texts with the same id are ordered by hash.
    A text with a null id cannot be ordered, so it is left unchanged and excluded from matching. Empty
    input produces empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes.")
    texts_df = docs_df.select(
        doc_id(), F.shiftright(text_key(), 32).cast("int").alias("key"), text_bytes()
    )
    ranges_df = _find_repeated_ranges(
        texts_df.where("doc_id IS NOT NULL"), min_length, sharding
    )
    packed_range = F.col("start").cast("long") * 2**32 + F.col("end")
    ranges_by_text_df = ranges_df.groupBy("doc_id", "key").agg(
        F.collect_set(packed_range).alias("ranges")
    )
    ranges_df = materialize_as_parquet(
        ranges_by_text_df, "repeats", release_shuffles=True
    )
    estimated_bytes = (
        ranges_df.agg(F.sum(96 + 8 * F.size("ranges").cast("long"))).first()[0] or 0
    )
    joined_df = texts_df.join(
        broadcast_if_small(ranges_df, estimated_bytes), ["doc_id", "key"], "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return joined_df.mapInArrow(_remove_ranges, schema)
