"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalized. Underfull bins become items at the next tree level and
are repacked with those of other groups until one group remains. Only item ids and lengths are
shuffled during packing; token ids are joined back at the end.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.corpus import with_unique_id
from marketstrata.llm.tokens import SEQUENCE_LENGTH
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.sources.scratch import materialize_as_parquet

_PLACEMENT_SCHEMA = "item long, bin long, offset long, group long, open_length long"


@dataclass(frozen=True)
class PackingTreeConfig:
    """Task size, fan-in and fill threshold for hierarchical bin packing.

    Each task packs about ``group_items`` items, and ``fan_in`` groups pass their open bins to one
    parent. A bin stays open if its fill ratio is below ``nearly_full`` and it is among the emptiest
    in its group. The number of open bins is capped to keep the parent within its size limit.
    """

    group_items: int = 65_536
    fan_in: int = 16
    nearly_full: float = 0.99


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin that can hold it.

    Return each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    # Bit r of `free_space_mask` is set while some bin has a remaining capacity of exactly r.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def _pack_group(group: pa.Table, capacity: int, config: PackingTreeConfig) -> pa.Table:
    """Pack one group. Each bin takes the id of its first item, whose row holds ``open_length`` if the bin stays open."""
    group = group.sort_by("item")
    items = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    if not ((lengths >= 0) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece needs a length from 0 to {capacity}.")
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    bin_lengths = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_lengths > 0) & (bin_lengths < config.nearly_full * capacity)
    )
    is_closed = np.ones(len(items), bool)
    is_closed[
        underfull[
            np.argsort(bin_lengths[underfull], kind="stable")[
                : config.group_items // config.fan_in
            ]
        ]
    ] = False
    placements = {"item": items, "bin": items[bin_ids], "offset": offsets}
    return pa.table(
        {
            **placements,
            "group": group["group"],
            "open_length": pa.array(bin_lengths, mask=is_closed),
        }
    )


def _assign_bins(
    items: DataFrame, num_groups: int, capacity: int, config: PackingTreeConfig
) -> DataFrame:
    """Return the final (item, bin, offset) for (item, length, group) rows with group ids below ``num_groups``."""
    packed = items.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, config), _PLACEMENT_SCHEMA
    )
    placements = materialize_as_parquet(packed, "placements")
    if num_groups == 1:
        return placements.select("item", "bin", "offset")
    parent_group = F.floor(F.col("group") / config.fan_in)
    open_bins = (
        placements.where("open_length IS NOT NULL")
        .select("bin", "open_length", parent_group)
        .toDF(*items.columns)
    )
    parent_placements = _assign_bins(
        open_bins, -(-num_groups // config.fan_in), capacity, config
    ).toDF("bin", "outer", "shift")
    joined = placements.join(hint_shuffle_join(parent_placements), "bin", "left")
    return joined.selectExpr(
        "item", "coalesce(outer, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: PackingTreeConfig = PackingTreeConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length`` column.

    Each sequence holds at most ``capacity`` tokens, contiguous from offset 0. Every row, including
    duplicates, is placed exactly once, and ties in length are broken by row order. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Empty input
    returns an empty DataFrame.
    """
    fields = F.struct("*").alias("fields")
    rows = with_unique_id(
        pieces.drop("sequence_id", "offset").select(fields), "item", "pieces"
    )
    num_groups = 1 + rows.count() // config.group_items
    length = F.col("fields.length").cast("long")
    group = F.pmod(F.xxhash64("item"), F.lit(num_groups))
    placements = _assign_bins(
        rows.select("item", length.alias("length"), group.alias("group")),
        num_groups,
        capacity,
        config,
    )
    return rows.join(hint_shuffle_join(placements), "item").select(
        "fields.*", F.col("bin").alias("sequence_id"), "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows of ``sequence_id``, concatenated token ``ids`` and ordered ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    pieces = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))
