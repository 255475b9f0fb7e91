"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Collapse documents with identical shingle sets into a single node.
2. Bucket nodes whose sketches match on a band. Verify each node against its bucket's leader, which
   resolves a duplicate cluster of any size with one comparison per member.
3. Split buckets whose followers still span multiple components into bounded-size tiles (block
   pairs), and compare sets from different components exhaustively within each tile. This avoids
   capping buckets or losing edges. Hot buckets are first pruned of members with too little overlap
   to match any other member, such as pages that only share boilerplate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.corpus import (
    doc_id,
    apply_keep_decisions,
    with_unique_id,
    materialise_text_scan,
    text_bytes,
    text_key,
)
from marketstrata.llm.sketches import (
    are_similar,
    band_keys,
    fast_sketches,
    find_spanning_edges,
    connected_components,
    intersection_size,
)
from marketstrata.llm.texts import Batches, Lists, shingles, slices, split_words
from marketstrata.operators.graph import find_component_roots
from marketstrata.operators.joins import (
    broadcast_if_small,
    join_on_key,
    hint_shuffle_join,
)
from marketstrata.sources.scratch import materialize_as_parquet

_EDGE_SCHEMA = "node long, other long"
_LINKS_PER_TASK = 1_000_000
_HOT_BUCKET_THRESHOLD_BLOCKS = 3
# Estimated size of a row with up to three numeric columns in a broadcast hash table.
_NARROW_ROW_BYTES = 96


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no bucket with probability approximately
    ``(1 - s ** band_size) ** bands``: by default 3e-6 at s = 0.8, and far lower above that.
    ``tile_shingles`` bounds the work per comparison task and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5
    tile_shingles: int = 400_000

    def sets(self, texts: pa.Array) -> Lists:
        return shingles(split_words(texts).hashes(), self.shingle_words).counted()[0]


def _sketch_batches(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slices(batches, 2**21):
        shingle_sets = config.sets(batch["text"])
        bucket_keys = band_keys(
            fast_sketches(shingle_sets, config.bands * config.band_size), config.bands
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": shingle_sets.sizes,
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingle_sets[i])
                        for i in range(len(shingle_sets))
                    ],
                    pa.binary(),
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * config.bands,
                    bucket_keys.reshape(-1),
                ),
            }
        )


def _verify_pairs(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slices(batches, 2**21):
        texts = pa.concat_arrays(
            [batch["text"], batch["other_text"]]
        ).dictionary_encode()
        shingle_sets, (left_idx, right_idx) = config.sets(
            texts.dictionary
        ), texts.indices.to_numpy().reshape(2, -1)
        overlaps = np.array(
            [
                intersection_size(shingle_sets[i], shingle_sets[j])
                for i, j in zip(left_idx, right_idx)
            ]
        )
        is_similar = are_similar(
            overlaps,
            shingle_sets.sizes[left_idx] + shingle_sets.sizes[right_idx],
            config.percent,
        )
        yield batch.select(["node", "other"]).filter(is_similar)


def _verify_tile(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    shingle_sets = config.sets(tile["text"].combine_chunks())
    edges = np.array(
        find_spanning_edges(shingle_sets, tile["root"].to_numpy(), config.percent),
        np.int64,
    ).reshape(-1, 2)
    return pa.table(
        {
            "node": tile["node"].take(edges[:, 0]),
            "other": tile["node"].take(edges[:, 1]),
        }
    )


def _explode_shingles(config: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slices(batches):
        shingle_sets = config.sets(batch["text"])
        exploded = batch.drop_columns("text").take(shingle_sets.owners)
        yield exploded.append_column(
            "shingle", pa.array(shingle_sets.values.view(np.int64))
        )


def _contract_edges(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        nodes, roots = connected_components(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _as_join_side(rows: DataFrame) -> DataFrame:
    """Prepare a narrow, materialized DataFrame for a join, broadcasting it if it is small enough."""
    return broadcast_if_small(rows, rows.count() * _NARROW_ROW_BYTES)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its ``root``, the minimum node in its connected component.

    Each task first contracts a bounded partition of the edges. If there are multiple partitions,
    their results are merged using joins.
    """
    num_partitions = 1 + edges.count() // _LINKS_PER_TASK
    contracted = materialize_as_parquet(
        edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        ),
        "components",
    )
    return (
        contracted
        if num_partitions == 1
        else find_component_roots(contracted, "node", "root")
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(_as_join_side(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _get_bucket_followers(nodes: DataFrame) -> DataFrame:
    """Return (bucket, node, leader) for every bucket member except the leader, the bucket's minimum node."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    leaders = materialize_as_parquet(shared_buckets.drop("size"), "leaders")
    return members.join(_as_join_side(leaders), "bucket").where(
        F.col("node") != F.col("leader")
    )


def _verify_leader_edges(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    text_pairs = pairs.join(hint_shuffle_join(texts), "node").join(
        hint_shuffle_join(texts.toDF("other", "other_text")), "other"
    )
    return text_pairs.mapInArrow(partial(_verify_pairs, config), _EDGE_SCHEMA)


def _block_pair_key(block: Column, other: Column) -> Column:
    return F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high")
    )


def _get_unresolved_followers(
    followers: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return followers in multi-component buckets, with block counts for the largest component and for the rest."""
    followers = followers.select("bucket", "node", "root", "n_shingles")
    component_weights = followers.groupBy("bucket", "root").agg(
        F.sum("n_shingles").alias("weight")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main_root"),
        F.ceil(F.max("weight") / config.tile_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / config.tile_shingles).alias(
            "other_blocks"
        ),
    )
    return materialize_as_parquet(
        join_on_key(
            followers,
            hint_shuffle_join(bucket_stats.where("other_blocks > 0")),
            ["bucket"],
        ),
        "unsettled",
    )


def _merge_group_buckets(unsettled: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge each component's major buckets into a single bucket, preserving all members.

    A component collides with the same few outside nodes in many bands, which would shuffle its texts
    once per bucket. Only buckets holding a significant fraction of the component are merged, which
    bounds their number.
    """
    main_counts = unsettled.where("root = main_root").groupBy("bucket", "root").count()
    totals = main_counts.groupBy("root").agg(F.sum("count").alias("total"))
    is_major_bucket = F.col("count") * 4 * config.bands >= F.col("total")
    bucket_flags = join_on_key(main_counts, hint_shuffle_join(totals), ["root"]).select(
        "bucket", is_major_bucket.alias("is_chief")
    )
    merged_bucket = F.expr(
        "if(is_chief AND other_blocks = 1, main_root, bucket) AS bucket"
    )
    return (
        join_on_key(unsettled, hint_shuffle_join(bucket_flags), ["bucket"])
        .select(merged_bucket, "node", "root", "n_shingles")
        .distinct()
    )


def _find_prunable_nodes(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return nodes with too many shingles exclusive to their component to match any other component in ``members``."""
    nodes = (
        members.select("node", "root", "n_shingles")
        .distinct()
        .join(hint_shuffle_join(texts), "node")
    )
    node_shingles = nodes.mapInArrow(
        partial(_explode_shingles, config),
        "node long, root long, n_shingles long, shingle long",
    )
    exclusive_shingles = (
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(root) = max(root) AS is_own"))
        .where("is_own")
    )
    counts = (
        join_on_key(
            node_shingles,
            hint_shuffle_join(exclusive_shingles),
            ["shingle"],
            "left_semi",
        )
        .groupBy("node", "n_shingles")
        .count()
    )
    return counts.where(
        100 * F.col("count") > (100 - config.percent) * F.col("n_shingles")
    ).select("node")


def _tiles(unsettled: DataFrame) -> DataFrame:
    """Assign ``tiles`` to each member so that any two members of a bucket with different roots share a tile.

    A bucket's largest component is hash-partitioned into blocks -1, -2, ... and its other members
    into blocks 0, 1, ... A tile is a pair of blocks, at most one of them from the largest component.
    """
    in_main_component = F.col("root") == F.col("main_root")
    node_hash = F.xxhash64("node")
    block = F.when(in_main_component, -1 - F.pmod(node_hash, "main_blocks")).otherwise(
        F.pmod(node_hash, "other_blocks")
    )
    paired_blocks = F.sequence(
        F.when(in_main_component, 0).otherwise(-F.col("main_blocks")),
        F.col("other_blocks") - 1,
    )
    tiles = F.transform(
        paired_blocks, lambda paired_block: _block_pair_key(block, paired_block)
    )
    return unsettled.select("node", "root", "bucket", tiles.alias("tiles"))


def _verify_block_pair_edges(
    followers: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    unresolved = _get_unresolved_followers(
        _merge_group_buckets(_get_unresolved_followers(followers, config), config),
        config,
    )
    is_hot_bucket = F.col("other_blocks") > _HOT_BUCKET_THRESHOLD_BLOCKS
    if not (hot_members := unresolved.where(is_hot_bucket)).isEmpty():
        candidates = hot_members.join(
            hint_shuffle_join(_find_prunable_nodes(hot_members, texts, config)),
            "node",
            "left_anti",
        )
        unresolved = unresolved.where(~is_hot_bucket).unionByName(
            _get_unresolved_followers(candidates, config)
        )
    tile_assignments = _tiles(unresolved).join(hint_shuffle_join(texts), "node")
    tiles = tile_assignments.select(
        "node", "root", "text", "bucket", F.inline("tiles")
    ).groupBy("bucket", "low", "high")
    return tiles.applyInArrow(lambda tile: _verify_tile(config, tile), _EDGE_SCHEMA)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's doc_id, key, n_shingles, unique ``row`` id, and the ``first`` (doc_id, row) of its component."""
    texts = docs.select(doc_id(), text_key().alias("key"), text_bytes())
    schema = (
        "doc_id long, key long, n_shingles long, digest binary, buckets array<long>"
    )
    rows = with_unique_id(
        texts.mapInArrow(partial(_sketch_batches, config), schema), "row", "sketches"
    )
    non_empty = rows.where("n_shingles > 0")
    duplicate_sets = (
        non_empty.groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("size"))
        .where("size > 1")
    )
    rows = rows.join(
        _as_join_side(materialize_as_parquet(duplicate_sets.drop("size"), "same-sets")),
        "digest",
        "left",
    )
    rows = rows.withColumn("node", F.coalesce("node", "row"))
    nodes = rows.where("node = row AND n_shingles > 0")

    followers = materialize_as_parquet(_get_bucket_followers(nodes), "followers")
    candidate_pairs = materialize_as_parquet(
        followers.select("node", F.col("leader").alias("other")).distinct(), "pairs"
    )
    candidate_ids = candidate_pairs.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidates = materialize_as_parquet(
        nodes.drop("digest", "buckets", "row").join(
            hint_shuffle_join(candidate_ids), "node", "left_semi"
        ),
        "nodes",
    )
    texts = join_on_key(
        texts, _as_join_side(candidates.drop("n_shingles")), ["doc_id", "key"]
    )
    texts = materialize_as_parquet(
        texts.groupBy("node").agg(F.first("text").alias("text")), "candidate-texts"
    )

    roots = _find_component_roots(
        materialise_text_scan(
            _verify_leader_edges(candidate_pairs, texts, config), "links"
        )
    )
    followers = _with_root(followers, roots).join(
        _as_join_side(candidates.select("node", "n_shingles")), "node"
    )
    roots = _find_component_roots(
        materialize_as_parquet(
            _verify_block_pair_edges(followers, texts, config), "links"
        ).union(roots)
    )

    rows = _with_root(rows, roots).select("doc_id", "key", "n_shingles", "row", "root")
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    return join_on_key(
        rows, hint_shuffle_join(rows.groupBy("root").agg(representative)), ["root"]
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its duplicate cluster.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than the shingle size yields one shingle; a null or blank text yields none
    and matches nothing. Texts are never truncated. Rows with the same id are treated as separate
    documents, and ``component_id`` is null only if every id in the component is null. Empty input
    returns an empty DataFrame.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, the one with the minimum id, with all its columns."""
    decisions = _assign_components(docs, config).withColumn(
        "kept", F.col("row") == F.col("first.row")
    )
    return apply_keep_decisions(docs, text_key(), decisions)
