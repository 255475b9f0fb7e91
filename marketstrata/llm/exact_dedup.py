"""Skew-aware exact deduplication that avoids shuffling the most duplicated texts. Uses only built-in functions.

A Misra-Gries summary identifies candidate heavy-hitter digests, which are then counted exactly. The
canonical rows of confirmed heavy hitters are broadcast, so their duplicates are resolved map-side.
All other digests go through a regular aggregation and shuffle join.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.llm.corpus import (
    doc_id,
    apply_keep_decisions,
    with_unique_id,
    text_or_empty,
)
from marketstrata.operators.joins import join_on_key, hint_shuffle_join
from marketstrata.sources.scratch import materialize_as_parquet

NUM_COUNTERS = 1024
_SUMMARIES_PER_MERGE = 256


def text_digest() -> Column:
    """Return the SHA-256 digest of the text after lowercasing ASCII letters only."""
    text = text_or_empty()
    # `lower` is much faster than `translate` and gives the same result on ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(F.when(is_ascii, F.lower(text)).otherwise(translated), 256))


def _summarise(counts: DataFrame, counters: int) -> DataFrame:
    """Build a Misra-Gries summary per ``part`` by subtracting the largest count outside the top ``counters``."""
    totals = counts.groupBy("part", "item").agg(F.sum("count").alias("count"))
    part_window = Window.partitionBy("part")
    ranked = totals.withColumn(
        "rank", F.row_number().over(part_window.orderBy(F.desc("count"), "item"))
    )
    decrement = F.max(
        F.when(F.col("rank") > counters, F.col("count")).otherwise(0)
    ).over(part_window)
    decremented = ranked.where(F.col("rank") <= counters + 1).withColumn(
        "count", F.col("count") - decrement
    )
    return decremented.where("count > 0").drop("rank")


def misra_gries(
    df: DataFrame, item: Column, counters: int, fan_in: int = _SUMMARIES_PER_MERGE
) -> DataFrame:
    """Return up to ``counters`` (item, count) rows, including every item with frequency above 1 / (counters + 1).

    Each partition is summarised, and the summaries are merged in a tree (Agarwal et al., "Mergeable
    Summaries", 2012). Counts are underestimated by at most 1 / (counters + 1) of the total row count.
    """
    unit_counts = df.select(
        F.spark_partition_id().alias("part"),
        item.alias("item"),
        F.lit(1).alias("count"),
    )
    summaries = _summarise(unit_counts, counters)
    max_partition_id = unit_counts.agg(F.max("part")).first()[0]
    while max_partition_id:
        summaries = _summarise(
            summaries.withColumn("part", F.floor(F.col("part") / fan_in)), counters
        )
        max_partition_id //= fan_in
    return summaries.drop("part")


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    canonical_row = F.max(F.struct("doc_id", "row")).alias("winner")
    return digests.groupBy("digest").agg(
        canonical_row, F.count("*").alias("group_size")
    )


def _split_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the canonical rows of up to ``counters`` heavy hitters, all heavy-hitter rows, and all other rows."""
    digests = with_unique_id(
        docs.select(doc_id(), text_digest().alias("digest")), "row", "digests"
    )
    hash_key = F.xxhash64("digest")
    candidates = digests.join(
        F.broadcast(misra_gries(digests, hash_key, counters)),
        hash_key == F.col("item"),
        "left_semi",
    )
    is_frequent = F.col("group_size") > max(1, digests.count() // (counters + 1))
    heavy_hitters = F.broadcast(
        materialize_as_parquet(
            _select_canonical_rows(candidates).where(is_frequent), "frequent-digests"
        )
    )
    rare_rows = digests.join(heavy_hitters, "digest", "left_anti")
    return (
        heavy_hitters,
        digests.join(heavy_hitters, "digest"),
        join_on_key(
            rare_rows, hint_shuffle_join(_select_canonical_rows(rare_rows)), ["digest"]
        ),
    )


def _is_canonical() -> Column:
    return (F.col("row") == F.col("winner.row")).alias("kept")


def flag_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return each row's ``doc_id``, canonical ``keep_id``, ``group_size``, ``kept`` flag and binary ``digest``.

    Texts are compared after ASCII lowercasing; null and empty texts form one group. Exactly one row
    per group is kept: the one with the largest id, with null ids ranked lowest. This also holds for
    identical rows. Texts are hashed without truncation. Empty input produces an empty result.
    """
    _, frequent_rows, rare_rows = _split_heavy_hitters(docs, counters)
    keep_id = F.col("winner.doc_id").alias("keep_id")
    return frequent_rows.unionByName(rare_rows).select(
        "doc_id", keep_id, "group_size", _is_canonical(), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return the rows that ``flag_exact_duplicates`` marks as kept, preserving all columns.

    Duplicates of heavy hitters are dropped map-side and never shuffled.
    """
    heavy_hitters, frequent_rows, rare_rows = _split_heavy_hitters(docs, counters)
    has_canonical_id = F.equal_null("doc_id", "winner.doc_id")
    keyed_docs = docs.select(
        doc_id(), text_digest().alias("digest"), F.struct("*").alias("document")
    )
    keyed_docs = keyed_docs.join(heavy_hitters, "digest", "left").where(
        F.col("winner").isNull() | has_canonical_id
    )
    remaining = frequent_rows.where(has_canonical_id).unionByName(rare_rows)
    decisions = remaining.select(
        "doc_id", F.col("digest").alias("key"), _is_canonical()
    )
    return apply_keep_decisions(
        keyed_docs.select("doc_id", "digest", "document"), F.col("digest"), decisions
    ).select("document.*")
