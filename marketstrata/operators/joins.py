"""Join helpers that handle skewed keys and unexpectedly large inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64
_STRIPE_ROWS = 128
_NUM_SALTS = 16
_FILTER_WORDS = 2**20


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates sizes from compressed files, so it can mistake a large side for a small one.
    """
    return rows.hint("merge")


def total_bytes(*columns: Column | str) -> Column:
    """Return an aggregate expression that estimates the in-memory broadcast size of ``columns``."""
    return F.zeroifnull(
        F.sum(_ROW_OVERHEAD_BYTES + F.octet_length(F.to_json(F.struct(*columns))))
    )


def measure_bytes(rows: DataFrame) -> int:
    """Compute the ``total_bytes`` of ``rows``. Triggers a Spark job."""
    return rows.agg(total_bytes(*rows.columns)).first()[0]


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``measured_bytes`` is within the limit, and a shuffle join otherwise."""
    return (
        F.broadcast(rows)
        if measured_bytes <= MAX_BROADCAST_BYTES
        else hint_shuffle_join(rows)
    )


def join_on_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping a single copy of the key columns from ``rows``.

    Also use this to join an aggregate back to its source rows. Adaptive execution splits a skewed key
    only if both sides come directly from a shuffle. A plain join would reuse the aggregate's
    partitioning and lose skew handling; a null-safe join shuffles on its own expressions.
    """
    key_aliases = {column: f"_other_{column}" for column in key}
    join_conditions = [F.equal_null(*names) for names in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join on ``key``, salting ``rows`` across tasks and replicating ``other`` for every salt value."""
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    replicated_df = other.withColumn("_salt", F.explode(F.lit(list(range(_NUM_SALTS)))))
    return salted_df.join(hint_shuffle_join(replicated_df), [key, "_salt"]).drop(
        "_salt"
    )


def filter_by_hashes(
    rows: DataFrame, target_hashes: DataFrame, hash_column: str
) -> DataFrame:
    """Keep the ``rows`` whose 64-bit ``hash_column`` appears in ``target_hashes``, which may be of any size.

    A fixed-size bitmap of the target hashes is broadcast to discard most non-matching rows
    before the shuffle.
    """
    word_index = F.pmod(F.shiftright(hash_column, 6), F.lit(_FILTER_WORDS))
    mask = F.expr(f"shiftleft(1L, int({hash_column} & 63))")
    bitmap = F.broadcast(
        target_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    candidates = rows.join(
        bitmap,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        "left_semi",
    )
    return candidates.join(
        hint_shuffle_join(target_hashes.select(hash_column).distinct()),
        hash_column,
        "left_semi",
    )


def split_by_keys(
    rows: DataFrame, target_keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``target_keys`` and the rest, without shuffling ``rows``.

    Uses a fixed-size broadcast Bloom filter with three bits per key. False positives in the first
    result increase as the filter fills, but rows with the same key always stay together. Matching is
    null-safe, and the key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*key)

    def build_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_FILTER_WORDS))
    mask = build_bit_mask(0).bitwiseOR(build_bit_mask(6)).bitwiseOR(build_bit_mask(12))
    bloom_filter = F.broadcast(
        target_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    joined_df = rows.join(bloom_filter, word_index == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(is_candidate).select(rows.columns), joined_df.where(
        ~is_candidate
    ).select(rows.columns)


def striped_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    size: str,
    stripe_rows: int = _STRIPE_ROWS,
) -> DataFrame:
    """Inner join on ``key``, salting each key in proportion to its size.

    The ``size`` column on both sides must hold the key's row count in ``left``.

    Adaptive execution detects skew from input size, so it misses keys with small input but huge
    fan-out. Each key's left rows are hashed into stripes of about ``stripe_rows`` rows, and its right
    rows are replicated to every stripe. Small keys are not replicated.
    """
    spark = left.sparkSession
    num_stripes = F.ceil(F.col(size) / stripe_rows)
    salted_df = left.withColumn(
        "_stripe", F.pmod(F.xxhash64(*left.columns), num_stripes)
    )
    replicated_df = right.withColumn(
        "_stripe", F.explode(F.sequence(F.lit(0), num_stripes - 1))
    ).drop(size)
    # An explicit partition count stops adaptive execution from coalescing the small stripes.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        salted_df.repartition(num_partitions, key, "_stripe")
        .join(hint_shuffle_join(replicated_df), [key, "_stripe"])
        .drop("_stripe")
    )
