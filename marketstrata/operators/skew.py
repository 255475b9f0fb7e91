"""Skew handling: process hot keys with a separate plan, so normal keys avoid its overhead."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import broadcast_if_small, join_on_key, measure_bytes
from marketstrata.sources.scratch import materialize

# A key with more rows than this is a hot key: no single task should receive all of its rows.
HOT_KEY_THRESHOLD = 50_000

Transform = Callable[[DataFrame], DataFrame]


def route_by_key_size(
    df: DataFrame,
    key_cols: Sequence[str],
    normal_transform: Transform,
    hot_transform: Transform,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``hot_transform`` to keys with more than ``hot_key_threshold`` rows and ``normal_transform`` to the rest.

    Each row goes through exactly one transform. Only ``normal_transform`` may shuffle all of a
    key's rows into one partition.
    """
    hot_keys = materialize(
        df.groupBy(*key_cols)
        .count()
        .where(F.col("count") > hot_key_threshold)
        .drop("count")
    )
    measured_bytes = measure_bytes(hot_keys)
    if not measured_bytes:
        return normal_transform(df)
    hot_keys = broadcast_if_small(hot_keys, measured_bytes)
    normal_df, hot_df = (
        join_on_key(df, hot_keys, key_cols, how) for how in ("left_anti", "left_semi")
    )
    return normal_transform(normal_df).unionByName(hot_transform(hot_df))


def distinct_counts(
    df: DataFrame,
    key_cols: Sequence[str],
    expressions: Mapping[str, Column],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each key's row ``count`` and the exact number of distinct non-null values of each expression.

    ``count_distinct`` distributes a hot key across tasks, but shuffles every row once per expression.
    Normal keys have few values, so they use ``collect_set`` instead.
    """

    def aggregate_counts(
        count_fn: Callable[[Column], Column], subset_df: DataFrame
    ) -> DataFrame:
        counts = (
            count_fn(expression).cast("long").alias(name)
            for name, expression in expressions.items()
        )
        return subset_df.groupBy(*key_cols).agg(F.count("*").alias("count"), *counts)

    count_with_sets = partial(
        aggregate_counts, lambda expression: F.size(F.collect_set(expression))
    )
    return route_by_key_size(
        df,
        key_cols,
        count_with_sets,
        partial(aggregate_counts, F.count_distinct),
        hot_key_threshold,
    )
