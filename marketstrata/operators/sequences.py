"""Skew-tolerant operators over each key's time-ordered rows.

An ordered window would process a hot key in a single task. These operators split its timeline into
blocks of ``span`` timestamp units, process each block independently, and then merge across block
boundaries with a second window over one row per block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.epochs import floor_div
from marketstrata.operators.selection import deduplicate_by_precedence
from marketstrata.operators.skew import HOT_KEY_THRESHOLD, route_by_key_size
from marketstrata.sources.scratch import materialize


def consecutive_timestamps(
    df: DataFrame, key: str, timestamp_col: str, span: int
) -> DataFrame:
    """Pair each distinct timestamp of a key, except the first, with the ``previous`` one."""
    timestamps = (
        df.select(key, timestamp_col)
        .distinct()
        .withColumn("_block", floor_div(F.col(timestamp_col), span))
    )
    previous_in_block = F.lag(timestamp_col).over(
        Window.partitionBy(key, "_block").orderBy(timestamp_col)
    )
    previous_block_end = F.lag("_last").over(
        Window.partitionBy(key).orderBy(timestamp_col)
    )
    blocks = timestamps.groupBy(key, "_block").agg(
        F.min(timestamp_col).alias(timestamp_col), F.max(timestamp_col).alias("_last")
    )
    return (
        timestamps.select(key, timestamp_col, previous_in_block.alias("previous"))
        .unionByName(
            blocks.select(key, timestamp_col, previous_block_end.alias("previous"))
        )
        .where(F.col("previous").isNotNull())
    )


def collapse_value_runs(
    df: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
    span: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Collapse each key's history into runs of consecutive rows with equal ``value_cols``.

    Rows sharing a timestamp are deduplicated, keeping the greatest by ``value_cols``. Each run has a
    1-based ``run`` number, a ``length`` in distinct timestamps, a ``start``, and an ``end`` equal to
    the next run's start. Only keys with more than ``hot_key_threshold`` rows incur the overhead of
    being split into blocks.
    """

    def collapse_hot_keys(hot_df: DataFrame) -> DataFrame:
        blocked_df = deduplicate_by_precedence(
            hot_df, [*key, timestamp_col], value_cols
        ).withColumn("_block", floor_div(F.col(timestamp_col), span))
        return _merge_runs_across_blocks(
            materialize(_runs(blocked_df, [*key, "_block"], timestamp_col, value_cols)),
            key,
            value_cols,
        )

    return route_by_key_size(
        df,
        key,
        lambda regular_df: _runs(regular_df, key, timestamp_col, value_cols),
        collapse_hot_keys,
        hot_key_threshold,
    )


def _runs(
    df: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute each group's runs with a single sort: all windows reuse the first window's ordering."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(timestamp_col)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*value_cols)
    is_superseded = F.equal_null(
        timestamp_col,
        F.lead(timestamp_col).over(ordered_window.orderBy(timestamp_col, *value_cols)),
    )
    deduplicated_df = df.withColumn("_outranked", is_superseded).where("NOT _outranked")
    flagged_df = deduplicated_df.withColumns(
        {
            "_index": F.row_number().over(ordered_window),
            "_total": F.count("*").over(unbounded_window),
            "_changed": ~state.eqNullSafe(F.lag(state).over(ordered_window)),
        }
    )
    return flagged_df.where("_changed").select(
        *group_cols,
        F.row_number().over(ordered_window).alias("run"),
        *value_cols,
        (
            F.coalesce(F.lead("_index").over(ordered_window), F.col("_total") + 1)
            - F.col("_index")
        ).alias("length"),
        F.col(timestamp_col).alias("start"),
        F.lead(timestamp_col).over(ordered_window).alias("end"),
    )


def _merge_runs_across_blocks(
    block_runs: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Renumber the per-block runs and merge those that continue across a block boundary."""
    state = F.struct(*value_cols)
    block_window = Window.partitionBy(*key).orderBy("_block")
    blocks = block_runs.groupBy(*key, "_block").agg(
        F.min_by(state, "run").alias("_first"),
        F.max_by(state, "run").alias("_last"),
        F.count("*").alias("_runs"),
        F.min("start").alias("_start"),
    )
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(block_window))
    block_offsets = blocks.withColumn(
        "_new_runs", F.col("_runs") - continues_run.cast("int")
    ).select(
        *key,
        "_block",
        (F.sum("_new_runs").over(block_window) - F.col("_runs")).alias("_offset"),
        F.lead("_start").over(block_window).alias("_next_start"),
    )
    return (
        block_runs.join(block_offsets, [*key, "_block"])
        .groupBy(
            *key,
            (F.col("run") + F.col("_offset")).cast("int").alias("run"),
            *value_cols,
        )
        .agg(
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
            F.max_by(F.coalesce("end", "_next_start"), "start").alias("end"),
        )
    )
