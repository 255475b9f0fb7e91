"""Compute and apply row-level changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.operators.joins import join_on_key, hint_shuffle_join


def _pack_values(df: DataFrame, key: Sequence[str], side: str) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in key))
    return df.select(*key, values).toDF(*(f"{side}_{column}" for column in key), side)


def compare_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key in either snapshot, with non-key columns in ``old`` and ``new`` structs.

    ``change`` is ``insert``, ``delete``, ``update`` (if any of ``compare_columns`` differs) or ``keep``.
    Both key and value comparisons are null-safe.
    """
    old_values, new_values = (
        F.struct(*(f"{side}.{column}" for column in compare_columns))
        for side in ("old", "new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(old_values.eqNullSafe(new_values), "keep")
        .otherwise("update")
    )
    key_aliases = {column: (f"old_{column}", f"new_{column}") for column in key}
    join_conditions = [F.equal_null(*names) for names in key_aliases.values()]
    joined_df = _pack_values(old_df, key, "old").join(
        _pack_values(new_df, key, "new"), join_conditions, "full"
    )
    coalesced_keys = (
        F.coalesce(*names).alias(column) for column, names in key_aliases.items()
    )
    return joined_df.select(*coalesced_keys, change_type.alias("change"), "old", "new")


def get_changed_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return only the inserts, updates and deletes from ``compare_snapshots``."""
    return compare_snapshots(old_df, new_df, key, compare_columns).where(
        F.col("change") != "keep"
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the inserts, updates and deletes from ``get_changed_rows`` to ``df``."""
    unchanged_df = join_on_key(
        df, hint_shuffle_join(changes.select(*key)), key, "left_anti"
    )
    return unchanged_df.unionByName(
        changes.where(F.col("change") != "delete").select(*key, "new.*")
    )
