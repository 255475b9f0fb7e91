"""Top-N selection, deduplication and filtering by key. Each task drops as many rows as it can before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.operators.joins import split_by_keys

_MAX_LISTED_KEYS = 100


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in the ``position`` column.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each task emits at
    most ``n`` rows per key, however many rows the key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(position, row_number).where(f"{position} <= {n:d}")


def deduplicate_by_precedence(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``precedence`` columns descending with nulls last.

    Other columns are dropped because their values would be nondeterministic on a tie.
    """
    return top_n_per_key(
        df, key_cols, [F.desc(column) for column in precedence], 1
    ).select(*key_cols, *precedence)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_listed: int = _MAX_LISTED_KEYS
) -> DataFrame:
    """Return the rows whose key appears in the single-column ``keys_df``.

    Up to ``max_listed`` keys become an ``isin`` filter, which lets the Parquet scan skip pages.
    Larger sets use a semi join, with most non-matching rows filtered out beforehand.
    """
    (key_col,) = keys_df.columns
    key_values = [key for (key,) in keys_df.limit(max_listed + 1).collect()]
    if len(key_values) <= max_listed:
        return df.where(F.col(key_col).isin(key_values))
    if df.select(key_col).dtypes == keys_df.dtypes:
        df, _ = split_by_keys(df, keys_df, [key_col])
    return df.join(keys_df, key_col, "left_semi")
