"""Row numbering and ranking for groups that are too large for one task.

A window function sends a whole group to one task. These operators split the group into ordered
ranges (bands), number the rows within each band, and add the sizes of earlier bands as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.sources.scratch import materialize


def _rows_before(count_col: str, group_cols: Sequence[str], order_by: Column) -> Column:
    return F.sum(count_col).over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    ) - F.col(count_col)


def number_rows(df: DataFrame, key_col: str, position: str = "position") -> DataFrame:
    """Number all rows from 1, ordered by ``key_col``, which must be unique.

    The bands are Spark's range partitions. Their boundaries come from sampling, so they are
    materialized before being counted. Only one count per partition is collected to the driver.
    """
    sorted_df = (
        materialize(df).repartitionByRange(key_col).sortWithinPartitions(key_col)
    )
    banded_df = materialize(
        sorted_df.withColumns(
            {"_band": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, row_count = [], 0
    for band, first_id, size in sorted(
        banded_df.groupBy("_band").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets += [row_count + 1 - first_id] * (band + 1 - len(offsets))
        row_count += size
    offset = F.get(F.lit(offsets).cast("ARRAY<BIGINT>"), "_band")
    return banded_df.select(
        *df.columns, (F.col("_id") + offset).cast("int").alias(position)
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, band_width: float
) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``value_col``, plus ``group_size`` and ``group_total``.

    Ties share a rank and are aggregated before any window, so a task sees at most the distinct
    values in one ``band_width``, or one row per band. The group and value columns must not be null.
    """
    df = materialize(df)
    value_counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_ties"))
    value_counts = value_counts.withColumn(
        "_band", F.floor(F.col(value_col) / band_width)
    )
    bands = value_counts.groupBy(*group_cols, "_band").agg(
        F.sum("_ties").alias("_size"),
        F.sum(F.col("_ties") * F.col(value_col)).alias("_total"),
    )
    bands = bands.select(
        *group_cols,
        "_band",
        _rows_before("_size", group_cols, F.desc("_band")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*group_cols)).alias("group_size"),
        F.sum("_total").over(Window.partitionBy(*group_cols)).alias("group_total"),
    )
    rank = (
        F.col("_offset")
        + _rows_before("_ties", [*group_cols, "_band"], F.desc(value_col))
        + 1
    )
    ranks = value_counts.join(bands, [*group_cols, "_band"]).select(
        *group_cols, value_col, rank.alias("rank"), "group_size", "group_total"
    )
    return df.join(ranks, [*group_cols, value_col])
