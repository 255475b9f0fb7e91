"""Exponential moving averages (EMAs) computed with window functions, entirely in the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block. Small enough that the largest weight stays far from overflow for any span above 1.
_BLOCK = 256


def with_exponential_averages(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    spans: Mapping[str, int],
    block_size: int = _BLOCK,
) -> DataFrame:
    """Add one EMA column per entry in ``spans``, seeded with each key's first value.

    With w = 2 / (span + 1) and d = 1 - w, the recurrence a[i] = w x[i] + d a[i-1] unrolls to
    d^i times a running sum of w x[j] / d^j. The powers would overflow on a long history, so the
    sum restarts every ``block_size`` rows and the decayed final values of earlier blocks are added back.
    """
    window = Window.partitionBy(key_col).orderBy(order_col)
    block_window = (
        Window.partitionBy(key_col, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    index = F.col("_index")
    offset = F.col("_index") % block_size
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}

    def sum_current_block(decay: float) -> Column:
        weight = F.when(index == 0, 1.0).otherwise(1 - decay)
        return F.pow(decay, offset) * F.sum(
            weight * F.col(value_col) * F.pow(decay, -offset)
        ).over(block_window)

    def sum_previous_blocks(name: str, decay: float) -> Column:
        block_totals = F.collect_list(
            F.when(offset == block_size - 1, F.col(name))
        ).over(preceding_window)
        return F.pow(decay, offset + 1) * F.aggregate(
            block_totals, F.lit(0.0), lambda acc, x: acc * decay**block_size + x
        )

    return (
        df.withColumn("_index", F.row_number().over(window) - 1)
        .withColumn("_block", F.floor(index / block_size))
        .withColumns({name: sum_current_block(decay) for name, decay in decays.items()})
        .withColumns(
            {
                name: F.col(name) + sum_previous_blocks(name, decay)
                for name, decay in decays.items()
            }
        )
        .drop("_index", "_block")
    )
