"""Helpers for evaluating expensive per-row expressions, such as parsers, once and with full parallelism."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating the expression.

    Predicate pushdown inlines the projected expressions that a filter references, so a filter on
    three fields of a parsed document parses it three more times. Spark cannot push a filter below
    the generator that produces its input, and exploding a one-element array is the cheapest generator.
    """
    return df.select("*", F.explode(F.array(expression)).alias(name))


def repartition_small_scan(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition a freshly scanned DataFrame if the scan would leave most cores idle.

    Spark sizes scan tasks by compressed bytes, which are a poor estimate of the cost of parsing
    long texts. A table that is large enough to occupy the cluster is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_col)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
