"""Exact column statistics for defining and reviewing data quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.numbers import finite

_TYPES = ("bigint", "double", "string")


def _to_typed_struct(index: int, column: str, dtype: str) -> Column:
    """Wrap a value in a struct with one field per type, avoiding casts that could merge distinct values."""
    if dtype not in _TYPES:
        raise TypeError(f"Cannot profile column {column} of type {dtype}.")
    fields = (
        (F.col(column) if field_type == dtype else F.lit(None).cast(field_type)).alias(
            f"as_{field_type}"
        )
        for field_type in _TYPES
    )
    return F.struct(F.lit(index).alias("index"), *fields)


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, min and max. For strings, min and max are lengths.

    Value counts for all columns take one scan and one large shuffle, keyed by column and value,
    so neither a frequent value nor a high-cardinality column causes skew.
    """
    unpivoted = df.select(
        F.inline(
            F.array(
                *(
                    _to_typed_struct(index, *column)
                    for index, column in enumerate(df.dtypes)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    numeric_value = F.coalesce(
        F.col("as_double"),
        F.col("as_bigint").cast("double"),
        F.length("as_string").cast("double"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    # Add a placeholder row with a null count per column so an empty table still reports every column.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("index")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(df.columns), "index").alias("column_name"),
        )
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(numeric_value.isNull()).alias("null_count"),
            count_rows_where(
                numeric_value.isNotNull() & finite(numeric_value).isNull()
            ).alias("non_finite_count"),
            F.count(finite(numeric_value)).alias("distinct_count"),
            F.min(finite(numeric_value)).alias("min_value"),
            F.max(finite(numeric_value)).alias("max_value"),
        )
    )
