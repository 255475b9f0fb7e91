"""Quality checks on raw price rows, before the models filter or deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import day_of_micros
from marketstrata.models.bronze import PRICE_COLUMNS
from marketstrata.models.silver import (
    BAR_KEY,
    bar_versions,
    daily_return_pct,
    nullify_non_finite_prices,
)
from marketstrata.operators.skew import distinct_counts
from marketstrata.quality.rules import MAX_DAILY_MOVE_PCT
from marketstrata.quality.structure import not_positive


def defects_per_load_day(raw_prices: DataFrame) -> DataFrame:
    """Count total rows and rows with each defect per UTC load date. Accepts a batch or streaming DataFrame."""
    defect_conditions = {
        "null_price": F.greatest(*(F.col(price).isNull() for price in PRICE_COLUMNS)),
        "no_volume": not_positive("volume"),
        "nonpositive_close": not_positive("close"),
        "return_out_of_range": F.abs(daily_return_pct()) > MAX_DAILY_MOVE_PCT,
        "high_below_low": F.col("high") < F.col("low"),
        "high_below_close": F.col("high") < F.col("close"),
    }
    return (
        nullify_non_finite_prices(raw_prices)
        .groupBy(day_of_micros(F.col("ingested_at")).alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            )
        )
    )


def find_duplicate_bars(raw_prices: DataFrame) -> DataFrame:
    """Return bar keys with multiple raw rows, with counts of distinct loads and value variants."""
    # Sets treat -0.0 and 0.0 as distinct. Adding zero normalizes both to 0.0.
    variant = F.struct(*(F.col(price) + 0.0 for price in PRICE_COLUMNS), "volume")
    distinct_exprs = {"num_loads": F.col("ingested_at"), "num_variants": variant}
    bar_counts = distinct_counts(
        bar_versions(raw_prices), BAR_KEY, distinct_exprs
    ).withColumnRenamed("count", "num_records")
    return bar_counts.where("num_records > 1")
