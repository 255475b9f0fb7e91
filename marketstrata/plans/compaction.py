"""Compaction of the append-only raw tables, leaving all downstream models unchanged.

Only the latest version of each key is kept. It is retained even if it is invalid or retracted,
because it must still supersede older versions that arrive late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import day_of_millis
from marketstrata.models.silver import (
    ARTICLE_KEY,
    ARTICLE_PRECEDENCE,
    BAR_PRECEDENCE,
    nullify_non_finite_prices,
)
from marketstrata.operators.selection import deduplicate_by_precedence
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.schemas import column_names


def _deduplicate_raw_bars(raw_prices: DataFrame) -> DataFrame:
    prices_with_day = nullify_non_finite_prices(raw_prices).withColumn(
        "day", day_of_millis(F.col("date"))
    )
    return deduplicate_by_precedence(
        prices_with_day, ("ticker", "day"), (*BAR_PRECEDENCE, "date")
    )


def _deduplicate_raw_articles(raw_news: DataFrame) -> DataFrame:
    return deduplicate_by_precedence(raw_news, ARTICLE_KEY, ARTICLE_PRECEDENCE)


_DEDUPLICATORS = {
    RAW_PRICES: _deduplicate_raw_bars,
    RAW_NEWS: _deduplicate_raw_articles,
}


def compact(source: InputReader | Lake, table: str, target: InputReader) -> DataFrame:
    """Write the latest version of each key in a raw table to ``target`` and return the result.

    The table must not already exist in the target. The source is not modified, and the target can
    be used to bootstrap a new lake.
    """
    latest_df = _DEDUPLICATORS[table](source.read(table)).select(column_names(table))
    latest_df.write.mode("errorifexists").parquet(target.path(table))
    return target.read(table)
