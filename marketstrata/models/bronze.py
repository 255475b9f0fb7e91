"""Bronze layer: unfiltered raw rows with epoch values converted to dates and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import day_of_millis, utc_time

PRICE_COLUMNS = ("open", "high", "low", "close")
TEXT_COLUMNS = ("source", "title", "description", "url")


def decoded_prices(raw_prices: DataFrame) -> DataFrame:
    """Convert each raw bar's trading day to a date and its ingestion time to a UTC timestamp."""
    return raw_prices.select(
        "ticker",
        day_of_millis(F.col("date")).alias("date"),
        *PRICE_COLUMNS,
        "volume",
        utc_time(F.col("ingested_at")).alias("ingested_at"),
    )


def decoded_articles(raw_news: DataFrame) -> DataFrame:
    """Convert each raw article's publication and ingestion times to UTC timestamps."""
    timestamp_columns = [
        utc_time(F.col(name)).alias(name) for name in ("published_at", "ingested_at")
    ]
    return raw_news.select("ticker", *TEXT_COLUMNS, *timestamp_columns)
