"""Entry points that run each of the seven models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marketstrata.models import bronze
from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY, write_gold
from marketstrata.models.views import Models
from marketstrata.sources.lake import Lake


def stg_stock_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all raw bars with epoch values converted to dates and timestamps."""
    return bronze.decoded_prices(Models.of(spark, input_dir).raw_prices)


def stg_news_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all raw articles with epoch values converted to timestamps."""
    return bronze.decoded_articles(Models.of(spark, input_dir).raw_news)


def silver_stock_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest version of each traded bar, with its daily return and price range."""
    return Models.of(spark, input_dir).bars


def silver_news_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest version of each ticker's valid articles, with trimmed text and a publication date."""
    return Models.of(spark, input_dir).articles


def gold_daily_stock_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return each bar with that day's article count."""
    return write_gold(Lake.scratch(spark), SUMMARY, Models.of(spark, input_dir).summary)


def gold_ticker_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the rolling 7-bar and 30-bar metrics for each ticker."""
    return write_gold(
        Lake.scratch(spark), PERFORMANCE, Models.of(spark, input_dir).performance
    )


def gold_news_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write and return the article count and publishers per ticker and day."""
    return write_gold(
        Lake.scratch(spark), NEWS_VOLUME, Models.of(spark, input_dir).news_volume
    )
