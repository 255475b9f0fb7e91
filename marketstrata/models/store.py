"""Read and write the model tables stored in a lake."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.models import silver
from marketstrata.sources.lake import Lake
from marketstrata.sources.tables import Version

# The latest version of every key, valid or not. These tables exist only in incrementally maintained lakes.
STORED_BARS = "newest_bars"
STORED_ARTICLES = "newest_articles"
# Index from each article's key hash to the months it has appeared in.
ARTICLE_KEYS = "article_keys"

SUMMARY = "gold_daily_stock_summary"
PERFORMANCE = "gold_ticker_performance"
NEWS_VOLUME = "gold_news_volume"
LATEST_PERFORMANCE = "gold_latest_performance"

# The gold tables written by a full build.
GOLD_MODELS = (SUMMARY, PERFORMANCE, NEWS_VOLUME)


def read_stored_bars(
    version: Version, months: Collection[str] | None = None
) -> DataFrame:
    """Read the silver price model from a stored table, optionally limited to ``months``."""
    return silver.clean_bars(version.read(months))


def read_stored_articles(
    version: Version, months: Collection[str] | None = None
) -> DataFrame:
    """Read the silver news model from a stored table, exposing the untrimmed url key as ``raw_url``."""
    return silver.clean_articles(version.read(months), F.col("url").alias("raw_url"))


def read_ticker_rows(version: Version, ticker: str | None) -> DataFrame:
    """Read one ticker's rows from a stored table, scanning only its bucket if the table is bucketed."""
    ticker_literal = F.lit(ticker).cast("string")
    rows = (
        version.read_buckets([version.buckets.of(ticker_literal)])
        if version.buckets
        else version.read()
    )
    return rows.where(F.col("ticker") == ticker_literal)


def draft_gold(lake: Lake, name: str, rows: DataFrame) -> Version:
    """Stage a replacement for a gold table without publishing it to readers."""
    return lake.table(name).current().replace(rows)


def write_gold(lake: Lake, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a gold table and read back the published version."""
    return draft_gold(lake, name, rows).publish().read()
