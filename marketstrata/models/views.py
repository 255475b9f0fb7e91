"""Compose the models as views over the raw price and news tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.models import bronze, gold, silver, store
from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import LAYERS, RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.tables import MissingTable

BRONZE_PRICES = "stg_stock_prices"
BRONZE_NEWS = "stg_news_articles"
SILVER_PRICES = "silver_stock_prices"
SILVER_NEWS = "silver_news_articles"

# Listed in dependency order, upstream models first.
MODEL_LAYERS = {
    BRONZE_PRICES: "bronze",
    BRONZE_NEWS: "bronze",
    SILVER_PRICES: "silver",
    SILVER_NEWS: "silver",
    SUMMARY: "gold",
    PERFORMANCE: "gold",
    NEWS_VOLUME: "gold",
}


@dataclass(frozen=True)
class Models:
    """Lazy views over the raw tables of an input directory or a lake. Nothing is read until it is used."""

    source: InputReader | Lake

    @classmethod
    def of(cls, spark: SparkSession, input_dir: str) -> "Models":
        """Create the models from the raw tables in ``input_dir``."""
        return cls(InputReader(spark, input_dir))

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self.source.read(RAW_PRICES)

    @cached_property
    def raw_news(self) -> DataFrame:
        return self.source.read(RAW_NEWS)

    @cached_property
    def bars(self) -> DataFrame:
        return silver.bars(self.raw_prices)

    @cached_property
    def articles(self) -> DataFrame:
        return silver.articles(self.raw_news)

    @cached_property
    def headlines(self) -> DataFrame:
        """Silver articles without publisher and description, which are much cheaper to compute."""
        return silver.articles(self.raw_news, through="title")

    @cached_property
    def credited_headlines(self) -> DataFrame:
        """Silver articles with publisher but without description."""
        return silver.articles(self.raw_news, through="source")

    @cached_property
    def article_counts(self) -> DataFrame:
        return gold.daily_article_counts(self.headlines)

    @cached_property
    def summary(self) -> DataFrame:
        return gold.daily_summary(self.bars, self.article_counts)

    @cached_property
    def performance(self) -> DataFrame:
        return gold.ticker_performance(self.bars)

    @cached_property
    def news_volume(self) -> DataFrame:
        return gold.news_volume(self.credited_headlines)

    def silver_and_gold(self) -> dict[str, DataFrame]:
        """Return the silver and gold models by name, all built on the same two silver DataFrames.

        Article descriptions are omitted because no gold model or test reads them.
        """
        return {
            SILVER_PRICES: self.bars,
            SILVER_NEWS: self.credited_headlines,
            SUMMARY: gold.daily_summary(
                self.bars, gold.daily_article_counts(self.credited_headlines)
            ),
            PERFORMANCE: self.performance,
            NEWS_VOLUME: self.news_volume,
        }


_VIEWS = {
    BRONZE_PRICES: (RAW_PRICES, bronze.decoded_prices),
    BRONZE_NEWS: (RAW_NEWS, bronze.decoded_articles),
    SILVER_PRICES: (RAW_PRICES, silver.bars),
    SILVER_NEWS: (RAW_NEWS, silver.articles),
}
_STORED_VIEWS = {
    SILVER_PRICES: (store.STORED_BARS, silver.clean_bars),
    SILVER_NEWS: (store.STORED_ARTICLES, silver.clean_articles),
}


def read_model(lake: Lake, name: str) -> DataFrame:
    """Read a model from a built lake. Silver models use their stored table if it exists, else the raw table."""
    if name not in _VIEWS:
        return lake.read(name)
    is_stored = name in _STORED_VIEWS and lake.table(_STORED_VIEWS[name][0]).exists()
    table_name, transform = (_STORED_VIEWS if is_stored else _VIEWS)[name]
    return transform(lake.read(table_name))


def read_ticker(lake: Lake, name: str, ticker: str | None) -> DataFrame:
    """Read one ticker's rows from a model. For gold tables, only that ticker's bucket is scanned."""
    if name in _VIEWS:
        return read_model(lake, name).where(F.col("ticker") == F.lit(ticker))
    return store.read_ticker_rows(lake.table(name).current(), ticker)


def register_views(lake: Lake) -> None:
    """Register a lake's models, ledgers and quarantine tables as temporary views for ``spark.sql``."""
    for name in (*MODEL_LAYERS, *LAYERS["ledger"], *LAYERS["quarantine"]):
        try:
            read_model(lake, name).createOrReplaceTempView(name)
        except MissingTable:
            # Drop any stale view left by a previously registered lake.
            lake.spark.catalog.dropTempView(name)
