"""Ingestion and audit queries, each run on a folder of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketstrata.ingest import drift, failures, ledger, loads, news, prices, search
from marketstrata.session import log_lines
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.schemas import column_names

logger = logging.getLogger(__name__)

# A dummy key that appears in the sample responses. Production runs pass their own.
SAMPLE_ACCESS_KEY = "made-up-key-0000"


def ingest_stock_prices(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Load the landed price files into a new raw table, and return that table."""
    lake = Lake.scratch(spark)
    log_lines(
        logger,
        loads.load_prices(
            lake, InputReader(spark, folder).read("price_fetches"), access_key
        ).lines(),
    )
    return lake.read(RAW_PRICES).select(column_names(RAW_PRICES))


def ingest_news_articles(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Load the landed news responses into a new raw table, and return that table."""
    lake = Lake.scratch(spark)
    log_lines(
        logger,
        loads.load_news(
            lake, InputReader(spark, folder).read("news_responses"), access_key
        ).lines(),
    )
    return lake.read(RAW_NEWS).select(column_names(RAW_NEWS))


def price_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the invalid price lines with their rejection reasons."""
    lines = prices.parse_price_lines(InputReader(spark, folder).read("price_fetches"))
    return (
        Lake.scratch(spark)
        .table("price_lines")
        .overwrite(prices.invalid_price_lines(lines))
    )


def price_fetch_errors(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Return the price requests that failed or had an empty response."""
    return prices.failed_price_requests(
        InputReader(spark, folder).read("price_fetches"), access_key
    )


def news_fetch_errors(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Return the failed news requests, with the access key redacted."""
    parsed = news.parse_responses(InputReader(spark, folder).read("news_responses"))
    return news.failed_news_requests(parsed, access_key)


def load_failure_report(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Run both loads and report every ticker with a failed request in their error tables."""
    inputs = InputReader(spark, folder)
    lake = Lake.scratch(spark)
    loads.load_feeds(inputs, lake, access_key, allow_empty=True)
    return failures.failed_requests(lake)


def failed_tickers_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracked tickers with no usable response in each daily run."""
    inputs = InputReader(spark, folder)
    return ledger.failed_tickers(
        *map(inputs.read, ("price_fetches", "news_responses", "ticker_universe"))
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows loaded by each daily run, per ticker and in total."""
    inputs = InputReader(spark, folder)
    return ledger.rows_per_run(
        inputs.read("price_fetches"), inputs.read("news_responses")
    )


def missing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracked tickers missing from the raw price table or the raw news table."""
    inputs = InputReader(spark, folder)
    return ledger.never_loaded(
        *map(inputs.read, ("ticker_universe", RAW_PRICES, RAW_NEWS))
    )


def news_search_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 latest archived English articles about each tracked company's stock."""
    inputs = InputReader(spark, folder)
    return search.search_archive(
        inputs.read("article_archive"), inputs.read("ticker_universe")
    )


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the article fields and JSON types received in each run of the news feed."""
    return drift.profile_article_fields(
        InputReader(spark, folder).read("news_responses")
    )
