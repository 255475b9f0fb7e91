"""Dashboard queries, each run on a folder of input tables.

Pages read materialized gold tables, so these functions first write the required tables to a scratch
lake. To query a lake that is already built, call ``marketstrata.serving.pages`` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY, write_gold
from marketstrata.models.views import Models, read_ticker
from marketstrata.plans.build import building
from marketstrata.serving import overview, pages
from marketstrata.serving.dashboard import Dashboard
from marketstrata.session import run_concurrently
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import Lake


def serve_daily_history(
    spark: SparkSession,
    folder: str,
    ticker: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Return one ticker's daily summary, newest first."""
    lake = Lake.scratch(spark)
    write_gold(lake, SUMMARY, Models.of(spark, folder).summary)
    return pages.HISTORY_PAGE.read(lake, ticker, upper_case)


def serve_performance(
    spark: SparkSession,
    folder: str,
    ticker: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Return one ticker's rolling metrics, newest first."""
    lake = Lake.scratch(spark)
    write_gold(lake, PERFORMANCE, Models.of(spark, folder).performance)
    # This table has one row per summary row, so the ticker can be validated without building the summary.
    resolved_ticker = pages.choose_stored_ticker(lake, ticker, PERFORMANCE)
    return pages.PERFORMANCE_PAGE.render(
        read_ticker(lake, PERFORMANCE, resolved_ticker), resolved_ticker, upper_case
    )


def serve_news_volume(
    spark: SparkSession,
    folder: str,
    ticker: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Return one ticker's daily news volume, newest first."""
    models = Models.of(spark, folder)
    lake = Lake.scratch(spark)
    _, resolved_ticker = run_concurrently(
        spark,
        lambda: write_gold(lake, NEWS_VOLUME, models.news_volume),
        lambda: pages.choose_ticker(models.bars, ticker),
    )
    return pages.NEWS_VOLUME_PAGE.render(
        read_ticker(lake, NEWS_VOLUME, resolved_ticker), resolved_ticker, upper_case
    )


def serve_latest_articles(
    spark: SparkSession,
    folder: str,
    ticker: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Return one ticker's ten latest articles."""
    models = Models.of(spark, folder)
    return pages.ARTICLES_PAGE.render(
        models.articles, pages.choose_ticker(models.bars, ticker), upper_case
    )


def serve_dashboard(
    spark: SparkSession, folder: str, ticker: str | None = None
) -> DataFrame:
    """Build the models and return the ticker list and each ticker's tiles, chart and article feed."""
    inputs = InputReader(spark, folder)
    lake = Lake.scratch(spark).with_history(inputs)
    with building(lake) as build:
        build.publish()
    return Dashboard(lake, inputs.read("ticker_universe"), ticker).items()


def available_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selectable tickers, numbered alphabetically."""
    inputs = InputReader(spark, folder)
    return overview.ticker_choices(Models(inputs).bars, inputs.read("ticker_universe"))


def ticker_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List every tracked or loaded ticker with its company, date range, and bar and article counts."""
    inputs = InputReader(spark, folder)
    models = Models(inputs)
    return overview.build_ticker_directory(
        models.bars, models.headlines, inputs.read("ticker_universe")
    )


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest close, price change, volume, price range and article count."""
    models = Models.of(spark, folder)
    return overview.headlines(models.bars, models.article_counts)


def headline_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's headline metrics as display strings."""
    return overview.tiles(headline_metrics(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's chart data, numbered oldest first."""
    return overview.chart_points(Models.of(spark, folder).summary)


def article_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's ten latest articles, formatted for display."""
    return overview.news_feed(Models.of(spark, folder).articles)
