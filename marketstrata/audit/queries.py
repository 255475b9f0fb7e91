"""Audit queries for the raw tables, each run on a folder of input tables."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketstrata.audit import completeness, profile, reconciliation, revisions
from marketstrata.models.views import Models
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES

QUARTER_STARTS = (dt.date(2025, 4, 1), dt.date(2025, 7, 1), dt.date(2025, 10, 1))
BACKFILL_RUN_DATE = dt.date(2025, 12, 1)


def daily_summary_as_of(
    spark: SparkSession, folder: str, as_of_dates: Sequence[dt.date] = QUARTER_STARTS
) -> DataFrame:
    """Return point-in-time snapshots of the daily summary at the start of each date in ``as_of_dates``."""
    models = Models.of(spark, folder)
    return revisions.summary_as_of(models.raw_prices, models.raw_news, as_of_dates)


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's revisions and their validity intervals."""
    return revisions.bar_revisions(Models.of(spark, folder).raw_prices)


def price_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find the loads that rescaled a ticker's price history."""
    return revisions.restatements(Models.of(spark, folder).raw_prices)


def adjusted_close_history(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each close for the restatements whose lookback did not include that bar."""
    models = Models.of(spark, folder)
    return revisions.adjusted_closes(
        models.bars, revisions.restatements(models.raw_prices)
    )


def article_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles whose headline changed after their first load."""
    return revisions.headline_edits(Models.of(spark, folder).raw_news)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each ticker's row counts from the raw layer to gold."""
    models = Models.of(spark, folder)
    return reconciliation.reconcile_row_counts(models.raw_prices, models.raw_news)


def price_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive trading sessions missing from each ticker's history."""
    reader = InputReader(spark, folder)
    return completeness.session_gaps(
        reader.read(RAW_PRICES), reader.read("market_calendar")
    )


def backfill_window(
    spark: SparkSession, folder: str, run_date: dt.date = BACKFILL_RUN_DATE
) -> DataFrame:
    """Return the bars that a run on ``run_date`` reloads."""
    return completeness.get_lookback_bars(Models.of(spark, folder).bars, run_date)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each tracked ticker's prices and news lag behind the latest load."""
    reader = InputReader(spark, folder)
    return completeness.freshness(
        *map(reader.read, ("ticker_universe", RAW_PRICES, RAW_NEWS))
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of both raw tables."""
    reader = InputReader(spark, folder)
    price_profile, news_profile = (
        profile.column_profile(name, reader.read(name))
        for name in (RAW_PRICES, RAW_NEWS)
    )
    return price_profile.unionByName(news_profile)
