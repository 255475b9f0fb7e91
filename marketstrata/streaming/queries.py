"""Queries that replay a folder of input tables through a streaming job and return its final table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketstrata.incremental.bursts import RUNS_TABLE, filter_bursts
from marketstrata.incremental.refresh import DERIVED_FROM
from marketstrata.ingest.queries import SAMPLE_ACCESS_KEY
from marketstrata.models.store import (
    LATEST_PERFORMANCE,
    NEWS_VOLUME,
    STORED_BARS,
    SUMMARY,
    read_stored_bars,
)
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.streaming import jobs
from marketstrata.streaming.replay import replay


def _replay_model_maintenance(
    history: InputReader, raw_tables: Sequence[str], gold_tables: Sequence[str] = ()
) -> Lake:
    return replay(
        history,
        raw_tables,
        partial(jobs.maintain_models, raw_tables=raw_tables, gold_tables=gold_tables),
    )


def _replay_gold_table(history: InputReader, table: str) -> DataFrame:
    return _replay_model_maintenance(history, DERIVED_FROM[table], [table]).read(table)


def stream_ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each price file exactly once as it arrives, and return the raw price table."""
    return replay(
        InputReader(spark, folder), ["price_fetches"], jobs.ingest_prices
    ).read(RAW_PRICES)


def stream_ingest_news(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Ingest each news response exactly once as it arrives, and return the raw news table."""
    job = partial(jobs.ingest_news, access_key=access_key)
    return replay(InputReader(spark, folder), ["news_responses"], job).read(RAW_NEWS)


def stream_silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver price table incrementally from a stream of raw bars."""
    return read_stored_bars(
        _replay_model_maintenance(InputReader(spark, folder), [RAW_PRICES])
        .table(STORED_BARS)
        .current()
    )


def stream_news_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily news volume incrementally, applying edits and retractions."""
    return _replay_gold_table(InputReader(spark, folder), NEWS_VOLUME)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily summary incrementally from the price and news streams."""
    return _replay_gold_table(InputReader(spark, folder), SUMMARY)


def stream_latest_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's latest close, previous close and rolling metrics incrementally."""
    return _replay_gold_table(InputReader(spark, folder), LATEST_PERFORMANCE)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count defects in incoming price rows per load date."""
    return replay(InputReader(spark, folder), [RAW_PRICES], jobs.monitor_quality).read(
        jobs.LOAD_QUALITY
    )


def stream_news_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect news bursts per ticker. A late-arriving article may extend or merge bursts."""
    return filter_bursts(
        replay(InputReader(spark, folder), [RAW_NEWS], jobs.track_coverage).read(
            RUNS_TABLE
        )
    )
