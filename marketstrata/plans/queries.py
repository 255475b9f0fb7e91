"""End-to-end jobs that read a folder of input tables and write to a scratch lake."""

import datetime as dt
import logging
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.audit.reconciliation import summarise_gold_tables
from marketstrata.incremental.refresh import diff_versions, stage_new_loads
from marketstrata.ingest.queries import SAMPLE_ACCESS_KEY
from marketstrata.models.silver import BAR_KEY
from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY
from marketstrata.models.views import register_views
from marketstrata.plans.build import build_models
from marketstrata.plans.compaction import compact
from marketstrata.plans.daily import (
    run_daily,
    run_daily_incrementally,
    summary_with_performance,
    with_provenance,
)
from marketstrata.plans.rollback import Period, roll_back
from marketstrata.session import log_lines
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

SECOND_LANDING = dt.date(2026, 1, 1)
BAD_WEEK = Period(dt.date(2025, 12, 15), dt.date(2025, 12, 22))
# For each gold table, the column whose old and new values are reported when a row changes.
_REPORTED_COLUMNS = {
    SUMMARY: "close",
    PERFORMANCE: "avg_close_30d",
    NEWS_VOLUME: "article_count",
}


class _SimulatedFailure(Exception):
    """Raised to interrupt a run deliberately."""


def daily_run(
    spark: SparkSession, folder: str, access_key: str = SAMPLE_ACCESS_KEY
) -> DataFrame:
    """Run the full daily job and return the summary with its rolling metrics and the run status."""
    lake = Lake.scratch(spark)
    report = run_daily(InputReader(spark, folder), lake, access_key)
    log_lines(logger, report.lines())
    return summary_with_performance(lake).withColumn("run_ok", F.lit(report.ok))


def daily_run_restart(
    spark: SparkSession,
    folder: str,
    access_key: str = SAMPLE_ACCESS_KEY,
    stop_after: str = SUMMARY,
) -> DataFrame:
    """Simulate a failure after the ``stop_after`` step, rerun the daily job, and summarise the gold tables."""

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise _SimulatedFailure

    inputs = InputReader(spark, folder)
    lake = Lake.scratch(spark)
    with suppress(_SimulatedFailure):
        run_daily(inputs, lake, access_key, on_step=inject_failure)
    report = run_daily(inputs, lake, access_key)
    log_lines(logger, report.lines())
    return summarise_gold_tables(
        lake.read(SUMMARY), lake.read(PERFORMANCE), lake.read(NEWS_VOLUME)
    )


def daily_run_incremental(
    spark: SparkSession,
    folder: str,
    access_key: str = SAMPLE_ACCESS_KEY,
    cutoff_date: dt.date = SECOND_LANDING,
) -> DataFrame:
    """Run three incremental updates: with the responses before ``cutoff_date``, with all, and with no new data.

    Returns the summary with its rolling metrics, the last run's status, and provenance columns.
    """
    inputs = InputReader(spark, folder)
    lake = Lake.scratch(spark).with_history(inputs)
    stage_new_loads(lake).publish()
    for run_inputs in (
        InputReader(spark, folder, runs_before=cutoff_date),
        inputs,
        inputs,
    ):
        report = run_daily_incrementally(run_inputs, lake, access_key, allow_empty=True)
        log_lines(logger, report.lines())
    return with_provenance(
        summary_with_performance(lake).withColumn("run_ok", F.lit(report.ok)), lake
    )


def rollback_loads(
    spark: SparkSession, folder: str, period: Period = BAD_WEEK
) -> DataFrame:
    """Build a lake, roll back the loads in ``period``, and return the gold rows that changed."""
    lake = Lake.scratch(spark).with_history(InputReader(spark, folder))
    initial_update = stage_new_loads(lake)
    initial_update.publish()
    logger.info("Rows withdrawn: %s", roll_back(lake, period))

    def diff_model(model: str, reported_col: str) -> DataFrame:
        old_version = initial_update.gold[model]
        value_cols = [name for name in old_version.schema.names if name not in BAR_KEY]
        diff_df = diff_versions(
            old_version, lake.table(model).current(), BAR_KEY, value_cols
        )
        reported_values = (
            F.col(f"{side}.{reported_col}").cast("double").alias(f"{side}_value")
            for side in ("old", "new")
        )
        return diff_df.select(
            F.lit(model).alias("model"), *BAR_KEY, "change", *reported_values
        )

    return reduce(
        DataFrame.union,
        (diff_model(model, column) for model, column in _REPORTED_COLUMNS.items()),
    )


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven models, register them as views, and return a description of each."""
    lake = Lake.scratch(spark).with_history(InputReader(spark, folder))
    description = build_models(lake)
    register_views(lake)
    return description


def compact_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the raw price table deduplicated to the latest version of each bar."""
    return compact(
        InputReader(spark, folder),
        RAW_PRICES,
        InputReader(spark, new_scratch_path(spark, "compacted")),
    )


def compact_raw_news(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the raw article table deduplicated to the latest version of each article."""
    return compact(
        InputReader(spark, folder),
        RAW_NEWS,
        InputReader(spark, new_scratch_path(spark, "compacted")),
    )
