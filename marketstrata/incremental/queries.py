"""Incremental maintenance queries, simulated on the historical data in a folder of input tables.

Each function builds its table from the rows loaded before a cutoff, applies the later rows as new
batches, and reports how the stored table changed.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.epochs import midnight_micros
from marketstrata.incremental.refresh import DERIVED_FROM, apply_batch, diff_versions
from marketstrata.models.gold import PERFORMANCE_COLUMNS
from marketstrata.models.silver import BAR_KEY, BAR_VALUE_COLUMNS
from marketstrata.models.store import (
    PERFORMANCE,
    STORED_ARTICLES,
    STORED_BARS,
    SUMMARY,
    read_stored_articles,
    read_stored_bars,
)
from marketstrata.operators.changes import compare_snapshots
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.tables import Version

FIRST_CUTOFF = dt.date(2025, 11, 1)
SECOND_CUTOFF = dt.date(2025, 12, 1)


def _loaded_before(cutoff: dt.date) -> Column:
    return F.col("ingested_at") < midnight_micros(cutoff)


def _merge_out_of_order(
    inputs: InputReader, raw_table: str, stored_table: str
) -> tuple[Version, Version]:
    """Return the table versions at the first cutoff and after merging the latest, late-arriving and replayed batches."""
    lake = Lake.scratch(inputs.spark)
    raw_df = inputs.read(raw_table)
    apply_batch(lake, {raw_table: raw_df.where(_loaded_before(FIRST_CUTOFF))})
    initial = lake.table(stored_table).current()
    latest_batch = raw_df.where(~_loaded_before(SECOND_CUTOFF))
    late_arriving_batch = raw_df.where(
        _loaded_before(SECOND_CUTOFF) & ~_loaded_before(FIRST_CUTOFF)
    )
    for batch in (latest_batch, late_arriving_batch, latest_batch):
        apply_batch(lake, {raw_table: batch})
    return initial, lake.table(stored_table).current()


def _refresh_and_diff(
    inputs: InputReader, table: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the changes to a gold table after applying all rows loaded on or after the first cutoff."""
    lake = Lake.scratch(inputs.spark)
    before_cutoff = _loaded_before(FIRST_CUTOFF)
    raw_dfs = {name: inputs.read(name) for name in DERIVED_FROM[table]}
    apply_batch(
        lake, {name: df.where(before_cutoff) for name, df in raw_dfs.items()}, [table]
    )
    initial = lake.table(table).current()
    apply_batch(
        lake, {name: df.where(~before_cutoff) for name, df in raw_dfs.items()}, [table]
    )
    return diff_versions(initial, lake.table(table).current(), BAR_KEY, compare_columns)


def _new_value_columns(*columns: str) -> list[str]:
    return [f"new.{column}" for column in columns]


def merge_silver_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each stored bar changes after merging new, late-arriving and replayed loads."""
    initial, final = _merge_out_of_order(
        InputReader(spark, folder), RAW_PRICES, STORED_BARS
    )
    diff = compare_snapshots(
        read_stored_bars(initial), read_stored_bars(final), BAR_KEY, ["ingested_at"]
    )
    return diff.select(
        *BAR_KEY, "change", *_new_value_columns(*BAR_VALUE_COLUMNS, "ingested_at")
    )


def merge_silver_news(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each stored article changes after merging new, late-arriving and replayed loads."""
    initial, final = _merge_out_of_order(
        InputReader(spark, folder), RAW_NEWS, STORED_ARTICLES
    )
    key = ("ticker", "raw_url")
    diff = compare_snapshots(
        read_stored_articles(initial), read_stored_articles(final), key, ["ingested_at"]
    )
    return diff.select(
        *key,
        "change",
        *_new_value_columns(
            "source", "title", "description", "published_at", "ingested_at"
        ),
    )


def refresh_ticker_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rolling metrics changed by new and corrected bars."""
    changes = _refresh_and_diff(
        InputReader(spark, folder), PERFORMANCE, PERFORMANCE_COLUMNS
    )
    return changes.select(*BAR_KEY, "change", *_new_value_columns(*PERFORMANCE_COLUMNS))


def refresh_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored summary rows changed by new bars and by late-arriving, re-dated or retracted articles."""
    changes = _refresh_and_diff(
        InputReader(spark, folder), SUMMARY, (*BAR_VALUE_COLUMNS, "news_article_count")
    )
    return changes.select(
        *BAR_KEY,
        "change",
        *(F.col(f"{side}.close").alias(f"{side}_close") for side in ("old", "new")),
        *(
            F.col(f"{side}.news_article_count").alias(f"{side}_news_count")
            for side in ("old", "new")
        ),
    )
