"""Completeness and freshness checks for gaps in ticker history and stale feeds."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import (
    MICROS_PER_HOUR,
    day_of_micros,
    day_of_millis,
    utc_time,
)
from marketstrata.ingest.ledger import FEEDS
from marketstrata.models import silver
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.selection import top_n_per_key

# Feeds are loaded daily, and each price load requests a ticker's latest LOOKBACK_BARS bars.
STALE_AFTER_HOURS = 24
LOOKBACK_BARS = 30


def get_lookback_bars(bars: DataFrame, run_date: dt.date) -> DataFrame:
    """Return each ticker's last 30 bars before ``run_date``, the only ones that day's run can backfill.

    ``within_30_days`` flags the bars that a lookback of 30 calendar days would also cover.
    """
    prior_bars = bars.where(F.col("date") < run_date)
    return top_n_per_key(
        prior_bars, ["ticker"], [F.desc("date")], LOOKBACK_BARS, position="age_bars"
    ).select(
        *silver.BAR_KEY,
        *silver.BAR_VALUE_COLUMNS,
        "age_bars",
        (F.datediff(F.lit(run_date), "date") <= LOOKBACK_BARS).alias("within_30_days"),
    )


def session_gaps(raw_prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive trading sessions missing between each ticker's first and last bar.

    ``never_loaded`` counts the sessions that need a backfill; the others were loaded and rejected.
    The arrays and the broadcast table are bounded at one entry per calendar day.
    """
    sorted_sessions = calendar.agg(
        F.sort_array(F.collect_list("session_date")).alias("days")
    )
    indexed_sessions = sorted_sessions.select(
        F.posexplode("days").alias("session_no", "session_date")
    )
    ticker_dates = (
        silver.newest_bars(raw_prices)
        .groupBy("ticker")
        .agg(
            F.collect_list(F.when(silver.is_traded(), F.col("date"))).alias("traded"),
            F.collect_list(F.when(~silver.is_traded(), F.col("date"))).alias(
                "rejected"
            ),
        )
        .withColumns(
            {"first_bar": F.array_min("traded"), "last_bar": F.array_max("traded")}
        )
        .withColumn("missing", F.array_except(sorted_sessions.scalar(), "traded"))
    )
    missing_sessions = ticker_dates.select(
        "*", F.posexplode_outer("missing").alias("missing_no", "session_date")
    )
    return (
        missing_sessions.where(
            F.col("session_date").between(F.col("first_bar"), F.col("last_bar"))
        )
        .join(F.broadcast(indexed_sessions), "session_date")
        # Gaps and islands: the index difference is constant within a gap and changes between gaps.
        .groupBy("ticker", (F.col("session_no") - F.col("missing_no")).alias("gap"))
        .agg(
            F.min("session_date").alias("gap_start"),
            F.max("session_date").alias("gap_end"),
            F.count("*").alias("sessions"),
            F.count_if(~F.array_contains("rejected", F.col("session_date"))).alias(
                "never_loaded"
            ),
        )
        .drop("gap")
    )


def freshness(
    universe: DataFrame, raw_prices: DataFrame, raw_news: DataFrame
) -> DataFrame:
    """Measure each tracked ticker's lag behind its feed's latest load, independent of wall-clock time."""

    def get_latest_loads(
        feed: str, raw_df: DataFrame, last_data_date: Column
    ) -> DataFrame:
        per_ticker = raw_df.groupBy("ticker").agg(
            F.max("ingested_at").alias("loaded"), last_data_date.alias("last_data_date")
        )
        max_ingested_at = raw_df.agg(F.max("ingested_at")).scalar()
        hours_behind = (max_ingested_at - F.col("loaded")) / MICROS_PER_HOUR
        return per_ticker.withColumns(
            {"feed": F.lit(feed), "hours_behind": hours_behind}
        )

    latest_loads = get_latest_loads(
        "prices", raw_prices, day_of_millis(F.max("date"))
    ).unionByName(
        get_latest_loads("news", raw_news, day_of_micros(F.max("published_at")))
    )
    expected_feeds = universe.select(
        "ticker", F.explode(F.lit(list(FEEDS))).alias("feed")
    )
    return expected_feeds.join(
        hint_shuffle_join(latest_loads), ["ticker", "feed"], "left"
    ).select(
        "ticker",
        "feed",
        utc_time(F.col("loaded")).alias("last_ingested_at"),
        "last_data_date",
        "hours_behind",
        F.coalesce(F.col("hours_behind") > STALE_AFTER_HOURS, F.lit(True)).alias(
            "stale"
        ),
    )
