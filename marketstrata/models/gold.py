"""Gold layer: reporting tables for dashboards and analysts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketstrata.functions.numbers import round_half_away
from marketstrata.models.silver import BAR_KEY, BAR_VALUE_COLUMNS
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.selection import top_n_per_key

# Window frames count bars, not calendar days, despite the "7d" and "30d" column suffixes.
SHORT_WINDOW_BARS = 7
LONG_WINDOW_BARS = 30

PERFORMANCE_COLUMNS = (
    "close",
    "volume",
    "avg_close_7d",
    "avg_close_30d",
    "total_volume_7d",
    "avg_daily_return_7d",
)


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Assumes one row per ticker and day."""
    return Window.partitionBy("ticker").orderBy("date")


def trailing_bars_window(num_bars: int) -> WindowSpec:
    """Return a per-ticker window over the current bar and up to ``num_bars - 1`` preceding bars."""
    return ticker_window().rowsBetween(1 - num_bars, Window.currentRow)


def daily_article_counts(articles: DataFrame) -> DataFrame:
    """Compute ``article_count`` per ticker and publication ``date``, excluding undated articles."""
    dated_articles = articles.where(F.col("published_at").isNotNull())
    return dated_articles.groupBy("ticker", F.col("published_date").alias("date")).agg(
        F.count("*").alias("article_count")
    )


def daily_summary(bars: DataFrame, article_counts: DataFrame) -> DataFrame:
    """Join each bar to the number of articles published on its date.

    ``article_counts`` is ``daily_article_counts`` or the news volume table. Bar dates are
    exchange-local while article dates are UTC, and news on a day without a bar is dropped. Silver bars
    and the counts are both already partitioned by ticker and day, so the join adds no shuffle.
    """
    return bars.join(hint_shuffle_join(article_counts), list(BAR_KEY), "left").select(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        "daily_return_pct",
        "price_range",
        F.coalesce("article_count", F.lit(0)).alias("news_article_count"),
        "ingested_at",
    )


def ticker_performance(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute rolling close, volume and return metrics in a single sort, passing through ``extra_columns``.

    A sum that overflows 64 bits becomes null, so one extreme volume cannot fail every later build.
    """
    short_window = trailing_bars_window(SHORT_WINDOW_BARS)
    long_window = trailing_bars_window(LONG_WINDOW_BARS)
    rolling_df = bars.select(
        *BAR_KEY,
        "close",
        "volume",
        F.avg("close").over(short_window).alias("avg_close_7d"),
        F.avg("close").over(long_window).alias("avg_close_30d"),
        F.try_sum("volume").over(short_window).alias("total_volume_7d"),
        F.avg("daily_return_pct").over(short_window).alias("avg_daily_return_7d"),
        *extra_columns,
    )
    avg_columns = ("avg_close_7d", "avg_close_30d", "avg_daily_return_7d")
    return rolling_df.withColumns(
        {name: round_half_away(F.col(name)) for name in avg_columns}
    )


def news_volume(articles: DataFrame) -> DataFrame:
    """Aggregate the article count, publishers and publication time range per ticker and day.

    A ticker's undated articles are grouped under a null date. Only a day's distinct publisher names
    are collected, never its articles.
    """
    return articles.groupBy("ticker", F.col("published_date").alias("date")).agg(
        F.count("*").alias("article_count"),
        F.array_join(F.sort_array(F.collect_set("source")), ", ").alias("sources"),
        F.min("published_at").alias("earliest_article"),
        F.max("published_at").alias("latest_article"),
    )


def latest_performance(bars: DataFrame) -> DataFrame:
    """Return one row per ticker with its latest close, previous close and current rolling metrics."""
    recency_rank, close = F.col("age"), F.col("close")
    recent_bars = top_n_per_key(
        bars, ["ticker"], [F.desc("date")], LONG_WINDOW_BARS, position="age"
    )
    return recent_bars.groupBy("ticker").agg(
        F.max("date").alias("date"),
        F.min_by(close, recency_rank).alias("close"),
        F.max_by(close, F.when(recency_rank <= 2, recency_rank)).alias(
            "previous_close"
        ),
        round_half_away(F.avg(F.when(recency_rank <= SHORT_WINDOW_BARS, close))).alias(
            "avg_close_7d"
        ),
        round_half_away(F.avg(close)).alias("avg_close_30d"),
        F.try_sum(F.when(recency_rank <= SHORT_WINDOW_BARS, F.col("volume"))).alias(
            "total_volume_7d"
        ),
    )
