"""Row count reconciliation from the raw tables to the summary, and across the gold tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.models import silver
from marketstrata.models.silver import BAR_KEY
from marketstrata.operators.joins import hint_shuffle_join


def reconcile_row_counts(raw_prices: DataFrame, raw_news: DataFrame) -> DataFrame:
    """Count raw rows superseded, rejected, kept in silver and included in the summary, per feed and ticker.

    The feeds are joined into one row per ticker and day, so each is deduplicated only once.
    """
    bars = silver.newest_bars(raw_prices).select(
        *BAR_KEY, silver.is_traded().alias("traded")
    )
    daily_news = (
        silver.newest_articles(raw_news, through="title")
        .groupBy("ticker", F.col("published_at").cast("date").alias("date"))
        .agg(
            F.count("*").alias("articles"),
            F.count_if(silver.is_valid_article()).alias("readable"),
        )
    )

    def build_feed_counts(
        feed: str, deduped_count: Column, silver_count: Column, summary_count: Column
    ) -> Column:
        counts = (
            deduped_count.alias("newest"),
            silver_count.alias("silver_rows"),
            summary_count.alias("in_summary"),
        )
        return F.struct(F.lit(feed).alias("feed"), *counts)

    traded_count = F.count_if("traded")
    articles_on_traded_days = F.sum(F.when(F.col("traded"), F.col("readable")))
    feed_counts = F.array(
        build_feed_counts("prices", F.count("traded"), traded_count, traded_count),
        build_feed_counts(
            "news",
            F.sum("articles"),
            F.sum("readable"),
            F.coalesce(articles_on_traded_days, F.lit(0)),
        ),
    )
    ticker_counts = (
        bars.join(daily_news, list(BAR_KEY), "full")
        .groupBy("ticker")
        .agg(feed_counts.alias("feeds"))
    )
    raw_rows = raw_prices.select(F.lit("prices").alias("feed"), "ticker").union(
        raw_news.select(F.lit("news"), "ticker")
    )
    return (
        raw_rows.groupBy("feed", "ticker")
        .agg(F.count("*").alias("raw_rows"))
        .join(
            hint_shuffle_join(ticker_counts.select("ticker", F.inline("feeds"))),
            ["feed", "ticker"],
        )
        .select(
            "feed",
            "ticker",
            "raw_rows",
            (F.col("raw_rows") - F.col("newest")).alias("superseded"),
            (F.col("newest") - F.col("silver_rows")).alias("rejected"),
            "silver_rows",
            "in_summary",
        )
    )


def summarise_gold_tables(
    summary: DataFrame, performance: DataFrame, news_volume: DataFrame
) -> DataFrame:
    """Summarise the three gold tables per ticker. Builds from the same data give identical results."""
    summary_stats = summary.groupBy("ticker").agg(F.count("*").alias("summary_rows"))
    news_stats = news_volume.groupBy("ticker").agg(
        F.count("*").alias("news_days"), F.sum("article_count").alias("articles")
    )
    performance_stats = performance.groupBy("ticker").agg(
        F.count("*").alias("performance_rows"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.max_by("avg_close_30d", "date").alias("last_avg_close_30d"),
    )
    count_columns = ["summary_rows", "performance_rows", "news_days", "articles"]
    joined_stats = summary_stats.join(performance_stats, "ticker", "full").join(
        news_stats, "ticker", "full"
    )
    return joined_stats.fillna(0, count_columns).select(
        "ticker", *count_columns, "last_date", "last_close", "last_avg_close_30d"
    )
