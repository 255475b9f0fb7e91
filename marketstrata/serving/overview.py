"""Dashboard metrics computed for all tickers in one job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.numbers import percent_change
from marketstrata.functions.text import escape_html, format_two_decimals
from marketstrata.models.gold import ticker_window, ticker_performance
from marketstrata.models.silver import BAR_KEY
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.ranking import number_rows
from marketstrata.operators.selection import top_n_per_key

FEED_LENGTH = 10
_HEADLINE_COLUMNS = (
    *BAR_KEY,
    "close",
    "previous_close",
    "price_delta",
    "percent_delta",
    "volume",
    "price_range",
)


def ticker_choices(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the tickers with bars, numbered alphabetically. Falls back to the tracked tickers if there are none."""
    choices = number_rows(bars.select("ticker").distinct(), "ticker")
    return (
        number_rows(universe.select("ticker"), "ticker")
        if choices.isEmpty()
        else choices
    )


def build_ticker_directory(
    bars: DataFrame, articles: DataFrame, universe: DataFrame
) -> DataFrame:
    """List every ticker that is tracked or has data, with its company, date range, and bar and article counts.

    Tickers that are not ``tracked`` are the ones that fail the ``accepted_values`` model test.
    """
    bar_stats = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    article_counts = articles.groupBy("ticker").agg(F.count("*").alias("articles"))
    tracked = universe.select("ticker", "company", F.lit(True).alias("tracked"))
    joined = tracked.join(bar_stats, "ticker", "full").join(
        article_counts, "ticker", "full"
    )
    return joined.fillna({"tracked": False, "bars": 0, "articles": 0})


def _latest_bars_with_change(bars: DataFrame) -> DataFrame:
    latest_two_bars = top_n_per_key(
        bars, ["ticker"], [F.desc("date")], 2, position="age"
    )
    with_previous_close = latest_two_bars.withColumn(
        "previous_close", F.coalesce(F.lag("close").over(ticker_window()), "close")
    )
    close = F.col("close")
    previous_close = F.col("previous_close")
    delta_columns = {
        "price_delta": close - previous_close,
        "percent_delta": percent_change(close, previous_close),
    }
    return with_previous_close.where(F.col("age") == 1).withColumns(delta_columns)


def headlines(bars: DataFrame, article_counts: DataFrame) -> DataFrame:
    """Return each ticker's latest bar and its change from the previous close (zero if it has only one bar)."""
    joined = _latest_bars_with_change(bars).join(
        hint_shuffle_join(article_counts), list(BAR_KEY), "left"
    )
    return joined.select(
        *_HEADLINE_COLUMNS,
        F.coalesce("article_count", F.lit(0)).alias("news_article_count"),
    )


def summary_headlines(summary: DataFrame) -> DataFrame:
    """Compute the same metrics as ``headlines`` using only the daily summary."""
    return _latest_bars_with_change(summary).select(
        *_HEADLINE_COLUMNS, "news_article_count"
    )


def tiles(metrics: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Format the ``headlines`` metrics as locale-independent display strings, keeping ``passthrough_columns``."""

    def format_dollars(column: str, plus: str = "") -> Column:
        return F.concat(F.lit("$"), format_two_decimals(F.col(column), plus))

    percent_text = format_two_decimals(F.col("percent_delta"), plus="+")
    return metrics.select(
        "ticker",
        format_dollars("close").alias("close_text"),
        F.concat(
            format_dollars("price_delta", plus="+"),
            F.lit(" ("),
            percent_text,
            F.lit("%)"),
        ).alias("delta_text"),
        F.format_number("volume", 0).alias("volume_text"),
        format_dollars("price_range").alias("range_text"),
        F.col("news_article_count").cast("string").alias("news_text"),
        *passthrough_columns,
    )


def chart_points(summary: DataFrame) -> DataFrame:
    """Return each ticker's daily close, moving averages and article count, numbered oldest first."""
    return _numbered_points(ticker_performance(summary, "news_article_count"))


def stored_chart_points(summary: DataFrame, performance: DataFrame) -> DataFrame:
    """Return the same series as ``chart_points`` using the precomputed moving averages."""
    article_counts = summary.select(*BAR_KEY, "news_article_count")
    return _numbered_points(
        performance.join(hint_shuffle_join(article_counts), list(BAR_KEY))
    )


def _numbered_points(df: DataFrame) -> DataFrame:
    return df.select(
        "ticker",
        F.row_number().over(ticker_window()).alias("position"),
        "date",
        "close",
        "avg_close_7d",
        "avg_close_30d",
        "news_article_count",
    )


def newest_article_first() -> list[Column]:
    """Return the news feed sort order: publish time descending, nulls first, with text columns as tiebreakers."""
    return [
        F.desc_nulls_first("published_at"),
        *map(F.asc_nulls_last, ("url", "title", "source", "description")),
    ]


def news_feed(articles: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return each ticker's latest articles, with a formatted date and HTML-escaped text."""
    return top_n_per_key(articles, ["ticker"], newest_article_first(), limit).select(
        "ticker",
        "position",
        F.date_format("published_date", "MMM dd, yyyy").alias("date_text"),
        *(
            escape_html(F.col(column)).alias(f"{column}_html")
            for column in ("title", "source", "description", "url")
        ),
    )
