"""Silver layer: the latest version of each bar and article, provided that version is valid.

Step order matters. Deduplication runs before validation, so an invalid or retracted latest version
removes its key; there is no fallback to an older valid version.

Deduplication uses the raw epoch values, which sort the same way as the timestamps they represent,
so only the remaining rows need converting. A ticker then has at most one bar per day, so downstream
per-ticker windows are bounded by the number of days regardless of polling frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import day_of_millis, utc_time
from marketstrata.functions.numbers import finite, percent_change, round_half_away
from marketstrata.models.bronze import PRICE_COLUMNS, TEXT_COLUMNS
from marketstrata.operators.selection import deduplicate_by_precedence

BAR_KEY = ("ticker", "date")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
# The url is compared untrimmed, and an article found under two tickers counts for both.
ARTICLE_KEY = ("ticker", "url")

# Ingestion time takes precedence; the other columns break ties so results do not depend on row order.
BAR_PRECEDENCE = ("ingested_at", "volume", "close", "open", "high", "low")
ARTICLE_PRECEDENCE = ("ingested_at", "published_at", "title", "source", "description")

# Placeholder title that the news provider uses for retracted articles.
RETRACTED_TITLE = "[Removed]"


def nullify_non_finite_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with null."""
    return bars.withColumns({name: finite(F.col(name)) for name in PRICE_COLUMNS})


def bar_versions(raw_prices: DataFrame) -> DataFrame:
    """Convert each raw bar's date key and nullify non-finite prices. ``ingested_at`` stays an epoch value."""
    return nullify_non_finite_prices(raw_prices).withColumn(
        "date", day_of_millis(F.col("date"))
    )


def newest_bars(raw_prices: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each bar, valid or not, per ``within`` group."""
    newest = deduplicate_by_precedence(
        bar_versions(raw_prices), (*BAR_KEY, *within), BAR_PRECEDENCE
    )
    return newest.withColumn("ingested_at", utc_time(F.col("ingested_at")))


def newest_articles(
    raw_news: DataFrame, within: Sequence[str] = (), through: str = "description"
) -> DataFrame:
    """Return the latest version of each article, untrimmed, per ``within`` group.

    Only the ``ARTICLE_PRECEDENCE`` columns up to and including ``through`` are returned. Later columns
    only break ties between rows that match on the earlier ones, so they need not be read or shuffled.
    """
    precedence = ARTICLE_PRECEDENCE[: ARTICLE_PRECEDENCE.index(through) + 1]
    newest = deduplicate_by_precedence(raw_news, (*ARTICLE_KEY, *within), precedence)
    return newest.withColumns(
        {name: utc_time(F.col(name)) for name in ("published_at", "ingested_at")}
    )


def is_traded() -> Column:
    """Return a predicate for bars with positive volume and a non-null close."""
    return F.expr("volume > 0 AND close IS NOT NULL")


def is_valid_article() -> Column:
    """Return a predicate for non-retracted articles with a non-blank title. Apply it before trimming."""
    title = F.col("title")
    return title.isNotNull() & (F.trim(title) != "") & (title != RETRACTED_TITLE)


def daily_return_pct() -> Column:
    """Return the percent change from open to close, or null if the open is null or zero."""
    return round_half_away(percent_change(F.col("close"), F.col("open")))


def clean_bars(newest: DataFrame) -> DataFrame:
    """Filter deduplicated bars to traded ones and add the daily return and price range."""
    return newest.where(is_traded()).select(
        *BAR_KEY,
        *BAR_VALUE_COLUMNS,
        daily_return_pct().alias("daily_return_pct"),
        round_half_away(F.col("high") - F.col("low")).alias("price_range"),
        "ingested_at",
    )


def clean_articles(newest: DataFrame, *extra_columns: Column) -> DataFrame:
    """Filter deduplicated articles to valid ones, trim text, and add ``published_date`` and ``extra_columns``."""
    return newest.where(is_valid_article()).select(
        "ticker",
        *(F.trim(name).alias(name) for name in TEXT_COLUMNS if name in newest.columns),
        "published_at",
        "ingested_at",
        F.col("published_at").cast("date").alias("published_date"),
        *extra_columns,
    )


def bars(raw_prices: DataFrame) -> DataFrame:
    """Build the silver price model: one row per ticker and traded day."""
    return clean_bars(newest_bars(raw_prices))


def articles(raw_news: DataFrame, through: str = "description") -> DataFrame:
    """Build the silver news model: one row per ticker and valid article. See ``newest_articles``."""
    return clean_articles(newest_articles(raw_news, through=through))
