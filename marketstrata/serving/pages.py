"""Single-ticker pages and ad hoc SQL queries over a built lake.

Tickers and other parameters are bound as values and never interpolated into SQL, so they are safe
from SQL injection. A page scans only the gold files in its ticker's bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.models.bronze import TEXT_COLUMNS
from marketstrata.models.silver import BAR_VALUE_COLUMNS
from marketstrata.models.store import NEWS_VOLUME, PERFORMANCE, SUMMARY
from marketstrata.models.views import SILVER_NEWS, read_ticker, register_views
from marketstrata.serving.overview import FEED_LENGTH, newest_article_first
from marketstrata.sources.lake import Lake


class UnknownTickerError(LookupError):
    """Raised when a page is requested for a ticker that has no bars."""


def choose_ticker(bars: DataFrame, ticker: str | None) -> str | None:
    """Check that ``ticker`` has bars and return it. Defaults to the first ticker alphabetically, or None if empty."""
    if ticker is None:
        return bars.agg(F.min("ticker")).first()[0]
    if bars.where(F.col("ticker") == ticker).isEmpty():
        raise UnknownTickerError(f"There is no daily summary for {ticker!r}.")
    return ticker


def choose_stored_ticker(
    lake: Lake, ticker: str | None, table: str = SUMMARY
) -> str | None:
    """Apply ``choose_ticker`` to a gold table that has one row per bar."""
    return choose_ticker(
        lake.read(table) if ticker is None else read_ticker(lake, table, ticker), ticker
    )


def _newest_day_first() -> list[Column]:
    return [F.desc_nulls_first("date")]


def apply_column_case(df: DataFrame, upper_case: bool) -> DataFrame:
    return df.toDF(*map(str.upper, df.columns)) if upper_case else df


@dataclass(frozen=True)
class Page:
    """A single-ticker view of ``columns`` from ``model``, sorted by ``order`` and optionally limited to ``length``."""

    model: str
    columns: Sequence[str]
    order: Callable[[], list[Column]] = _newest_day_first
    length: int | None = None

    def read(
        self, lake: Lake, ticker: str | None = None, upper_case: bool = False
    ) -> DataFrame:
        """Read the page for a ticker, which must exist in the lake's daily summary."""
        ticker = choose_stored_ticker(lake, ticker)
        return self.render(read_ticker(lake, self.model, ticker), ticker, upper_case)

    def render(
        self, df: DataFrame, ticker: str | None, upper_case: bool = False
    ) -> DataFrame:
        """Build the page for a ticker resolved by ``choose_ticker``, with a 1-based ``position`` column."""
        df = df.where(F.col("ticker") == F.lit(ticker))
        order = self.order()
        if self.length:
            df = df.orderBy(*order).limit(self.length)
        position = F.row_number().over(Window.partitionBy("ticker").orderBy(*order))
        # A page has one row per day or a small row limit, so it is safe to sort in a single partition.
        page = (
            df.repartition(1)
            .select(position.alias("position"), *self.columns)
            .sortWithinPartitions("position")
        )
        return apply_column_case(page, upper_case)


HISTORY_PAGE = Page(
    SUMMARY,
    (
        "date",
        *BAR_VALUE_COLUMNS,
        "daily_return_pct",
        "price_range",
        "news_article_count",
    ),
)
PERFORMANCE_PAGE = Page(
    PERFORMANCE,
    ("date", "close", "avg_close_7d", "avg_close_30d", "avg_daily_return_7d"),
)
NEWS_VOLUME_PAGE = Page(NEWS_VOLUME, ("date", "article_count", "sources"))
ARTICLES_PAGE = Page(
    SILVER_NEWS, ("published_date", *TEXT_COLUMNS), newest_article_first, FEED_LENGTH
)

PAGES = {
    "history": HISTORY_PAGE,
    "performance": PERFORMANCE_PAGE,
    "news-volume": NEWS_VOLUME_PAGE,
    "articles": ARTICLES_PAGE,
}


def read_sql(
    lake: Lake,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Register the lake's models as views and run a SQL query, binding ``:name`` placeholders to ``parameters``."""
    register_views(lake)
    return apply_column_case(
        lake.spark.sql(query, args=dict(parameters or {})), upper_case
    )
