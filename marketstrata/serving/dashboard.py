"""Serve the full dashboard from a built lake, for all tickers or a single one.

The ticker list, tiles and charts read only gold tables, so they do not reflect new loads until the
next build. For a single ticker they scan only the files in its bucket.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.models.store import PERFORMANCE, SUMMARY
from marketstrata.models.views import SILVER_NEWS, read_model, read_ticker
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.serving import overview
from marketstrata.serving.pages import UnknownTickerError
from marketstrata.sources.lake import Lake

_TILE_COLUMNS = ("close_text", "delta_text", "volume_text", "range_text", "news_text")
_ARTICLE_MARKDOWN = "### [%s](%s)\n**Source:** *%s* | **Published:** *%s*\n%s"


@dataclass(frozen=True)
class Dashboard:
    """Dashboard data for a ``lake``, optionally filtered to ``ticker``. Lists ``universe`` if the lake has no bars."""

    lake: Lake
    universe: DataFrame
    ticker: str | None = None

    def __post_init__(self) -> None:
        if self.ticker is not None and self._model(SUMMARY).isEmpty():
            is_tracked = not self.universe.where(
                F.col("ticker") == self.ticker
            ).isEmpty()
            if not (is_tracked and self.lake.read(SUMMARY).isEmpty()):
                raise UnknownTickerError(f"{self.ticker!r} is not in the ticker list.")

    def _model(self, name: str) -> DataFrame:
        return (
            read_model(self.lake, name)
            if self.ticker is None
            else read_ticker(self.lake, name, self.ticker)
        )

    def tickers(self) -> DataFrame:
        choices = overview.ticker_choices(self.lake.read(SUMMARY), self.universe)
        return (
            choices
            if self.ticker is None
            else choices.where(F.col("ticker") == self.ticker)
        )

    def tiles(self) -> DataFrame:
        return overview.tiles(overview.summary_headlines(self._model(SUMMARY)), "date")

    def chart(self) -> DataFrame:
        return overview.stored_chart_points(
            self._model(SUMMARY), self._model(PERFORMANCE)
        )

    def feed(self) -> DataFrame:
        """Return the latest articles for the listed tickers, with HTML-escaped text."""
        feed = overview.news_feed(self._model(SILVER_NEWS))
        return (
            feed.join(hint_shuffle_join(self.tickers()), "ticker", "left_semi")
            if self.ticker is None
            else feed
        )

    def items(self) -> DataFrame:
        """Union all four sections into one DataFrame with a row per ticker, ``section`` and ``position``."""
        article_columns = (
            "title_html",
            "url_html",
            "source_html",
            F.coalesce("date_text", F.lit("")),
            "description_html",
        )
        markdown = F.format_string(_ARTICLE_MARKDOWN, *article_columns)
        sections = {
            "selector": self.tickers().select(
                "ticker", "position", F.col("ticker").alias("text")
            ),
            "tile": self.tiles().select(
                "ticker",
                "date",
                F.posexplode(F.array(*_TILE_COLUMNS)).alias("position", "text"),
            ),
            "chart": self.chart(),
            "article": self.feed().select("ticker", "position", markdown.alias("text")),
        }
        sections["tile"] = sections["tile"].withColumn(
            "position", F.col("position") + 1
        )
        section_dfs = (
            df.withColumn("section", F.lit(section)) for section, df in sections.items()
        )
        items = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
        )
        leading_columns = ["ticker", "section", "position", "date", "text"]
        return items.select(
            *leading_columns,
            *(column for column in items.columns if column not in leading_columns),
        )


PARTS = {
    "tickers": Dashboard.tickers,
    "tiles": Dashboard.tiles,
    "chart": Dashboard.chart,
    "feed": Dashboard.feed,
    "dashboard": Dashboard.items,
}
