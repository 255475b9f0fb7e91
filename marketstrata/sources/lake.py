"""Data lake layout: the tables in each layer and their storage paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketstrata.sources.inputs import InputReader
from marketstrata.sources.schemas import SCHEMAS
from marketstrata.sources.scratch import new_scratch_path
from marketstrata.sources.tables import Table

RAW_PRICES = "raw_stock_prices"
RAW_NEWS = "raw_news_articles"

LAYERS = {
    "raw": (RAW_PRICES, RAW_NEWS),
    "ledger": ("price_answers", "news_answers"),
    "quarantine": (
        "price_lines",
        "price_fetch_errors",
        "news_fetch_errors",
        "summary_violations",
        "model_test_failures",
        "withdrawn_stock_prices",
        "withdrawn_news_articles",
    ),
    # Only incremental jobs materialize the silver layer; a full build reads it as views.
    "silver": (
        "newest_bars",
        "newest_articles",
        "article_keys",
        "article_sightings",
        "applied_loads",
    ),
    "gold": (
        "gold_daily_stock_summary",
        "gold_ticker_performance",
        "gold_news_volume",
        "gold_latest_performance",
        "gold_news_sentiment",
        "gold_coverage_runs",
        "gold_load_quality",
    ),
}
_LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}
# Bucket columns for tables that are usually filtered to a few values of one column.
_BUCKET_BY = {
    "gold_daily_stock_summary": "ticker",
    "gold_ticker_performance": "ticker",
    "gold_news_volume": "ticker",
    "article_keys": "key_hash",
}


@dataclass(frozen=True)
class Lake:
    """A collection of tables stored as ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{_LAYER_BY_TABLE[name]}/{name}",
            _BUCKET_BY.get(name),
        )

    def tables(self) -> list[Table]:
        """Return every table in the lake layout, whether or not it has been published."""
        return [self.table(name) for name in _LAYER_BY_TABLE]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def with_history(self, inputs: InputReader) -> "Lake":
        """Initialize each missing raw table as a shallow clone of the matching table in ``inputs``, if any."""
        for name in LAYERS["raw"]:
            if inputs.has(name):
                self.table(name).start_from(inputs.path(name), SCHEMAS[name])
        return self

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return f"{self.root}/checkpoints/{stream_name}"
