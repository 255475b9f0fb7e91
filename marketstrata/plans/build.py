"""The full build: bronze and silver as views and gold as tables, in dependency order."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.models.store import (
    GOLD_MODELS,
    STORED_ARTICLES,
    STORED_BARS,
    draft_gold,
)
from marketstrata.models.views import (
    MODEL_LAYERS,
    SILVER_NEWS,
    SILVER_PRICES,
    Models,
    read_model,
)
from marketstrata.session import cached, run_concurrently, create_local_df
from marketstrata.sources.lake import Lake
from marketstrata.sources.scratch import materialize
from marketstrata.sources.tables import UpdateConflict, Version

ProgressCallback = Callable[[str], None]


def quietly(step: str) -> None:
    """No-op progress callback."""


@dataclass(frozen=True)
class Build:
    """A build's staged gold ``drafts`` and its silver and gold ``models``. Gold models read from the drafts."""

    models: Mapping[str, DataFrame]
    drafts: Mapping[str, Version]

    def publish(self, on_step: ProgressCallback = quietly) -> None:
        """Replace the lake's gold tables one at a time, calling ``on_step`` with each table's name."""
        for name, draft in self.drafts.items():
            draft.publish()
            on_step(name)


@contextmanager
def building(lake: Lake) -> Iterator[Build]:
    """Build new gold tables concurrently from the lake's raw tables, and stage them without publishing.

    Silver stays cached until the context exits, so the raw tables are deduplicated once for all
    gold tables and for any checks inside the ``with`` block.
    """
    if lake.table(STORED_BARS).exists() or lake.table(STORED_ARTICLES).exists():
        raise UpdateConflict(
            f"{lake.root} is kept incrementally; a rebuild would leave its silver tables behind."
        )
    models = Models(lake).silver_and_gold()
    with cached(models[SILVER_PRICES]), cached(models[SILVER_NEWS]):
        versions = run_concurrently(
            lake.spark,
            *(partial(draft_gold, lake, name, models[name]) for name in GOLD_MODELS),
        )
        drafts = dict(zip(GOLD_MODELS, versions))
        yield Build(
            models | {name: draft.read() for name, draft in drafts.items()}, drafts
        )


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its layer, materialization, row and ticker counts, and date range."""

    def select_ticker_days(name: str, df: DataFrame) -> DataFrame:
        day = (
            F.col("date")
            if "date" in df.columns
            else F.col("published_at").cast("date")
        )
        return df.select(F.lit(name).alias("model"), "ticker", day.alias("day"))

    combined_df = reduce(
        DataFrame.unionByName,
        (select_ticker_days(name, df) for name, df in models.items()),
    )
    stats_df = combined_df.groupBy("model").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    metadata = [
        (name, MODEL_LAYERS[name], "table" if name in GOLD_MODELS else "view")
        for name in models
    ]
    metadata_df = create_local_df(
        combined_df.sparkSession,
        metadata,
        "model STRING, layer STRING, materialized STRING",
    )
    return metadata_df.join(stats_df, "model", "left").fillna(
        0, ["row_count", "ticker_count"]
    )


def build_models(lake: Lake) -> DataFrame:
    """Rebuild and publish the gold tables, and return the ``describe_models`` output for all seven models."""
    with building(lake) as build:
        build.publish()
        bronze = {
            name: read_model(lake, name)
            for name in MODEL_LAYERS
            if name not in build.models
        }
        return materialize(describe_models({**bronze, **build.models}))
