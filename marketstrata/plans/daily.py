"""The daily run: load both feeds, update the models, test them, and validate the summary.

Every step is atomic and idempotent. A run that was interrupted at any point can be completed by
rerunning it, with no cleanup.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketstrata.incremental.refresh import StagedUpdate, stage_new_loads
from marketstrata.ingest.loads import LoadReport, load_feeds
from marketstrata.models.silver import BAR_KEY, bar_versions
from marketstrata.models.store import (
    NEWS_VOLUME,
    PERFORMANCE,
    SUMMARY,
    read_stored_articles,
    read_stored_bars,
)
from marketstrata.models.views import SILVER_NEWS, SILVER_PRICES, read_model
from marketstrata.operators.joins import (
    broadcast_if_small,
    measure_bytes,
    hint_shuffle_join,
)
from marketstrata.plans.build import ProgressCallback, quietly
from marketstrata.plans.resume import resumed_or_new_build
from marketstrata.quality.gate import ValidationResult, validate
from marketstrata.quality.structure import (
    MODEL_CONSTRAINTS,
    format_test_results,
    run_model_tests,
)
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.scratch import materialize


@dataclass(frozen=True)
class RunReport:
    """The load, test and validation results of a run. ``verdict`` is None if a structural test failed."""

    loads: Sequence[LoadReport]
    tests: Sequence[Row]
    verdict: ValidationResult | None

    @property
    def ok(self) -> bool:
        return self.verdict is not None and self.verdict.success

    def lines(self) -> Iterator[str]:
        for load in self.loads:
            yield from load.lines()
        yield format_test_results(self.tests)
        yield str(self.verdict or "quality gate skipped: a model test failed")


def _run_quality_checks(
    loads: Sequence[LoadReport], models: Mapping[str, DataFrame], inputs: InputReader
) -> RunReport:
    tests = run_model_tests(models, inputs.read("ticker_universe"))
    return RunReport(
        loads,
        tests,
        validate(models[SUMMARY]) if all(test.passed for test in tests) else None,
    )


def run_daily(
    inputs: InputReader,
    lake: Lake,
    access_key: str,
    gated: bool = False,
    on_step: ProgressCallback = quietly,
) -> RunReport:
    """Load the landed data from ``inputs`` into ``lake`` and rebuild its gold tables.

    A new lake is bootstrapped from any raw tables in ``inputs``, which are not modified. An empty
    feed raises ``EmptyLoadError`` before anything is built. Gold is published as soon as it is
    written, unless the run is ``gated``, in which case readers see the previous tables until every
    check has passed. ``on_step`` is called after the loads and after each gold table is published.
    If a previous run published only some gold tables, the rest are published without recomputation,
    unless the raw tables have changed.
    """
    loads = load_feeds(inputs, lake.with_history(inputs), access_key)
    on_step("loads")
    with resumed_or_new_build(lake) as build:
        if not gated:
            build.publish(on_step)
        report = _run_quality_checks(loads, build.models, inputs)
    if gated and report.ok:
        build.publish(on_step)
    return report


def _get_updated_models(update: StagedUpdate, lake: Lake) -> dict[str, DataFrame]:
    """Return the silver and gold models with ``update`` applied, whether or not it is published."""
    if not update.merges:
        return {name: read_model(lake, name) for name in MODEL_CONSTRAINTS}
    return {
        SILVER_PRICES: read_stored_bars(update.merges[RAW_PRICES].draft),
        SILVER_NEWS: read_stored_articles(update.merges[RAW_NEWS].draft),
        **{name: draft.read() for name, draft in update.gold.items()},
    }


def run_daily_incrementally(
    inputs: InputReader,
    lake: Lake,
    access_key: str,
    gated: bool = False,
    allow_empty: bool = False,
) -> RunReport:
    """Produce the same gold tables as ``run_daily``, rewriting only the months affected by new loads.

    Only the first incremental run reads historical raw rows. After it, the lake rejects full rebuilds.
    Loads that a ``gated`` run does not publish stay in the raw tables and are reapplied by the next run.
    """
    loads = load_feeds(inputs, lake.with_history(inputs), access_key, allow_empty)
    update = stage_new_loads(lake)
    if not gated:
        update.publish()
    report = _run_quality_checks(loads, _get_updated_models(update, lake), inputs)
    if gated and report.ok:
        update.publish()
    return report


def summary_with_performance(lake: Lake) -> DataFrame:
    """Return the stored daily summary joined with its rolling metrics."""
    return lake.read(SUMMARY).join(
        hint_shuffle_join(lake.read(PERFORMANCE).drop("close", "volume")), list(BAR_KEY)
    )


def with_provenance(summary: DataFrame, lake: Lake) -> DataFrame:
    """Add the day's news ``sources`` and counts of the bar's ``raw_versions`` and the ticker's ``raw_articles``."""
    version_counts = (
        bar_versions(lake.read(RAW_PRICES))
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("raw_versions"))
    )
    article_counts = materialize(
        lake.read(RAW_NEWS).groupBy("ticker").agg(F.count("*").alias("raw_articles"))
    )
    # Join the per-ticker counts to the narrow side first, to avoid shuffling the wide summary rows by ticker.
    raw_counts = version_counts.join(
        broadcast_if_small(article_counts, measure_bytes(article_counts)),
        "ticker",
        "left",
    )
    return (
        summary.join(
            hint_shuffle_join(lake.read(NEWS_VOLUME).select(*BAR_KEY, "sources")),
            list(BAR_KEY),
            "left",
        )
        .join(hint_shuffle_join(raw_counts), list(BAR_KEY))
        .fillna({"raw_articles": 0})
    )
