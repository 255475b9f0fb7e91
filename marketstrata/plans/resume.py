"""Resuming a partially published build without recomputing it.

A build writes all gold tables before publishing any, and publishes the summary first. The other
drafts are recorded under a build ID made of the summary's folder and the raw table versions, so they
can be resumed only while that summary is current and nothing has been loaded or rolled back.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from marketstrata.models.store import (
    NEWS_VOLUME,
    PERFORMANCE,
    STORED_ARTICLES,
    STORED_BARS,
    SUMMARY,
)
from marketstrata.models.views import SILVER_NEWS, SILVER_PRICES, Models
from marketstrata.plans.build import Build, building
from marketstrata.sources import files
from marketstrata.sources.lake import LAYERS, Lake
from marketstrata.sources.tables import Table, Version


@dataclass(frozen=True)
class _StagingTable(Table):
    """A table as staged by one ``build``. Its manifests are never visible to readers of the published table."""

    build: str = ""

    def version_file(self, number: int) -> str:
        return f"{self.path}/staged/{self.build}-{number}.json"


def _get_staging_tables(
    lake: Lake, raw_versions: str, summary: Version
) -> dict[str, _StagingTable]:
    folder = min(summary.slices.values(), default="").rsplit("/", 1)[-1]
    build_id = f"{folder}-{raw_versions}"
    return {
        name: _StagingTable(lake.spark, lake.table(name).path, build=build_id)
        for name in (PERFORMANCE, NEWS_VOLUME)
    }


def _has_expired(draft: Version) -> bool:
    return not all(
        files.exists(draft.table.spark, f"{draft.table.path}/{folder}")
        for folder in draft.slices.values()
    )


def _find_unfinished_build(lake: Lake, raw_versions: str) -> Build | None:
    """Return the current summary's build with its unpublished drafts, or None if there is nothing to resume."""
    summary = lake.table(SUMMARY).current()
    staging_tables = _get_staging_tables(lake, raw_versions, summary)
    is_incremental = any(
        lake.table(name).exists() for name in (STORED_BARS, STORED_ARTICLES)
    )
    if is_incremental or not all(table.exists() for table in staging_tables.values()):
        return None
    staged = {
        name: replace(table.current(), table=lake.table(name))
        for name, table in staging_tables.items()
    }
    drafts = {
        name: draft.rebased()
        for name, draft in staged.items()
        if draft.slices != draft.table.current().slices
    }
    if not drafts or any(map(_has_expired, drafts.values())):
        return None
    gold = {
        name: version.read() for name, version in {SUMMARY: summary, **staged}.items()
    }
    # The summary holds each silver bar of its build exactly once, with all of its columns.
    silver = {
        SILVER_PRICES: gold[SUMMARY].drop("news_article_count"),
        SILVER_NEWS: Models(lake).credited_headlines,
    }
    return Build(silver | gold, drafts)


@contextmanager
def resumed_or_new_build(lake: Lake) -> Iterator[Build]:
    """Resume a partially published build if the raw tables are unchanged, or start a new one with ``building``."""
    raw_versions = "-".join(
        str(lake.table(name).current().number) for name in LAYERS["raw"]
    )
    if unfinished_build := _find_unfinished_build(lake, raw_versions):
        yield unfinished_build
        return
    with building(lake) as build:
        for name, staging_table in _get_staging_tables(
            lake, raw_versions, build.drafts[SUMMARY]
        ).items():
            replace(build.drafts[name], table=staging_table).rebased().publish()
        yield build
