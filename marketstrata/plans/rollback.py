"""Roll back bad loads, restoring the record versions they superseded.

Rows are written to quarantine before they are removed from the raw tables. The repair step then reads
from quarantine, so an interrupted rollback can be completed by rerunning it. Responses stay in the
ledgers and are not ingested again.
"""

import datetime as dt
import re
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.epochs import (
    MILLIS_PER_DAY,
    day_of_millis,
    midnight_micros,
    utc_time,
)
from marketstrata.incremental.refresh import DERIVED_FROM, stage_batch
from marketstrata.models.silver import ARTICLE_KEY
from marketstrata.models.store import STORED_BARS
from marketstrata.operators.joins import filter_by_hashes
from marketstrata.plans.build import building
from marketstrata.session import run_concurrently
from marketstrata.sources import files
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.scratch import materialize_as_parquet
from marketstrata.sources.tables import Version

QUARANTINE_TABLES = {
    RAW_PRICES: "withdrawn_stock_prices",
    RAW_NEWS: "withdrawn_news_articles",
}
# The slice holding a raw table's initial historical data.
_HISTORY = "history"
# Matches file names that need no URL encoding and contain no glob characters.
_PLAIN_NAME = re.compile(r"[\w.-]+", re.ASCII)


@dataclass(frozen=True)
class Period:
    """An ingestion time range from ``start`` (inclusive) to ``end`` (exclusive), both at midnight UTC."""

    start: dt.date
    end: dt.date

    def holds_raw(self) -> Column:
        return F.col("ingested_at").between(
            midnight_micros(self.start), midnight_micros(self.end) - 1
        )

    def screen(self, versions: DataFrame) -> DataFrame:
        """Return the decoded record versions ingested outside this period."""
        start, end = (
            utc_time(F.lit(midnight_micros(day))) for day in (self.start, self.end)
        )
        return versions.where(
            (F.col("ingested_at") < start) | (F.col("ingested_at") >= end)
        )


def _split_history_by_file(raw: Version) -> Version:
    """Split the history slice into one slice per file, if it is an unpartitioned directory."""
    slices = dict(raw.slices)
    folder = slices.pop(_HISTORY)
    file_names = {path.rsplit("/", 1)[1] for path in raw.read([_HISTORY]).inputFiles()}
    if len(file_names) < 2 or not file_names.issubset(
        filter(_PLAIN_NAME.fullmatch, files.list_names(raw.table.spark, folder))
    ):
        return raw
    return replace(
        raw,
        slices=slices
        | {f"{_HISTORY}/{name}": f"{folder}/{name}" for name in sorted(file_names)},
    )


def _quarantine_period(lake: Lake, table: str, period: Period) -> int:
    """Quarantine the period's rows and return their count. Only affected loads and history files are rewritten."""
    raw = lake.table(table).current()
    # Rows stored outside the table's data directories belong to its initial history.
    data_dir = F.nullif(
        F.regexp_extract("_metadata.file_path", rf"/{table}/(data/[0-9a-f]{{32}})/", 1),
        F.lit(""),
    )
    location_col = F.coalesce(
        data_dir, F.concat(F.lit(f"{_HISTORY}/"), "_metadata.file_name")
    )
    counts = dict(
        raw.read().where(period.holds_raw()).groupBy(location_col).count().collect()
    )
    locations = set(counts)
    if _HISTORY in raw.slices and any(
        location.startswith(_HISTORY) for location in locations
    ):
        raw, locations = _split_history_by_file(raw), locations | {_HISTORY}
    affected_slices = {
        name
        for name, path in raw.slices.items()
        if name in locations or path in locations
    }
    df = raw.read(affected_slices)
    name = f"rollback-{raw.number:06d}"
    quarantine = lake.table(QUARANTINE_TABLES[table]).current()
    write_jobs = (
        [partial(quarantine.add, df.where(period.holds_raw()), name)]
        if affected_slices or not quarantine.slices
        else []
    )
    if affected_slices:
        write_jobs.append(
            partial(
                raw.add, df.where(~period.holds_raw()), name, instead_of=affected_slices
            )
        )
    for draft in run_concurrently(lake.spark, *write_jobs):
        draft.publish()
    return sum(counts.values())


def _same_day_filter(bars: DataFrame) -> Column:
    """Build a Parquet pushdown predicate for raw bars that may fall on the same day as any of ``bars``."""
    lower_bound, upper_bound = bars.agg(
        F.min("date") - MILLIS_PER_DAY, F.max("date") + MILLIS_PER_DAY
    ).first()
    return F.col("date").between(lower_bound, upper_bound) | F.isnull("date")


def _get_affected_versions(lake: Lake, table: str, period: Period) -> DataFrame:
    """Return the period's quarantined rows and all remaining versions of the same bars or articles."""
    key_hash = (
        F.xxhash64(*ARTICLE_KEY)
        if table == RAW_NEWS
        else F.xxhash64("ticker", day_of_millis(F.col("date")))
    )
    quarantined = (
        lake.read(QUARANTINE_TABLES[table])
        .where(period.holds_raw())
        .withColumn("key_hash", key_hash)
    )
    # All versions of a bar fall on the same day, but versions of an article can have any date.
    candidates = (
        lake.read(table)
        if table == RAW_NEWS
        else lake.read(table).where(_same_day_filter(quarantined))
    )
    remaining = filter_by_hashes(
        candidates.withColumn("key_hash", key_hash), quarantined, "key_hash"
    )
    return materialize_as_parquet(
        remaining.unionByName(quarantined, allowMissingColumns=True).drop("key_hash"),
        "rollback",
    )


def roll_back(lake: Lake, period: Period) -> dict[str, int]:
    """Quarantine rows ingested in ``period``, repair the gold tables and return the count removed per raw table.

    An incrementally maintained lake recomputes only the affected months; any other is fully rebuilt.
    """
    counts = run_concurrently(
        lake.spark,
        *(
            partial(_quarantine_period, lake, table, period)
            for table in QUARANTINE_TABLES
        ),
    )
    if lake.table(STORED_BARS).exists():
        affected = run_concurrently(
            lake.spark,
            *(
                partial(_get_affected_versions, lake, name, period)
                for name in QUARANTINE_TABLES
            ),
        )
        stage_batch(
            lake,
            dict(zip(QUARANTINE_TABLES, affected)),
            DERIVED_FROM.keys(),
            screen=period.screen,
        ).publish()
    else:
        with building(lake) as build:
            build.publish()
    return dict(zip(QUARANTINE_TABLES, counts))
