"""Upsert raw rows into the stored silver tables.

A stored table holds the latest version of every key ingested. An invalid or retracted version is
kept as a tombstone: it is hidden from readers and stops a late-arriving older version from reappearing.
Only the stored rows that may share a key with the batch are shuffled; the rest are copied unchanged.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.models import bronze, silver
from marketstrata.models.silver import (
    ARTICLE_KEY,
    ARTICLE_PRECEDENCE,
    BAR_KEY,
    BAR_PRECEDENCE,
)
from marketstrata.models.store import (
    ARTICLE_KEYS,
    STORED_ARTICLES,
    STORED_BARS,
    read_stored_bars,
)
from marketstrata.operators.joins import filter_by_hashes, split_by_keys
from marketstrata.operators.selection import (
    deduplicate_by_precedence,
    filter_by_keys,
    top_n_per_key,
)
from marketstrata.session import run_concurrently
from marketstrata.sources.lake import Lake
from marketstrata.sources.scratch import materialize
from marketstrata.sources.tables import Version, month_number, get_month_partitions

# Enough for 30 bars of a ticker that trades normally.
_RECENT_MONTHS = 3

# Filters rolled-back versions out of both stored and incoming rows before deduplication.
RowFilter = Callable[[DataFrame], DataFrame]


def all_versions(versions: DataFrame) -> DataFrame:
    return versions


@dataclass(frozen=True)
class MergeResult:
    """The result of merging a batch into a silver table: an unpublished ``draft`` and the affected ``months``.

    The lookup table drafts in ``lookups`` must be published before ``draft``.
    """

    draft: Version
    months: set[str]
    lookups: Sequence[Version]

    def as_if_all_new(self) -> Self:
        """Return a copy with every month marked as affected, for the initial build of a gold table."""
        return replace(self, months=set(self.draft.slices))


@dataclass(frozen=True)
class PriceMergeResult(MergeResult):
    """A merge result whose ``extents`` hold the batch's ``first`` and ``last`` date per ticker and month."""

    extents: DataFrame

    def as_if_all_new(self) -> Self:
        is_first_batch = self.draft.number == 1
        return replace(
            super().as_if_all_new(),
            extents=(
                self.extents
                if is_first_batch
                else _monthly_date_ranges(self.draft.read())
            ),
        )


@dataclass(frozen=True)
class NewsMergeResult(MergeResult):
    """A merge result whose ``days`` hold the ticker and ``date`` of valid articles in, or possibly replaced by, the batch."""

    days: DataFrame

    def with_days_found(self) -> Self:
        """Return a copy with ``days`` deduplicated and materialized, and ``months`` limited to those days."""
        days = materialize(self.days.distinct())
        return replace(
            self, days=days, months=get_month_partitions(days, F.col("date"))
        )


def split_months_by_keys(
    stored: Version, months: Collection[str], batch: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``split_by_keys`` to ``months`` of a table. Only the unmatched rows use a separate scan per month."""
    candidates, _ = split_by_keys(stored.read(months, batch.schema), batch, key_cols)
    _, unmatched = split_by_keys(
        stored.read_by_month(months, batch.schema), batch, key_cols
    )
    return candidates, unmatched


def _monthly_date_ranges(bars: DataFrame) -> DataFrame:
    by_month = bars.groupBy("ticker", F.trunc("date", "month").alias("month"))
    return by_month.agg(F.min("date").alias("first"), F.max("date").alias("last"))


def merge_prices(
    lake: Lake, raw_prices: DataFrame, screen: RowFilter = all_versions
) -> PriceMergeResult:
    """Upsert raw prices. A bar's key determines its partition, so only the batch's months are read and rewritten."""
    stored = lake.table(STORED_BARS).current()
    batch = silver.nullify_non_finite_prices(bronze.decoded_prices(raw_prices))
    date_ranges = materialize(_monthly_date_ranges(batch))
    months = get_month_partitions(date_ranges, F.col("month"))
    candidates, unmatched = split_months_by_keys(stored, months, batch, BAR_KEY)
    merged = deduplicate_by_precedence(
        screen(batch.unionByName(candidates)), BAR_KEY, BAR_PRECEDENCE
    )
    return PriceMergeResult(
        stored.replace_months(months, merged, F.col("date"), screen(unmatched)),
        months,
        [],
        date_ranges,
    )


def _key_months(articles: DataFrame) -> DataFrame:
    month = F.trunc(F.col("published_at").cast("date"), "month")
    return articles.select(
        F.xxhash64(*ARTICLE_KEY).alias("key_hash"), month.alias("month")
    )


def stored_key_months(index: Version, keys: DataFrame) -> DataFrame:
    """Look up the key index entries for these ``key_hash`` values, reading only the matching buckets."""
    buckets = [
        bucket_id
        for (bucket_id,) in keys.select(index.buckets.of()).distinct().collect()
    ]
    return filter_by_hashes(index.read_buckets(buckets), keys, "key_hash")


def _key_index_entries(index: Version, keys: DataFrame) -> DataFrame:
    """Return each key's months from the batch and the key index, flagging entries not yet indexed as ``is_new``."""
    entries = keys.withColumn("is_new", F.lit(True))
    if index.slices:
        entries = entries.unionByName(
            stored_key_months(index, keys).withColumn("is_new", F.lit(False))
        )
    return entries.groupBy(keys.columns).agg(F.bool_and("is_new").alias("is_new"))


def merge_news(
    lake: Lake, raw_news: DataFrame, screen: RowFilter = all_versions
) -> NewsMergeResult:
    """Upsert raw news. An edit can move an article to another month, so an index tracks each key's partitions.

    The index is append-only. A stale entry or a hash collision can cause an unnecessary partition
    rewrite, but never an incorrect row.
    """
    stored, index = (
        lake.table(STORED_ARTICLES).current(),
        lake.table(ARTICLE_KEYS).current(),
    )
    batch = bronze.decoded_articles(raw_news)
    month = F.col("month")
    if stored.slices and not index.slices:
        index = index.replace_months(
            stored.slices, _key_months(stored.read()), month
        ).publish()
    entries = materialize(_key_index_entries(index, _key_months(batch)))
    months = get_month_partitions(entries, month)
    candidates, unmatched = split_months_by_keys(stored, months, batch, ARTICLE_KEY)
    versions = batch.unionByName(candidates)

    def merge_articles() -> Version:
        merged = deduplicate_by_precedence(
            screen(versions), ARTICLE_KEY, ARTICLE_PRECEDENCE
        )
        return stored.replace_months(
            months, merged, F.col("published_at"), screen(unmatched)
        )

    def extend_index() -> Version:
        new_entries = entries.where("is_new").drop("is_new")
        changed_months = (
            get_month_partitions(new_entries, month) if index.slices else months
        )
        return index.replace_months(
            changed_months,
            new_entries,
            month,
            index.read_by_month(changed_months, new_entries.schema),
        )

    draft, index_draft = run_concurrently(lake.spark, merge_articles, extend_index)
    days = silver.clean_articles(versions).select(
        "ticker", F.col("published_date").alias("date")
    )
    return NewsMergeResult(draft, months, [index_draft], days)


def last_stored_bars(
    version: Version, months: Collection[str], tickers: DataFrame, num_bars: int
) -> DataFrame:
    """Return the latest ``num_bars`` bars for each of ``tickers`` within ``months``.

    The most recent months are usually enough. Older partitions are searched only for tickers with
    too few recent bars, such as new listings and halted stocks.
    """
    months = sorted(months, key=month_number)
    older_months = months[:-_RECENT_MONTHS]
    recent_months = months[-_RECENT_MONTHS:]
    recent_bars = read_stored_bars(version, recent_months)
    bars = recent_bars.join(tickers, "ticker", "left_semi")
    if older_months:
        bars = bars.unionByName(
            filter_by_keys(
                read_stored_bars(version, older_months),
                _tickers_with_too_few_bars(num_bars, tickers, recent_bars),
            )
        )
    return top_n_per_key(bars, ["ticker"], [F.desc("date")], num_bars).drop("position")


def _tickers_with_too_few_bars(
    min_bars: int, tickers: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return the ``tickers`` with fewer than ``min_bars`` rows in ``bars``, materialized to avoid recomputation."""
    tagged_rows = tickers.selectExpr("ticker", "true AS wanted").union(
        bars.selectExpr("ticker", "false")
    )
    has_too_few_bars = F.bool_or("wanted") & (F.count_if(~F.col("wanted")) < min_bars)
    return materialize(
        tagged_rows.groupBy("ticker")
        .agg(has_too_few_bars.alias("is_short"))
        .where("is_short")
        .select("ticker")
    )


def get_adjacent_bars(
    version: Version,
    boundaries: DataFrame,
    boundary_months: Collection[int],
    direction: int,
    num_bars: int,
) -> DataFrame:
    """Return the ``num_bars`` bars just before (``direction`` -1) or after (1) each ticker's ``edge`` date.

    ``boundary_months`` holds the ``month_number`` of every ``edge`` date. Nearby partitions are searched
    first, and more distant ones only for tickers with too few bars.
    """
    offsets = {
        month: [
            direction * (month_number(month) - boundary) for boundary in boundary_months
        ]
        for month in version.slices
    }
    near_months = [
        month
        for month in offsets
        if any(0 <= offset < _RECENT_MONTHS for offset in offsets[month])
    ]
    far_months = [
        month
        for month in offsets
        if any(offset >= _RECENT_MONTHS for offset in offsets[month])
    ]

    day_offset = direction * F.datediff("date", "edge")
    is_near = (
        direction * F.expr("12 * (year(date) - year(edge)) + month(date) - month(edge)")
        < _RECENT_MONTHS
    )
    bars = (
        read_stored_bars(version, near_months)
        .join(boundaries, "ticker")
        .where((day_offset > 0) & is_near)
    )
    if far_months:
        far_bars = filter_by_keys(
            read_stored_bars(version, far_months),
            _tickers_with_too_few_bars(num_bars, boundaries, bars),
        )
        bars = bars.unionByName(far_bars.join(boundaries, "ticker").where(~is_near))
    return top_n_per_key(bars, ["ticker"], [day_offset], num_bars).drop(
        "position", "edge"
    )
