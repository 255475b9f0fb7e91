"""Incrementally refresh stored gold tables from a batch of raw rows."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.incremental.merges import (
    MergeResult,
    NewsMergeResult,
    PriceMergeResult,
    RowFilter,
    all_versions,
    get_adjacent_bars,
    last_stored_bars,
    merge_news,
    merge_prices,
    split_months_by_keys,
)
from marketstrata.models import gold
from marketstrata.models.silver import BAR_KEY, clean_bars
from marketstrata.models.store import (
    LATEST_PERFORMANCE,
    NEWS_VOLUME,
    PERFORMANCE,
    SUMMARY,
    read_stored_articles,
    read_stored_bars,
)
from marketstrata.operators.changes import apply_changes, get_changed_rows
from marketstrata.operators.joins import (
    broadcast_if_small,
    measure_bytes,
    hint_shuffle_join,
    split_by_keys,
)
from marketstrata.session import run_concurrently, create_local_df
from marketstrata.sources.lake import RAW_NEWS, RAW_PRICES, Lake
from marketstrata.sources.scratch import materialize
from marketstrata.sources.tables import Version, month_number, get_month_partitions


def _month_number(date_col: str) -> Column:
    return 12 * F.year(date_col) + F.month(date_col)


def _affected_articles(news: NewsMergeResult, months: Collection[str]) -> DataFrame:
    """Return all articles on the days in ``months`` that ``split_by_keys`` treats as affected."""
    articles = read_stored_articles(news.draft, months).withColumn(
        "date", F.col("published_date")
    )
    return split_by_keys(articles, news.days, BAR_KEY)[0]


def _rebuild_summary_rows(
    prices: PriceMergeResult, news: NewsMergeResult
) -> tuple[DataFrame, DataFrame]:
    """Rebuild the summary for months with new bars, as (rows shuffled for the article count join, rows without news)."""
    articles = read_stored_articles(news.draft, prices.months).withColumn(
        "date", F.col("published_date")
    )
    counts = gold.daily_article_counts(articles)
    matched_bars, unmatched_bars = map(
        clean_bars, split_months_by_keys(prices.draft, prices.months, articles, BAR_KEY)
    )
    return gold.daily_summary(matched_bars, counts), gold.daily_summary(
        unmatched_bars, counts.limit(0)
    )


def _update_article_counts(
    stored: Version, news: NewsMergeResult, months: Collection[str]
) -> tuple[set[str], DataFrame, DataFrame]:
    """Return the summary ``months`` with a changed article count, their recounted rows, and their unaffected rows."""
    affected, _ = split_by_keys(stored.read(months), news.days, BAR_KEY)
    counts = gold.daily_article_counts(_affected_articles(news, months))
    joined = materialize(
        affected.join(hint_shuffle_join(counts), list(BAR_KEY), "left").fillna(
            {"article_count": 0}
        )
    )
    changed_months = get_month_partitions(
        joined.where("article_count != news_article_count"), F.col("date")
    )
    recounted = joined.withColumn("news_article_count", F.col("article_count")).drop(
        "article_count"
    )
    _, unaffected = split_by_keys(
        stored.read_by_month(changed_months), news.days, BAR_KEY
    )
    return (
        changed_months,
        recounted.where(_month_number("date").isin(*map(month_number, changed_months))),
        unaffected,
    )


def _refresh_summary(
    stored: Version, prices: PriceMergeResult, news: NewsMergeResult
) -> Version:
    """Rebuild months with new bars from silver, and rewrite other months only if an article count changed."""
    date_col, (joined_rows, rows_without_news) = F.col("date"), _rebuild_summary_rows(
        prices, news
    )
    if news_only_months := (news.months - prices.months) & stored.slices.keys():
        changed_months, recounted, unaffected = _update_article_counts(
            stored, news, news_only_months
        )
        return stored.replace_months(
            prices.months | changed_months,
            joined_rows.unionByName(recounted),
            date_col,
            rows_without_news,
            unaffected,
        )
    return stored.replace_months(
        prices.months, joined_rows, date_col, rows_without_news
    )


def _refresh_news_volume(stored: Version, news: NewsMergeResult) -> Version:
    """Re-aggregate news volume only for the current and previous publication dates of the batch's articles."""
    date_col = F.col("date")
    if not stored.slices:
        return stored.replace_months(
            news.months,
            gold.news_volume(read_stored_articles(news.draft, news.months)),
            date_col,
        )

    _, unaffected = split_by_keys(stored.read_by_month(news.months), news.days, BAR_KEY)
    return stored.replace_months(
        news.months,
        gold.news_volume(_affected_articles(news, news.months)),
        date_col,
        unaffected,
    )


def _spans(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("ticker").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def recompute_performance(prices: PriceMergeResult) -> tuple[DataFrame, DataFrame]:
    """Return the rolling metrics a batch can affect, and the ``first`` and ``last`` date they cover per ticker.

    A bar affects the next 29 rows, regardless of date gaps. Each ticker is therefore recomputed from
    its first bar in the batch to 29 bars after its last, using the preceding 29 bars as lookback.
    """
    bars = prices.draft
    lookback_size = gold.LONG_WINDOW_BARS - 1
    date_ranges = materialize(_spans(prices.extents))
    month_ranges = _month_ranges(date_ranges)
    maybe_broadcast = partial(
        broadcast_if_small, measured_bytes=measure_bytes(date_ranges)
    )
    first_dates, last_dates = (
        maybe_broadcast(date_ranges.select("ticker", F.col(bound).alias("edge")))
        for bound in ("first", "last")
    )
    preceding_bars, following_bars = run_concurrently(
        date_ranges.sparkSession,
        lambda: get_adjacent_bars(
            bars, first_dates, {first for first, _ in month_ranges}, -1, lookback_size
        ),
        lambda: materialize(
            get_adjacent_bars(
                bars, last_dates, {last for _, last in month_ranges}, 1, lookback_size
            )
        ),
    )
    affected = _filter_to_date_ranges(
        read_stored_bars(bars, _overlapping_months(bars, month_ranges)),
        maybe_broadcast(date_ranges),
    ).unionByName(following_bars)
    with_lookback = affected.withColumn("leads_in", F.lit(False)).unionByName(
        preceding_bars.withColumn("leads_in", F.lit(True))
    )
    recomputed = (
        gold.ticker_performance(with_lookback, "leads_in")
        .where("NOT leads_in")
        .drop("leads_in")
    )
    return recomputed, maybe_broadcast(
        _spans(date_ranges.union(following_bars.select("ticker", "date", "date")))
    )


def _month_ranges(date_ranges: DataFrame) -> Sequence[tuple[int, int]]:
    """Collect the distinct ``first`` to ``last`` ranges as month numbers."""
    return (
        date_ranges.select(_month_number("first"), _month_number("last"))
        .distinct()
        .collect()
    )


def _overlapping_months(
    version: Version, month_ranges: Sequence[tuple[int, int]]
) -> set[str]:
    """Return the table's month partitions that overlap any of ``month_ranges``."""
    return {
        month
        for month in version.slices
        if any(first <= month_number(month) <= last for first, last in month_ranges)
    }


def _filter_to_date_ranges(df: DataFrame, date_ranges: DataFrame) -> DataFrame:
    return (
        df.join(date_ranges, "ticker")
        .where("date BETWEEN first AND last")
        .drop("first", "last")
    )


def _refresh_performance(stored: Version, prices: PriceMergeResult) -> Version:
    """Refresh the rolling metrics, rewriting only the month partitions with changed rows."""
    date_col, bars = F.col("date"), prices.draft
    if not stored.slices:
        return stored.replace_months(
            bars.slices, gold.ticker_performance(read_stored_bars(bars)), date_col
        )

    recomputed, date_ranges = recompute_performance(prices)
    existing = _filter_to_date_ranges(
        stored.read(_overlapping_months(stored, _month_ranges(date_ranges))),
        date_ranges,
    )
    changes = materialize(
        get_changed_rows(existing, recomputed, BAR_KEY, gold.PERFORMANCE_COLUMNS)
    )
    changed_months = get_month_partitions(changes, date_col)
    affected, unaffected = split_months_by_keys(
        stored, changed_months, changes, BAR_KEY
    )
    return stored.replace_months(
        changed_months, apply_changes(affected, changes, BAR_KEY), date_col, unaffected
    )


def _refresh_latest_performance(stored: Version, prices: PriceMergeResult) -> Version:
    tickers = prices.extents.select("ticker").distinct()
    recomputed = gold.latest_performance(
        last_stored_bars(
            prices.draft, prices.draft.slices, tickers, gold.LONG_WINDOW_BARS
        )
    )
    return stored.replace(
        stored.read(if_new=recomputed.schema)
        .join(tickers, "ticker", "left_anti")
        .unionByName(recomputed)
    )


_MERGE_FUNCTIONS = {RAW_PRICES: merge_prices, RAW_NEWS: merge_news}
_REFRESH_FUNCTIONS = {
    SUMMARY: _refresh_summary,
    PERFORMANCE: _refresh_performance,
    NEWS_VOLUME: _refresh_news_volume,
    LATEST_PERFORMANCE: _refresh_latest_performance,
}
# The raw tables that each gold table is derived from.
DERIVED_FROM = {
    SUMMARY: (RAW_PRICES, RAW_NEWS),
    PERFORMANCE: (RAW_PRICES,),
    NEWS_VOLUME: (RAW_NEWS,),
    LATEST_PERFORMANCE: (RAW_PRICES,),
}


@dataclass(frozen=True)
class StagedUpdate:
    """Staged ``gold`` versions keyed by table name, and their upstream silver ``merges`` keyed by raw table."""

    gold: Mapping[str, Version]
    merges: Mapping[str, MergeResult]
    progress: Sequence[Version] = ()

    def publish(self) -> None:
        """Publish gold before silver. If the job fails in between, the retry still sees the old silver
        versions and can find the dates that a re-dated or retracted article must be removed from.
        """
        silver_versions = (
            version
            for merge in self.merges.values()
            for version in (*merge.lookups, merge.draft)
        )
        for version in (*self.gold.values(), *silver_versions, *self.progress):
            version.publish()


def stage_batch(
    lake: Lake,
    batch: Mapping[str, DataFrame],
    gold_tables: Collection[str] = (),
    start_over: bool = False,
    screen: RowFilter = all_versions,
) -> StagedUpdate:
    """Merge new rows from the named raw tables into silver and refresh ``gold_tables``, without publishing.

    ``batch`` needs an entry, possibly empty, for each raw table that ``gold_tables`` depend on. A gold
    table is fully rebuilt from silver when it is new or ``start_over`` is set, and must be included in
    ``gold_tables`` for every subsequent batch.
    """
    if (
        missing := {
            raw_table for name in gold_tables for raw_table in DERIVED_FROM[name]
        }
        - batch.keys()
    ):
        raise ValueError(f"The batch has no entry for {', '.join(sorted(missing))}.")
    merge_tasks = (
        partial(_MERGE_FUNCTIONS[raw_table], lake, df, screen)
        for raw_table, df in batch.items()
    )
    merges = dict(zip(batch, run_concurrently(lake.spark, *merge_tasks)))
    full_refresh_tables = {
        name for name in gold_tables if start_over or not lake.table(name).exists()
    }
    if any(
        RAW_NEWS in DERIVED_FROM[name]
        for name in gold_tables
        if name not in full_refresh_tables
    ):
        merges[RAW_NEWS] = merges[RAW_NEWS].with_days_found()

    def refresh_table(name: str) -> Version:
        stored, sources = lake.table(name).current(), [
            merges[raw_table] for raw_table in DERIVED_FROM[name]
        ]
        if name in full_refresh_tables:
            stored, sources = stored.emptied(), [
                merge.as_if_all_new() for merge in sources
            ]
        return _REFRESH_FUNCTIONS[name](stored, *sources)

    staged_versions = run_concurrently(
        lake.spark, *(partial(refresh_table, name) for name in gold_tables)
    )
    return StagedUpdate(dict(zip(gold_tables, staged_versions)), merges)


def apply_batch(
    lake: Lake, batch: Mapping[str, DataFrame], gold_tables: Collection[str] = ()
) -> None:
    """Stage a batch with ``stage_batch`` and publish the result."""
    stage_batch(lake, batch, gold_tables).publish()


def stage_new_loads(lake: Lake) -> StagedUpdate:
    """Stage an update of all gold tables from the raw rows appended since the last published checkpoint.

    The first run reads all raw rows and replaces any gold tables left by full builds.
    If nothing was appended, the update is empty.
    """
    checkpoint = lake.table("applied_loads").current()
    applied_versions = dict(checkpoint.read().collect()) if checkpoint.slices else {}
    raw_versions = {name: lake.table(name).current() for name in _MERGE_FUNCTIONS}
    if applied_versions == {
        name: version.number for name, version in raw_versions.items()
    }:
        return StagedUpdate({}, {})
    batch = {
        name: version.added_since(applied_versions.get(name, 0))
        for name, version in raw_versions.items()
    }
    update = stage_batch(
        lake, batch, DERIVED_FROM.keys(), start_over=not applied_versions
    )
    checkpoint_df = create_local_df(
        lake.spark,
        [(name, raw_versions[name].number) for name in raw_versions],
        "raw_table STRING, version INT",
    )
    return StagedUpdate(update.gold, update.merges, [checkpoint.replace(checkpoint_df)])


def diff_versions(
    before: Version, after: Version, key: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Diff two table versions with ``get_changed_rows``, skipping month partitions whose files are unchanged."""
    rewritten_months = {
        month for month, _ in before.slices.items() ^ after.slices.items()
    }
    new_df = after.read(rewritten_months)
    return get_changed_rows(
        before.read(rewritten_months, if_new=new_df.schema),
        new_df,
        key,
        compare_columns,
    )
