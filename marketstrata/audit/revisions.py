"""Audit queries over the append-only raw tables: revision history, restatements and headline edits."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.epochs import MICROS_PER_MINUTE, midnight_micros, utc_time
from marketstrata.functions.statistics import quantile_of_sorted
from marketstrata.models import silver
from marketstrata.models.silver import (
    ARTICLE_KEY,
    BAR_KEY,
    BAR_PRECEDENCE,
    BAR_VALUE_COLUMNS,
    RETRACTED_TITLE,
)
from marketstrata.operators.joins import join_on_key, hint_shuffle_join
from marketstrata.operators.projection import with_computed_once
from marketstrata.operators.sequences import consecutive_timestamps, collapse_value_runs
from marketstrata.operators.skew import HOT_KEY_THRESHOLD, route_by_key_size

# A load is a restatement if its median close ratio, over at least this many days, is outside this range.
MIN_SHARED_DAYS = 3
UNCHANGED_RATIO = (0.999, 1.001)

_LOAD_KEY = ["ticker", "ingested_at"]


def bar_revisions(raw_prices: DataFrame) -> DataFrame:
    """Return each bar's revisions, including invalid ones, with the period in which each was current."""
    timestamp_col, *value_cols = BAR_PRECEDENCE
    runs = collapse_value_runs(
        silver.bar_versions(raw_prices),
        BAR_KEY,
        timestamp_col,
        value_cols,
        span=MICROS_PER_MINUTE,
    )
    return runs.select(
        *BAR_KEY,
        F.col("run").alias("revision"),
        *BAR_VALUE_COLUMNS,
        F.col("length").alias("loads"),
        utc_time(F.col("start")).alias("valid_from"),
        utc_time(F.col("end")).alias("valid_to"),
    )


def _closes_per_load(raw_prices: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Collect each load's positive ``closes`` and their ``days`` into arrays, sorted by date and close descending."""

    def max_close_per_day(hot_key_rows: DataFrame) -> DataFrame:
        return hot_key_rows.groupBy(*_LOAD_KEY, "date").agg(
            F.max("close").alias("close")
        )

    closes = (
        silver.bar_versions(raw_prices)
        .where("close > 0")
        .select(*_LOAD_KEY, "date", "close")
    )
    return (
        route_by_key_size(
            closes, _LOAD_KEY, lambda df: df, max_close_per_day, hot_key_threshold
        )
        .groupBy(*_LOAD_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("date", "close")), asc=False).alias(
                "bars"
            )
        )
        .selectExpr(*_LOAD_KEY, "bars.date AS days", "bars.close AS closes")
    )


def restatements(
    raw_prices: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find the loads in which the provider rescaled a ticker's closes, e.g. after a split or a dividend.

    Each load is compared with the ticker's previous load over their shared days. Using the median
    ratio keeps an occasional corrected bar from affecting the result.
    """

    def close_ratio(day: Column) -> Column:
        new, old = (
            F.element_at(
                f"{side}_closes", F.array_position(f"{side}_days", day).cast("int")
            )
            for side in ("new", "old")
        )
        return new / old

    loads = hint_shuffle_join(_closes_per_load(raw_prices, hot_key_threshold))
    load_pairs = (
        consecutive_timestamps(raw_prices, *_LOAD_KEY, span=MICROS_PER_MINUTE)
        .join(loads.toDF(*_LOAD_KEY, "new_days", "new_closes"), _LOAD_KEY)
        .join(
            loads.toDF("ticker", "previous", "old_days", "old_closes"),
            ["ticker", "previous"],
        )
    )
    ratios = F.sort_array(
        F.transform(F.array_intersect("new_days", "old_days"), close_ratio)
    )
    median_ratios = with_computed_once(load_pairs, "ratios", ratios).select(
        "ticker",
        utc_time(F.col("ingested_at")).alias("ingested_at"),
        utc_time(F.col("previous")).alias("previous_ingested_at"),
        F.size("ratios").cast("long").alias("shared_days"),
        quantile_of_sorted(F.col("ratios"), 0.5).alias("ratio"),
    )
    return median_ratios.where(
        (F.col("shared_days") >= MIN_SHARED_DAYS)
        & ~F.col("ratio").between(*UNCHANGED_RATIO)
    )


def adjusted_closes(bars: DataFrame, restated_loads: DataFrame) -> DataFrame:
    """Scale each close by the ``restatements`` that occurred after its bar was last loaded.

    A restatement applies to the latest earlier load that still supplies a bar, and to all older
    ones. Restatements are pre-aggregated per such load, so a ticker's window partition has at most
    two rows per bar regardless of how often the ticker was restated.
    """
    load_timestamps = bars.groupBy("ticker").agg(
        F.collect_set("ingested_at").alias("stamps")
    )
    previous_load_ts = F.array_max(
        F.filter("stamps", lambda ts: ts < F.col("ingested_at"))
    )
    adjustments = (
        join_on_key(restated_loads, hint_shuffle_join(load_timestamps), ["ticker"])
        .groupBy("ticker", previous_load_ts.alias("ingested_at"))
        .agg(F.count("*").alias("restatements"), F.product("ratio").alias("ratio"))
    )
    since_load_window = Window.partitionBy("ticker").orderBy(
        F.desc_nulls_last("ingested_at")
    )
    factors = bars.unionByName(adjustments, allowMissingColumns=True).select(
        *BAR_KEY,
        "close",
        F.coalesce(F.sum("restatements").over(since_load_window), F.lit(0)).alias(
            "missed_restatements"
        ),
        F.coalesce(F.product("ratio").over(since_load_window), F.lit(1.0)).alias(
            "factor"
        ),
    )
    return factors.where(F.col("close").isNotNull()).withColumn(
        "adjusted_close", F.col("close") * F.col("factor")
    )


def headline_edits(raw_news: DataFrame) -> DataFrame:
    """Return the articles whose latest headline differs from their first: edited, blanked or retracted."""
    version = F.struct("ingested_at", "published_at", "title")
    article_history = (
        raw_news.where(F.col("url") != "")
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("last"),
            F.count_distinct("ingested_at").alias("loads"),
        )
    )
    first_title = F.trim("first.title")
    last_title = F.trim("last.title")
    status = F.when(F.col("last.title") == RETRACTED_TITLE, "retracted").when(
        last_title != "", "edited"
    )
    return article_history.where(~first_title.eqNullSafe(last_title)).select(
        *ARTICLE_KEY,
        status.otherwise("blanked").alias("status"),
        first_title.alias("first_title"),
        last_title.alias("last_title"),
        "loads",
        utc_time(F.col("first.ingested_at")).alias("first_seen"),
        utc_time(F.col("last.ingested_at")).alias("last_seen"),
    )


def _latest_versions_as_of(
    raw_df: DataFrame,
    get_latest: Callable[..., DataFrame],
    key_cols: Sequence[str],
    as_of_dates: Sequence[dt.date],
) -> DataFrame:
    """Return each key's latest version at the start of each of the sorted ``as_of_dates``, labelled ``as_of``.

    Raw rows are deduplicated once per period between two dates. A period's latest version is then
    carried forward until the next period in which its key was loaded, so raw rows are never copied per date.
    """
    cutoffs = [midnight_micros(day) for day in as_of_dates]
    period = F.coalesce(
        *(
            F.when(F.col("ingested_at") < cutoff, index)
            for index, cutoff in enumerate(cutoffs)
        )
    )
    latest = get_latest(
        raw_df.where(F.col("ingested_at") < cutoffs[-1]).withColumn("period", period),
        within=["period"],
    )
    replaced_in = F.lead("period", default=len(as_of_dates)).over(
        Window.partitionBy(*key_cols).orderBy("period")
    )
    valid_dates = F.slice(
        F.lit(list(as_of_dates)),
        F.col("period") + 1,
        F.col("replaced_in") - F.col("period"),
    )
    return latest.withColumn("replaced_in", replaced_in).withColumn(
        "as_of", F.explode(valid_dates)
    )


def summary_as_of(
    raw_prices: DataFrame, raw_news: DataFrame, as_of_dates: Sequence[dt.date]
) -> DataFrame:
    """Return the point-in-time daily summary at 00:00 UTC on each of ``as_of_dates``, ignoring later loads."""
    as_of_dates = sorted(set(as_of_dates))
    join_key = ["as_of", *BAR_KEY]
    bars = _latest_versions_as_of(
        raw_prices, silver.newest_bars, BAR_KEY, as_of_dates
    ).where(silver.is_traded())
    get_latest_headlines = partial(silver.newest_articles, through="title")
    articles = _latest_versions_as_of(
        raw_news, get_latest_headlines, ARTICLE_KEY, as_of_dates
    ).where(silver.is_valid_article())
    counts = (
        articles.withColumn("date", F.col("published_at").cast("date"))
        .groupBy(*join_key)
        .count()
    )
    return bars.join(hint_shuffle_join(counts), join_key, "left").select(
        *join_key,
        "close",
        "volume",
        F.coalesce("count", F.lit(0)).alias("news_article_count"),
        "ingested_at",
    )
