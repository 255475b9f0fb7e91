"""Coverage runs: gap-based sessionization of each ticker's articles.

Spark's session windows either need a watermark, which would drop late articles, or keep every URL
of every session in state. This module instead uses time buckets as wide as the maximum gap. All
articles in a bucket belong to one run, so runs are computed over buckets (four per ticker per day,
regardless of article volume), and a late article reopens only the runs adjacent to its bucket.
The bucket index is stored in the ``cell`` column.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.epochs import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    floor_div,
    utc_time,
)
from marketstrata.operators.joins import (
    broadcast_if_small,
    join_on_key,
    measure_bytes,
    hint_shuffle_join,
)
from marketstrata.session import run_concurrently
from marketstrata.sources.lake import Lake
from marketstrata.sources.scratch import materialize
from marketstrata.sources.tables import Version, month_number, get_month_partitions

# A gap longer than this ends a run. Must divide a day evenly.
MAX_GAP_MICROS = 6 * MICROS_PER_HOUR
# Minimum number of distinct URLs for a run to count as a burst.
BURST_MIN_ARTICLES = 3

SIGHTINGS_TABLE = "article_sightings"
RUNS_TABLE = "gold_coverage_runs"

_BUCKET_KEY = ["ticker", "cell"]
_BUCKETS_PER_DAY = MICROS_PER_DAY // MAX_GAP_MICROS
_RUNS_SCHEMA = "ticker STRING, first_published TIMESTAMP_NTZ, last_published TIMESTAMP_NTZ, articles BIGINT"


def _time_bucket(micros: Column) -> Column:
    return floor_div(micros, MAX_GAP_MICROS)


def _bucket_day(bucket: Column | None = None) -> Column:
    """Return the date of a time bucket, defaulting to the ``cell`` column."""
    return F.date_from_unix_date(
        floor_div(F.col("cell") if bucket is None else bucket, _BUCKETS_PER_DAY).cast(
            "int"
        )
    )


def extract_sightings(raw_news: DataFrame) -> DataFrame:
    """Select ticker, URL, publication timestamp and time bucket from all article versions, dropping rows with nulls."""
    return raw_news.select(
        "ticker",
        "url",
        "published_at",
        _time_bucket(F.col("published_at")).alias("cell"),
    ).dropna()


def coverage_runs(seen: DataFrame) -> DataFrame:
    """Sessionize sightings into runs, each with its first and last publication time and distinct URL count."""
    buckets = seen.groupBy(*_BUCKET_KEY).agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("cell")
    # The difference between two timestamps may overflow 64 bits.
    gap = F.col("first").cast("DECIMAL(20, 0)") - F.lag("last").over(ticker_window)
    runs = buckets.withColumn("pause", gap).select(
        *_BUCKET_KEY,
        F.count_if(F.col("pause") > MAX_GAP_MICROS).over(ticker_window).alias("run"),
    )
    return (
        seen.join(hint_shuffle_join(runs), _BUCKET_KEY)
        .groupBy("ticker", "run")
        .agg(
            utc_time(F.min("published_at")).alias("first_published"),
            utc_time(F.max("published_at")).alias("last_published"),
            F.count_distinct("url").alias("articles"),
        )
        .drop("run")
    )


def filter_bursts(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("articles") >= BURST_MIN_ARTICLES)


def _find_affected_runs(runs: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Return the stored runs that sightings in ``new_buckets`` could extend or merge."""
    bucket_ranges = new_buckets.groupBy("ticker").agg(
        F.min("cell").alias("from_cell"), F.max("cell").alias("to_cell")
    )
    first_bucket, last_bucket = (
        _time_bucket(epoch_micros(F.col(f"{bound}_published")))
        for bound in ("first", "last")
    )
    low = F.greatest(first_bucket - 1, "from_cell")
    high = F.least(last_bucket + 1, "to_cell")
    candidate_runs = runs.join(
        broadcast_if_small(bucket_ranges, measure_bytes(bucket_ranges)), "ticker"
    ).where(low <= high)
    run_buckets = candidate_runs.withColumn("cell", F.explode(F.sequence(low, high)))
    return (
        run_buckets.join(hint_shuffle_join(new_buckets), _BUCKET_KEY, "left_semi")
        .select(runs.columns)
        .distinct()
    )


def _recompute_runs(
    stored_runs: Version,
    load_sightings: Callable[[set[str]], DataFrame],
    seen: DataFrame,
) -> Version:
    """Recompute the runs affected by a batch from the sightings in their tickers and buckets.

    Runs are partitioned by end month, so partitions too old for the batch to affect are not read.
    """
    new_buckets = materialize(seen.select(*_BUCKET_KEY).distinct())
    run_end = F.col("last_published")
    earliest_month = min(
        map(
            month_number,
            get_month_partitions(new_buckets, _bucket_day(F.col("cell") - 1)),
        ),
        default=math.inf,
    )
    candidate_runs = stored_runs.read(
        [
            month
            for month in stored_runs.slices
            if month_number(month) >= earliest_month
        ],
        _RUNS_SCHEMA,
    )
    affected_runs = materialize(_find_affected_runs(candidate_runs, new_buckets))
    run_buckets = F.sequence(
        *(
            _time_bucket(epoch_micros(F.col(f"{bound}_published")))
            for bound in ("first", "last")
        )
    )
    affected_buckets = affected_runs.select(
        "ticker", F.explode(run_buckets).alias("cell")
    ).union(new_buckets)

    min_buckets = affected_buckets.groupBy("ticker").agg(F.min("cell").alias("since"))
    months, min_buckets_bytes = run_concurrently(
        seen.sparkSession,
        lambda: get_month_partitions(affected_buckets, _bucket_day()),
        lambda: measure_bytes(min_buckets),
    )
    recent_sightings = (
        load_sightings(months)
        .join(broadcast_if_small(min_buckets, min_buckets_bytes), "ticker")
        .where("cell >= since")
    )
    recomputed_runs = materialize(
        coverage_runs(
            join_on_key(
                recent_sightings.drop("since"),
                hint_shuffle_join(affected_buckets),
                _BUCKET_KEY,
                "left_semi",
            )
        )
    )
    months = get_month_partitions(
        affected_runs.select(run_end).union(recomputed_runs.select(run_end)), run_end
    )
    unchanged_runs = stored_runs.read(months, _RUNS_SCHEMA).join(
        hint_shuffle_join(affected_runs), ["ticker", "first_published"], "left_anti"
    )
    return stored_runs.replace_months(
        months, unchanged_runs.unionByName(recomputed_runs), run_end
    )


def update_runs(lake: Lake, raw_news: DataFrame) -> None:
    """Idempotently merge a batch of raw articles into the lake's stored runs.

    Rewrites only the sightings partitions for the batch's months and the runs partitions in which
    an affected run ends.
    """
    new_sightings = extract_sightings(raw_news)
    stored_sightings = lake.table(SIGHTINGS_TABLE).current()

    def load_sightings(months: set[str]) -> DataFrame:
        return stored_sightings.read(months, new_sightings.schema).unionByName(
            new_sightings
        )

    def stage_sightings() -> Version:
        months = get_month_partitions(new_sightings, _bucket_day())
        return stored_sightings.replace_months(
            months, load_sightings(months).distinct(), _bucket_day()
        )

    stage_runs = partial(
        _recompute_runs, lake.table(RUNS_TABLE).current(), load_sightings, new_sightings
    )
    for staged_version in run_concurrently(lake.spark, stage_sightings, stage_runs):
        staged_version.publish()
