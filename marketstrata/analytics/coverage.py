"""News coverage metrics: publishers, publication timing and ingestion latency."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketstrata.functions.epochs import day_of_micros
from marketstrata.functions.statistics import quantiles
from marketstrata.operators.ranking import rank_descending
from marketstrata.sources.scratch import materialize_as_parquet

DELAY_QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
ROLLING_DAYS = 30
# HyperLogLog sketches with 2^14 buckets: a standard error below 1%, and exact for small counts.
_HLL_LG_CONFIG_K = 14


def trailing_days_window(start_days_ago: int, end_days_ago: int = 0) -> WindowSpec:
    """Return a per-ticker window from ``start_days_ago`` to ``end_days_ago`` calendar days before each row."""
    return (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def count_articles_per_session(articles: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each article toward the first trading session that had not closed when it was published.

    Each session is exploded to one row per day from the previous close to its own. That turns the
    as-of join into an equi-join with a broadcast of about two rows per calendar day.
    """
    preceding_window = Window.orderBy("session_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_close = F.col("previous_close")
    closes_at = F.col("closes_at")
    published_at = F.col("published_at")
    session_days = (
        calendar.withColumn("previous_close", F.max(closes_at).over(preceding_window))
        .where(prev_close.isNull() | (prev_close < closes_at))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.coalesce(prev_close, closes_at).cast("date"),
                    closes_at.cast("date"),
                )
            ),
        )
    )
    first_close_date = calendar.agg(
        F.min_by(closes_at, "session_date").cast("date")
    ).scalar()
    return (
        articles.withColumn("day", F.greatest("published_date", first_close_date))
        .join(F.broadcast(session_days), "day")
        .where(
            (published_at <= closes_at)
            & (prev_close.isNull() | (prev_close < published_at))
        )
        .groupBy("ticker", "session_date")
        .agg(
            F.count("*").alias("article_count"),
            F.count_if(published_at < F.col("opens_at")).alias("before_open"),
            F.count_if(published_at >= F.col("opens_at")).alias("during_session"),
            F.count_if(F.col("published_date") < F.col("session_date")).alias(
                "from_earlier_days"
            ),
        )
    )


def publisher_shares(articles: DataFrame) -> DataFrame:
    """Compute each publisher's monthly article count, ticker count, share of articles and rank."""
    publisher_counts = (
        articles.where(F.col("published_at").isNotNull())
        .groupBy(F.trunc("published_date", "month").alias("month"), "source")
        .agg(
            F.count("*").alias("articles"), F.count_distinct("ticker").alias("tickers")
        )
    )
    return rank_descending(
        publisher_counts, ["month"], "articles", band_width=10_000
    ).select(
        "month",
        "source",
        "articles",
        "tickers",
        (F.col("articles") / F.col("group_total")).alias("share"),
        F.col("rank").alias("source_rank"),
    )


def approx_distinct_counts(raw_news: DataFrame) -> DataFrame:
    """Estimate distinct URLs, publishers and tickers per ingestion month and overall (period ``all``).

    The overall row merges the monthly sketches, so the table is read once.
    """
    sketch_inputs = {
        "distinct_urls": F.nullif(F.trim("url"), F.lit("")),
        "distinct_sources": F.nullif(F.trim("source"), F.lit("")),
        "distinct_tickers": _to_sketch_key(F.col("ticker")),
    }
    monthly = raw_news.groupBy(
        F.trunc(day_of_micros(F.col("ingested_at")), "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall = monthly.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
            for name in sketch_inputs
        ),
    )
    periods = monthly.select(
        F.date_format("month", "yyyy-MM").alias("period"), "row_count", *sketch_inputs
    )
    return periods.unionByName(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def _to_sketch_key(text: Column) -> Column:
    """Prefix the value so that empty strings, which HLL sketches ignore, are counted."""
    return F.concat(F.lit("."), text)


def rolling_publishers(articles: DataFrame) -> DataFrame:
    """Compute trailing 30-day article counts and approximate distinct publishers per ticker and news day."""
    daily_counts = (
        articles.where(F.col("published_at").isNotNull())
        .groupBy("ticker", F.col("published_date").alias("date"))
        .agg(
            F.count("*").alias("articles"),
            F.hll_sketch_agg(_to_sketch_key(F.col("source")), _HLL_LG_CONFIG_K).alias(
                "sources"
            ),
        )
    )
    rolling_window = trailing_days_window(ROLLING_DAYS - 1)
    return daily_counts.select(
        "ticker",
        "date",
        F.sum("articles").over(rolling_window).alias("articles_30d"),
        F.hll_sketch_estimate(F.hll_union_agg("sources").over(rolling_window)).alias(
            "sources_30d"
        ),
    )


def load_delay_quantiles(raw_news: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from publication to first ingestion, by ingestion month.

    Each quantile is an observed delay. Delays that overflow are clamped to the signed 64-bit range.
    """
    articles = (
        raw_news.where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("ticker", "url")
        .agg(
            F.min("ingested_at").alias("loaded"),
            F.min("published_at").alias("published"),
        )
    )
    clamped_delay = F.when(F.col("loaded") > F.col("published"), 2**63 - 1).otherwise(
        -(2**63)
    )
    delay = F.coalesce(F.try_subtract("loaded", "published"), clamped_delay).alias(
        "delay"
    )
    delays = materialize_as_parquet(
        articles.select(
            F.trunc(day_of_micros(F.col("loaded")), "month").alias("month"), delay
        ),
        "delays",
    )
    # The sketch uses doubles, which lose precision for very large delays. The broadcast has one row per month.
    delay_double = F.col("delay").cast("double")
    estimates = F.broadcast(
        delays.groupBy("month").agg(*quantiles(delay_double, DELAY_QUANTILES))
    )
    observed_quantiles = (
        F.min(F.when(delay_double == F.col(name), F.col("delay"))).alias(name)
        for name in DELAY_QUANTILES
    )
    return (
        delays.join(estimates, "month")
        .groupBy("month")
        .agg(F.count("*").alias("items"), *observed_quantiles)
    )
