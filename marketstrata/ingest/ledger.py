"""Audit the daily requests: what each run loaded and which tickers it missed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.ingest import news, prices
from marketstrata.ingest.search import search_phrase
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.projection import repartition_small_scan

FEEDS = ("prices", "news")
_RUN_KEY = ["feed", "run_date"]


def _select_responses(feed: str, responses: DataFrame, **columns: Column) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return responses.select(
        F.lit(feed).alias("feed"), "run_date", "ticker", *aliased_columns
    )


def failed_tickers(
    fetches: DataFrame, responses: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return the tracked tickers with no usable response per feed and run, even after retries.

    ``all_failed`` flags runs in which no tracked ticker had a usable response.
    """
    all_responses = _select_responses(
        "prices", fetches, ok=prices.has_price_lines()
    ).unionByName(
        _select_responses(
            "news", news.parse_responses(responses), ok=F.col("failure").isNull()
        )
    )
    outcomes = all_responses.groupBy(*_RUN_KEY, "ticker").agg(
        F.count("*").alias("attempts"), F.bool_or("ok").alias("ok")
    )
    runs = (
        outcomes.join(
            hint_shuffle_join(universe.select("ticker", F.lit(True).alias("tracked"))),
            "ticker",
            "left",
        )
        .groupBy(*_RUN_KEY)
        .agg(
            (
                F.sum(
                    F.when(F.col("ok") & F.col("tracked"), F.col("attempts"))
                ).isNull()
            ).alias("all_failed")
        )
    )
    # Small enough to broadcast: two rows, each with at most one entry per calendar day.
    runs_by_feed = runs.groupBy("feed").agg(
        F.collect_list(F.struct("run_date", "all_failed")).alias("runs")
    )
    expected_requests = (
        universe.select("ticker", F.explode(F.lit(list(FEEDS))).alias("feed"))
        .join(F.broadcast(runs_by_feed), "feed")
        .select("feed", "ticker", F.inline("runs"))
    )
    missed_requests = expected_requests.join(
        hint_shuffle_join(outcomes), [*_RUN_KEY, "ticker"], "left"
    ).where(~F.col("ok").eqNullSafe(True))
    return missed_requests.select(
        *_RUN_KEY,
        "ticker",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.when(F.col("attempts").isNull(), "not_requested")
        .otherwise("failed")
        .alias("reason"),
        "all_failed",
    )


def rows_per_run(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Count responses and the rows they yield, per run and ticker (level ``ticker``) and per run (level ``run``)."""
    valid_lines = prices.parse_price_lines(
        repartition_small_scan(fetches, "fetch_id")
    ).where(F.col("reason").isNull())
    request_key = ("fetch_id", "run_date", "ticker")
    price_row_counts = (
        fetches.select(*request_key, F.lit(0).alias("rows"))
        .unionByName(valid_lines.select(*request_key, F.lit(1).alias("rows")))
        .groupBy(*request_key)
        .agg(F.sum("rows").alias("rows"))
    )
    article_count = F.coalesce(F.array_size(F.array_compact("articles")), F.lit(0))
    all_responses = _select_responses(
        "prices", price_row_counts, rows=F.col("rows")
    ).unionByName(
        _select_responses("news", news.parse_responses(responses), rows=article_count)
    )
    totals = all_responses.groupingSets(
        [[*_RUN_KEY, "ticker"], _RUN_KEY], *_RUN_KEY, "ticker"
    ).agg(
        F.when(F.grouping("ticker") == 1, "run").otherwise("ticker").alias("level"),
        F.count("*").alias("answers"),
        F.count_if(F.col("rows") > 0).alias("productive_answers"),
        F.sum("rows").alias("rows_loaded"),
    )
    return totals.select(
        *_RUN_KEY, "level", "ticker", "answers", "productive_answers", "rows_loaded"
    )


def never_loaded(
    universe: DataFrame, raw_prices: DataFrame, raw_news: DataFrame
) -> DataFrame:
    """Return the tracked tickers missing from either raw table, with their search phrases."""
    coverage = universe.select(
        "ticker", "company", search_phrase(F.col("company")).alias("search_phrase")
    )
    for flag_col, raw_df in {"has_prices": raw_prices, "has_news": raw_news}.items():
        loaded_tickers = (
            raw_df.select("ticker").distinct().withColumn(flag_col, F.lit(True))
        )
        coverage = coverage.join(
            hint_shuffle_join(loaded_tickers), "ticker", "left"
        ).fillna({flag_col: False})
    return coverage.where(~(F.col("has_prices") & F.col("has_news")))
