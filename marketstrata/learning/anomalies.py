"""Detect bars that are anomalous relative to their ticker's history.

The static quality rules miss errors such as prices that are all ten times too high, or a low with
a missing digit. This module fits a per-ticker baseline from medians and quartiles, which are robust
to outliers in the training period, and scores later bars by their deviation from it.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.statistics import quantile_of_sorted
from marketstrata.models.gold import ticker_window
from marketstrata.models.silver import BAR_KEY
from marketstrata.quality.rules import SUMMARY_RULES, violated_rules
from marketstrata.sources.scratch import materialize

# Scores are in standard deviations. The threshold is high because returns are heavy-tailed.
ANOMALY_THRESHOLD = 8.0
# Each ticker's baseline is shrunk towards the pooled baseline, which is weighted as this many bars.
POOLED_WEIGHT_IN_BARS = 10

SIGNALS = ("price_level", "open_to_close", "high_to_low", "volume_level")

_LEVEL_BARS = 5
_IQR_PER_STDDEV = 1.349
# Prevents a one-cent change from being flagged for a ticker with no historical variance.
_MIN_DEVIATION = 0.002
# Zero and negative prices are clipped to this value so they get a very high score instead of null.
_MIN_PRICE = 1e-6


def _clipped_log(column: str) -> Column:
    return F.log(
        F.when(F.col(column) < _MIN_PRICE, _MIN_PRICE).otherwise(F.col(column))
    )


def _compute_signals(summary: DataFrame) -> DataFrame:
    """Compute scale-invariant signals for each bar. Levels are compared with a trailing median so
    that a valid bar following an outlier is not flagged for reverting to normal."""
    level_cols = ("close", "volume")
    trailing_window = ticker_window().rowsBetween(-_LEVEL_BARS, -1)
    log_bars = summary.withColumns(
        {f"log_{column}": _clipped_log(column) for column in level_cols}
    )
    log_bars = log_bars.withColumns(
        {
            f"recent_{column}": F.collect_list(f"log_{column}").over(trailing_window)
            for column in level_cols
        }
    )

    def diff_from_median(column: str) -> Column:
        return F.col(f"log_{column}") - quantile_of_sorted(
            F.sort_array(f"recent_{column}"), 0.5
        )

    signal_exprs = (
        diff_from_median("close"),
        F.col("log_close") - _clipped_log("open"),
        _clipped_log("high") - _clipped_log("low"),
        diff_from_median("volume"),
    )
    return log_bars.select(
        *BAR_KEY,
        "close",
        "news_article_count",
        (F.size(violated_rules(SUMMARY_RULES)) == 0).alias("passes_rules"),
        *(expr.alias(signal) for signal, expr in zip(SIGNALS, signal_exprs)),
    )


def _baseline_stats() -> Column:
    """Aggregate each signal's median (``centre``) and IQR-based standard deviation (``deviation``)."""

    def compute_robust_stats(signal: str) -> Column:
        quartiles = F.percentile_approx(signal, [0.25, 0.5, 0.75], accuracy=200)
        deviation = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(_MIN_DEVIATION)
        )
        return F.struct(
            quartiles[1].alias("centre"), deviation.alias("deviation")
        ).alias(signal)

    return F.struct(*map(compute_robust_stats, SIGNALS))


def score_bars(
    summary: DataFrame, cutoff: dt.date, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit baselines on bars before ``cutoff`` and score each remaining bar by its most anomalous ``signal``.

    Genuine moves are larger on news days, so the deviation on those days is scaled up by the
    ratio of news-day to overall deviation in the pooled training data. ``passes_rules`` marks
    bars that pass the static quality rules. Scores are null if the training set is empty.
    """
    signals = materialize(_compute_signals(summary))
    has_news = F.col("news_article_count") > 0
    train_df = signals.where(F.col("date") < cutoff)
    ticker_baselines = train_df.groupBy("ticker").agg(
        _baseline_stats().alias("own"), F.count("*").alias("own_bars")
    )
    scoring_df = (
        signals.where(F.col("date") >= cutoff)
        .join(ticker_baselines, "ticker", "left")
        .withColumn("pooled", train_df.agg(_baseline_stats()).scalar())
        .withColumn(
            "pooled_news", train_df.where(has_news).agg(_baseline_stats()).scalar()
        )
    )

    def score_signal(signal: str) -> Column:
        ticker_stats = F.coalesce("own", "pooled")[signal]
        pooled_stats = F.col("pooled")[signal]
        shrinkage = POOLED_WEIGHT_IN_BARS / (
            F.zeroifnull("own_bars") + POOLED_WEIGHT_IN_BARS
        )
        centre = ticker_stats["centre"] + shrinkage * (
            pooled_stats["centre"] - ticker_stats["centre"]
        )
        deviation = (
            ticker_stats["deviation"]
            * (pooled_stats["deviation"] / ticker_stats["deviation"]) ** shrinkage
        )
        news_multiplier = F.col(f"pooled_news.{signal}.deviation") / F.col(
            f"pooled.{signal}.deviation"
        )
        adjusted_deviation = deviation * F.greatest(
            F.when(has_news, news_multiplier), F.lit(1.0)
        )
        distance = F.abs(F.col(signal) - centre)
        return F.struct(
            (distance / adjusted_deviation).alias("score"),
            F.lit(signal).alias("signal"),
        )

    score = F.col("worst.score")
    return scoring_df.withColumn(
        "worst", F.greatest(*map(score_signal, SIGNALS))
    ).select(
        *BAR_KEY,
        "close",
        "news_article_count",
        score,
        F.when(score.isNotNull(), F.col("worst.signal")).alias("signal"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
        "passes_rules",
    )
