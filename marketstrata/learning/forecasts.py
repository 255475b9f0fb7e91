"""Forecast a ticker's next bar from its earlier bars and news.

Features are relative to each ticker's own history, so one model serves all tickers, including unseen
ones. To avoid look-ahead bias, features use only preceding bars and training ends at the cutoff.
"""

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.analytics.market import usable_bars
from marketstrata.functions.numbers import finite
from marketstrata.models.gold import LONG_WINDOW_BARS, SHORT_WINDOW_BARS, ticker_window
from marketstrata.models.silver import BAR_KEY
from marketstrata.sources.scratch import materialize

MIN_EARLIER_BARS = 7
BIG_MOVE_PCT = 3

# Minimal regularisation keeps the solution unique when a feature is constant, e.g. when there is no news.
_L2_PENALTY = 1e-4


def _previous(value: Column) -> Column:
    return F.lag(value).over(ticker_window())


def _trailing_mean(value: Column, lookback: int | None = None) -> Column:
    """Return the mean over the preceding ``lookback`` bars, or over all preceding bars by default."""
    return F.avg(value).over(
        ticker_window().rowsBetween(
            -lookback if lookback else Window.unboundedPreceding, -1
        )
    )


def _train_test_split(
    bars: DataFrame,
    extra_cols: Mapping[str, Column],
    features: list[Column],
    cutoff: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Assemble ``features`` for bars with enough history and split into train (before ``cutoff``) and test."""
    dataset = bars.select(
        *BAR_KEY,
        *(expr.alias(name) for name, expr in extra_cols.items()),
        F.array(*features).alias("features"),
        F.row_number().over(ticker_window()).alias("bar_no"),
    )
    dataset = materialize(dataset.where(F.col("bar_no") > MIN_EARLIER_BARS))
    dataset = dataset.withColumn("features", array_to_vector(F.col("features")))
    return dataset.where(F.col("date") < cutoff), dataset.where(F.col("date") >= cutoff)


def next_volume(summary: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the volume of each bar on or after ``cutoff``.

    A linear regression predicts the deviation of log volume from its 30-bar mean, using recent
    deviations and the previous bar's move and news. Falls back to that mean if the training set is empty.
    """
    bars = summary.withColumns(
        {
            "size": F.log("volume"),
            "move": F.log1p(F.abs(F.zeroifnull(finite(F.col("daily_return_pct"))))),
            "news": F.log1p("news_article_count"),
        }
    )
    log_volume = F.col("size")
    log_abs_return = F.col("move")
    log_news_count = F.col("news")
    bars = bars.withColumn("usual", _trailing_mean(log_volume, LONG_WINDOW_BARS))
    baseline = F.col("usual")
    features = [
        _previous(log_volume) - baseline,
        _trailing_mean(log_volume, SHORT_WINDOW_BARS) - baseline,
        _trailing_mean(log_volume) - baseline,
        _previous(log_abs_return) - _trailing_mean(log_abs_return),
        _previous(log_news_count) - _trailing_mean(log_news_count),
    ]
    volume = F.col("volume")
    extra_cols = {
        "volume": volume,
        "previous_volume": _previous(volume),
        "usual": baseline,
        "label": log_volume - baseline,
    }
    train_df, test_df = _train_test_split(bars, extra_cols, features, cutoff)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = (
            LinearRegression(solver="normal", regParam=_L2_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    predicted_volume = F.exp(F.col("usual") + F.col("prediction"))
    return test_df.select(
        *BAR_KEY,
        "volume",
        "previous_volume",
        predicted_volume.alias("predicted_volume"),
    )


def big_move_chance(summary: DataFrame, cutoff: dt.date) -> DataFrame:
    """Estimate the probability that each usable bar on or after ``cutoff`` moves more than 3%.

    Volatility is persistent, so this fits a logistic regression on recent absolute returns and news
    counts. Falls back to the ticker's historical rate of big moves if the training set is empty.
    """
    abs_return_expr = F.abs("daily_return_pct")
    bars = usable_bars(summary).withColumns(
        {
            "move": abs_return_expr,
            "label": (abs_return_expr > BIG_MOVE_PCT).cast("double"),
            "news": F.log1p("news_article_count"),
        }
    )
    abs_return = F.col("move")
    label = F.col("label")
    log_news_count = F.col("news")
    features = [
        *(
            F.log1p(_trailing_mean(abs_return, lookback))
            for lookback in (1, SHORT_WINDOW_BARS, LONG_WINDOW_BARS, None)
        ),
        _previous(log_news_count),
        _trailing_mean(log_news_count),
    ]
    train_df, test_df = _train_test_split(
        bars, {"label": label, "past_share": _trailing_mean(label)}, features, cutoff
    )
    if train_df.isEmpty():
        probability = F.col("past_share")
    else:
        test_df = (
            LogisticRegression(family="binomial", regParam=_L2_PENALTY, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        *BAR_KEY,
        label.cast("boolean").alias("big_move"),
        probability.alias("probability"),
    )
