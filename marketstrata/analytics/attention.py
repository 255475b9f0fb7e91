"""Analytics relating a ticker's news volume to its returns and trading volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.analytics.coverage import trailing_days_window
from marketstrata.analytics.market import usable_bars, with_market_return
from marketstrata.functions.statistics import correlation
from marketstrata.models.gold import ticker_window
from marketstrata.models.silver import BAR_KEY
from marketstrata.operators.regression import fit_two_predictor_ols

# A spike day must reach both a minimum article count and a minimum multiple of the trailing daily mean.
SPIKE_MIN_ARTICLES = 3
SPIKE_MIN_LIFT = 4
BASELINE_DAYS = 30
# A spike is matched to the next bar only if that bar falls within this many days.
MAX_DAYS_TO_EVENT = 7


def _neighbouring_values(value: Column, max_offset: int) -> Column:
    """Return an array of a ticker's values within ``max_offset`` rows of the current one, padded with nulls."""
    return F.array(
        *(
            F.lead(value, offset).over(ticker_window())
            for offset in range(-max_offset, max_offset + 1)
        )
    )


def lagged_correlations(summary: DataFrame, max_lag: int = 2) -> DataFrame:
    """Correlate each ticker's article counts with its returns and volume ``lag`` bars later.

    Strong correlations at positive lags mean that news leads the market; at negative lags, it follows.
    """
    window_values = _neighbouring_values(
        F.struct("daily_return_pct", "volume"), max_lag
    )
    lagged_pairs = (
        usable_bars(summary)
        .select("ticker", "news_article_count", window_values.alias("nearby"))
        .select(
            "ticker",
            "news_article_count",
            F.posexplode("nearby").alias("index", "paired"),
        )
    )
    article_count = F.col("news_article_count")
    daily_return = F.col("paired.daily_return_pct")
    return lagged_pairs.groupBy("ticker", (F.col("index") - max_lag).alias("lag")).agg(
        F.count("paired").alias("pairs"),
        correlation(article_count, daily_return).alias("corr_return"),
        correlation(article_count, F.abs(daily_return)).alias("corr_abs_return"),
        correlation(article_count, F.col("paired.volume")).alias("corr_volume"),
    )


def detect_news_spikes(article_counts: DataFrame) -> DataFrame:
    """Return the days when a ticker's article count far exceeds its daily mean over the prior 30 days."""
    daily_count = F.col("article_count")
    prior_count = F.col("prior_articles")
    baseline = F.coalesce(
        F.sum(daily_count).over(trailing_days_window(BASELINE_DAYS, 1)), F.lit(0)
    )
    return (
        article_counts.select(*BAR_KEY, daily_count, baseline.alias("prior_articles"))
        .where(
            (daily_count >= SPIKE_MIN_ARTICLES)
            & (daily_count * BASELINE_DAYS >= prior_count * SPIKE_MIN_LIFT)
        )
        .withColumn("lift", F.try_divide(daily_count * BASELINE_DAYS, prior_count))
    )


def returns_around_spikes(
    bars: DataFrame, spike_days: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Compute the mean excess return over the market at each ``bar_offset`` from a spike's first bar.

    Spikes and bars are unioned into one timeline per ticker, so finding the events and their
    surrounding bars takes a single shuffle and no range join.
    """
    excess_return = (F.col("daily_return_pct") - F.col("market_return")).alias("excess")
    timeline = (
        with_market_return(usable_bars(bars))
        .select(*BAR_KEY, excess_return)
        .unionByName(
            spike_days.select(*BAR_KEY, F.col("date").alias("spike")),
            allowMissingColumns=True,
        )
        .withColumn("last_spike", F.max("spike").over(ticker_window()))
        .where(F.col("spike").isNull())
        .withColumn("bar_before", F.lag("date").over(ticker_window()))
        .withColumn("nearby", _neighbouring_values(F.col("excess"), max_offset))
    )
    is_first_since_spike = F.col("bar_before").isNull() | (
        F.col("bar_before") < F.col("last_spike")
    )
    return (
        timeline.where(
            is_first_since_spike
            & (F.datediff("date", "last_spike") <= MAX_DAYS_TO_EVENT)
        )
        .select(F.posexplode("nearby").alias("index", "excess"))
        .where(F.col("excess").isNotNull())
        .groupBy((F.col("index") - max_offset).alias("bar_offset"))
        .agg(
            F.count("*").alias("events"),
            F.avg("excess").alias("mean_excess_return"),
            F.avg(F.abs("excess")).alias("mean_abs_excess_return"),
        )
    )


def regress_moves_on_coverage(summary: DataFrame) -> DataFrame:
    """Regress absolute daily return on log article count, controlling for the previous absolute return."""
    abs_return = F.abs("daily_return_pct")
    observations = usable_bars(summary).select(
        abs_return.alias("move"),
        F.log1p("news_article_count").alias("log_news"),
        F.lag(abs_return).over(ticker_window()).alias("previous_move"),
    )
    return fit_two_predictor_ols(
        observations.where(F.col("previous_move").isNotNull()),
        "move",
        "log_news",
        "previous_move",
    )
