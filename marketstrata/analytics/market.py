"""Market-wide analytics. Each day or month has one row per ticker, so its rows are split across tasks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.numbers import percent_change, round_half_away
from marketstrata.functions.statistics import correlation, quantiles, slope
from marketstrata.operators.ranking import rank_descending
from marketstrata.operators.selection import top_n_per_key
from marketstrata.quality.rules import MAX_DAILY_MOVE_PCT

# Minimum number of usable bars for meaningful per-ticker statistics.
MIN_HISTORY = 30
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def usable_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars suitable for statistics: those with a positive close and a plausible return."""
    return bars.where(
        (F.col("close") > 0) & (F.abs("daily_return_pct") <= MAX_DAILY_MOVE_PCT)
    )


def _mean_return() -> Column:
    """Average the four-decimal returns, scaled to whole numbers so the result is independent of row order."""
    return F.avg(F.rint(F.col("daily_return_pct") * 10_000)) / 10_000


def with_market_return(valid_bars: DataFrame) -> DataFrame:
    """Add each day's mean return across tickers, using a broadcast join with one row per day."""
    return valid_bars.join(
        F.broadcast(
            valid_bars.groupBy("date").agg(_mean_return().alias("market_return"))
        ),
        "date",
    )


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return daily leaderboards of the top gainers, top losers and most traded tickers."""
    daily_return = F.col("daily_return_pct")
    leaderboard = F.col("board")
    leaderboards = F.array(
        F.lit("most_active"),
        F.when(daily_return > 0, "gainers").when(daily_return < 0, "losers"),
    )
    entries = (
        usable_bars(bars)
        .withColumn("board", F.explode(leaderboards))
        .where(leaderboard.isNotNull())
    )
    by_volume = leaderboard == "most_active"
    order_by = [
        F.when(by_volume, F.col("volume")).desc(),
        F.when(~by_volume, F.abs(daily_return)).desc(),
        F.asc("ticker"),
    ]
    return top_n_per_key(entries, ["date", "board"], order_by, top_n).select(
        "date", "board", "position", "ticker", "daily_return_pct", "volume"
    )


def monthly_ranking(bars: DataFrame) -> DataFrame:
    """Rank tickers within each month by their return between consecutive month-end closes."""
    month_ends = (
        bars.where(F.col("close") > 0)
        .groupBy("ticker", F.trunc("date", "month").alias("month"))
        .agg(F.max_by("close", "date").alias("month_close"))
    )
    prev_month_end = F.lag(F.struct("month", "month_close")).over(
        Window.partitionBy("ticker").orderBy("month")
    )
    returns = (
        month_ends.withColumn("before", prev_month_end)
        .where(F.add_months("before.month", 1) == F.col("month"))
        .withColumn(
            "return_pct",
            round_half_away(
                percent_change(F.col("month_close"), F.col("before.month_close"))
            ),
        )
    )
    # With four decimals, a band of one percent holds at most 10,000 distinct returns.
    return rank_descending(returns, ["month"], "return_pct", band_width=1.0).select(
        "month",
        "ticker",
        "month_close",
        "return_pct",
        F.col("rank").alias("return_rank"),
        F.col("group_size").alias("tickers_ranked"),
    )


def breadth(bars: DataFrame) -> DataFrame:
    """Compute daily market breadth: advancers, decliners and an equal-weight index with base 100."""
    daily_return = F.col("daily_return_pct")
    daily_stats = (
        usable_bars(bars)
        .groupBy("date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.try_sum("volume").alias("total_volume"),
            _mean_return().alias("mean_return_pct"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    cumulative_growth = F.product(1 + F.col("mean_return_pct") / 100).over(
        Window.orderBy("date")
    )
    return daily_stats.withColumn("index_level", 100 * cumulative_growth)


def market_betas(bars: DataFrame) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the equal-weight market return."""
    ticker_return = F.col("daily_return_pct")
    market_return = F.col("market_return")
    return (
        with_market_return(usable_bars(bars))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            slope(ticker_return, market_return).alias("beta"),
            (
                F.avg(ticker_return)
                - slope(ticker_return, market_return) * F.avg(market_return)
            ).alias("alpha"),
            correlation(ticker_return, market_return).alias("correlation"),
        )
        .where(F.col("bars") >= MIN_HISTORY)
    )


def return_distribution(
    bars: DataFrame, probabilities: Mapping[str, float] = RETURN_QUANTILES
) -> DataFrame:
    """Estimate quantiles of each day's returns, including outliers."""
    bars_with_returns = bars.where(F.col("daily_return_pct").isNotNull())
    return bars_with_returns.groupBy("date").agg(
        F.count("*").alias("bars"), *quantiles(F.col("daily_return_pct"), probabilities)
    )
