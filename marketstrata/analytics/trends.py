"""Per-ticker trend and risk metrics. Each ticker has at most one bar per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.analytics.market import usable_bars
from marketstrata.functions.numbers import round_half_away
from marketstrata.models.gold import (
    LONG_WINDOW_BARS,
    SHORT_WINDOW_BARS,
    trailing_bars_window,
    ticker_window,
)
from marketstrata.models.silver import BAR_KEY
from marketstrata.operators.smoothing import with_exponential_averages


def crossovers(performance: DataFrame) -> DataFrame:
    """Return the bars where the short moving average of the close crosses the long one.

    Bars are ignored until the long window is full, and whenever the two averages are equal.
    """
    short_avg = F.col("avg_close_7d")
    long_avg = F.col("avg_close_30d")
    return (
        performance.withColumn("bar_no", F.row_number().over(ticker_window()))
        .where((F.col("bar_no") >= LONG_WINDOW_BARS) & (short_avg != long_avg))
        .withColumn("direction", F.when(short_avg > long_avg, "up").otherwise("down"))
        .withColumn("before", F.lag("direction").over(ticker_window()))
        .where(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "direction", "close", short_avg, long_avg)
    )


def exponential_moving_averages(bars: DataFrame) -> DataFrame:
    """Compute the short and long exponential moving averages of the close over each ticker's history."""
    spans = {f"ema_{span}": span for span in (SHORT_WINDOW_BARS, LONG_WINDOW_BARS)}
    return with_exponential_averages(
        bars.select(*BAR_KEY, "close"), "ticker", "date", "close", spans
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly OHLCV bars. Weeks start on Monday."""
    periods = [
        F.struct(
            F.lit(period).alias("period"), F.trunc("date", period).alias("period_start")
        )
        for period in ("week", "month")
    ]
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.try_sum("volume").alias("volume"),
        )
    )


def volatility(bars: DataFrame) -> DataFrame:
    """Compute return standard deviation and mean intraday range over each ticker's trailing 30 usable bars."""
    rolling_window = trailing_bars_window(LONG_WINDOW_BARS)
    range_pct = F.when(
        F.col("high") >= F.col("low"),
        (F.col("high") - F.col("low")) / F.col("close") * 100,
    )
    return usable_bars(bars).select(
        *BAR_KEY,
        F.count("*").over(rolling_window).alias("bars"),
        F.stddev_samp("daily_return_pct")
        .over(rolling_window)
        .alias("return_stddev_30d"),
        F.avg(range_pct).over(rolling_window).alias("avg_range_pct_30d"),
    )


def max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in closing price, with its peak, trough and recovery dates."""
    close = F.col("close")
    date = F.col("date")
    peak = F.col("peak")
    unbounded_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Taking the max of this struct selects the largest drawdown, breaking ties by earliest date.
    drawdown = F.struct(
        round_half_away((peak - close) / peak * 100).alias("pct"),
        -F.unix_date(date),
        date,
        peak,
    )
    bars_with_drawdown = (
        bars.where(close > 0)
        .withColumn("peak", F.max(close).over(ticker_window()))
        .withColumn("worst", F.max(drawdown).over(unbounded_window))
    )
    has_drawdown = F.col("worst.pct") > 0
    drawdown_peak = F.col("worst.peak")
    trough_date = F.col("worst.date")
    return bars_with_drawdown.groupBy("ticker").agg(
        F.max("worst.pct").alias("max_drawdown_pct"),
        F.min(F.when(has_drawdown & (close == drawdown_peak), date)).alias("peak_date"),
        F.min(F.when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(
            F.when(has_drawdown & (date > trough_date) & (close >= drawdown_peak), date)
        ).alias("recovery_date"),
    )
