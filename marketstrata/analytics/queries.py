"""Analytics queries that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marketstrata.analytics import attention, coverage, market, network, trends
from marketstrata.models.views import Models
from marketstrata.sources.inputs import InputReader


def moving_average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days when a ticker's 7-bar moving average close crosses its 30-bar average."""
    return trends.crossovers(Models.of(spark, folder).performance)


def exponential_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 7-bar and 30-bar exponential moving averages of the close for each bar."""
    return trends.exponential_moving_averages(Models.of(spark, folder).bars)


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each ticker's daily bars to weekly and monthly bars."""
    return trends.resample_bars(Models.of(spark, folder).bars)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's rolling 30-bar volatility."""
    return trends.volatility(Models.of(spark, folder).bars)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery date."""
    return trends.max_drawdowns(Models.of(spark, folder).bars)


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten gainers, losers and most traded tickers."""
    return market.top_movers(Models.of(spark, folder).bars)


def monthly_performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all tickers by their close-to-close return in each month."""
    return market.monthly_ranking(Models.of(spark, folder).bars)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's advancers, decliners, volume and equal-weight index."""
    return market.breadth(Models.of(spark, folder).bars)


def ticker_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's beta against the equal-weight market return."""
    return market.market_betas(Models.of(spark, folder).bars)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of each day's returns across all tickers."""
    return market.return_distribution(Models.of(spark, folder).bars)


def news_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each ticker's article counts with its returns and volume at lags of -2 to 2 bars."""
    return attention.lagged_correlations(Models.of(spark, folder).summary)


def attention_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days when a ticker's article count spiked above its baseline."""
    return attention.detect_news_spikes(Models.of(spark, folder).article_counts)


def spike_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean excess return for the five bars before and after a news spike."""
    models = Models.of(spark, folder)
    return attention.returns_around_spikes(
        models.bars, attention.detect_news_spikes(models.article_counts)
    )


def news_effect_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress absolute daily returns on news coverage across all tickers."""
    return attention.regress_moves_on_coverage(Models.of(spark, folder).summary)


def news_by_trading_session(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles per ticker and trading session, assigning off-hours news to the next session."""
    reader = InputReader(spark, folder)
    return coverage.count_articles_per_session(
        Models(reader).headlines, reader.read("market_calendar")
    )


def source_coverage_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank publishers by their share of each month's articles."""
    return coverage.publisher_shares(Models.of(spark, folder).credited_headlines)


def approx_distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct articles, publishers and tickers in the raw news, per month and overall."""
    return coverage.approx_distinct_counts(Models.of(spark, folder).raw_news)


def approx_rolling_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ticker's distinct publishers over the trailing 30 days."""
    return coverage.rolling_publishers(Models.of(spark, folder).credited_headlines)


def approx_news_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of article ingestion latency."""
    return coverage.load_delay_quantiles(Models.of(spark, folder).raw_news)


def ticker_co_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticker pairs that are mentioned in the same articles."""
    return network.co_mentions(Models.of(spark, folder).headlines)


def peer_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the daily returns of co-mentioned tickers."""
    models = Models.of(spark, folder)
    return network.peer_correlations(models.headlines, models.bars)


def co_mention_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the ticker co-mention graph."""
    return network.coverage_components(Models.of(spark, folder).headlines)


def co_mention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph."""
    return network.coverage_pagerank(Models.of(spark, folder).headlines)
