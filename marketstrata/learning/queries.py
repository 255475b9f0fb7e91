"""Entry points that train and apply each model on a folder of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.learning import anomalies, comovement, forecasts, sentiment, topics
from marketstrata.models.store import write_gold
from marketstrata.models.views import Models
from marketstrata.sources.inputs import InputReader
from marketstrata.sources.lake import Lake
from marketstrata.sources.scratch import materialize

# Data before this date is used for training, and the rest for scoring or evaluation.
TRAINING_CUTOFF = dt.date(2025, 10, 1)


def _headlines_and_model(
    reader: InputReader, cutoff: dt.date
) -> tuple[DataFrame, sentiment.SentimentModel]:
    headlines = materialize(
        Models(reader).headlines.select(
            "ticker", "url", "title", "published_at", "published_date"
        )
    )
    return headlines, sentiment.SentimentModel(
        sentiment.labelled_titles(headlines, reader.read("headline_labels"), cutoff)
    )


def headline_sentiment(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the sentiment of each distinct headline and log the accuracy on held-out labels."""
    headlines, model = _headlines_and_model(InputReader(spark, folder), cutoff)
    model.report_accuracy()
    return model.score(headlines.groupBy("title").agg(F.count("*").alias("articles")))


def sentiment_confusion(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the sentiment model's confusion matrix on the held-out labels."""
    _, model = _headlines_and_model(InputReader(spark, folder), cutoff)
    return model.held_out_confusion()


def daily_news_sentiment(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Write predicted news sentiment per ticker and day to a gold table and return it."""
    sentiment_df = sentiment.daily_sentiment(
        *_headlines_and_model(InputReader(spark, folder), cutoff)
    )
    return write_gold(Lake.scratch(spark), "gold_news_sentiment", sentiment_df)


def volume_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the volume of each bar on or after ``cutoff`` from earlier bars and news."""
    return forecasts.next_volume(Models.of(spark, folder).summary, cutoff)


def big_move_forecast(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a move over 3% for each bar on or after ``cutoff`` from earlier bars and news."""
    return forecasts.big_move_chance(Models.of(spark, folder).summary, cutoff)


def ticker_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tickers into six peer groups with similar daily returns."""
    return comovement.peer_clusters(Models.of(spark, folder).bars)


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top three principal components of the tickers' daily returns."""
    return comovement.common_factors(Models.of(spark, folder).bars)


def bar_anomaly_scores(
    spark: SparkSession, folder: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the anomaly score and most anomalous signal for each bar on or after ``cutoff``."""
    return anomalies.score_bars(Models.of(spark, folder).summary, cutoff)


def news_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model to the news and return each ticker's monthly topic distribution."""
    return topics.monthly_topic_mix(Models.of(spark, folder).articles)
