"""Headline sentiment classification, trained on reader-provided labels."""

import datetime as dt
import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.text import words
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.operators.projection import with_computed_once
from marketstrata.sources.scratch import materialize

logger = logging.getLogger(__name__)

SENTIMENT_LABELS = ("positive", "neutral", "negative")
_HASH_BUCKETS = 2**16


def labelled_titles(
    articles: DataFrame, labels: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Count ``examples`` per title and ``label``, marking those labelled on or after ``cutoff`` as ``held_out``.

    A label applies to every distinct title with the same URL. Titles are deduplicated and labels
    pre-aggregated, so a URL with many labels or titles does not cause a join explosion.
    """
    held_out = (F.col("labeled_at").cast("date") >= cutoff).alias("held_out")
    grouped_labels = labels.where(F.col("sentiment").isin(*SENTIMENT_LABELS)).groupBy(
        "url", F.col("sentiment").alias("label"), held_out
    )
    title_labels = (
        articles.select("url", "title")
        .distinct()
        .join(hint_shuffle_join(grouped_labels.count()), "url")
    )
    return materialize(
        title_labels.groupBy("title", "label", "held_out").agg(
            F.sum("count").alias("examples")
        )
    )


def _with_features(titles: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features. Bigrams distinguish "ends its slump" from "slump"."""
    tokenised = titles.withColumn("words", words(F.col("title")))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenised)
    hashing_tf = HashingTF(
        numFeatures=_HASH_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )


class SentimentModel:
    """Naive Bayes headline classifier, trained in one pass on the examples that are not held out."""

    def __init__(self, examples: DataFrame) -> None:
        train_df = examples.where(~F.col("held_out"))
        self._held_out = examples.where(F.col("held_out"))
        self._tones = sorted(
            label for (label,) in train_df.select("label").distinct().collect()
        )
        if self._tones:
            indexed_df = train_df.withColumn(
                "label", F.array_position(F.lit(self._tones), F.col("label")) - 1
            )
            self._model = NaiveBayes(weightCol="examples").fit(
                _with_features(indexed_df)
            )

    def score(self, titles: DataFrame) -> DataFrame:
        """Add the predicted ``sentiment`` and its ``confidence`` for each ``title``.

        If the training set was empty, every title is predicted neutral with chance-level confidence.
        """
        if not self._tones:
            return titles.withColumns(
                {
                    "sentiment": F.lit("neutral"),
                    "confidence": F.lit(1 / len(SENTIMENT_LABELS)),
                }
            )
        return self._model.transform(_with_features(titles)).select(
            *titles.columns,
            F.get(F.lit(self._tones), F.col("prediction").cast("int")).alias(
                "sentiment"
            ),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )

    def held_out_confusion(self) -> DataFrame:
        """Return the confusion matrix: held-out ``examples`` per true ``label`` and predicted ``sentiment``."""
        return (
            self.score(self._held_out)
            .groupBy("label", "sentiment")
            .agg(F.sum("examples").alias("examples"))
        )

    def report_accuracy(self) -> float | None:
        """Log and return the accuracy on held-out examples, or return None if there are none."""
        confusion_rows = self.held_out_confusion().collect()
        total = sum(row.examples for row in confusion_rows)
        if not total:
            logger.warning("There are no held-out labels to measure the tone model on.")
            return None
        accuracy = (
            sum(row.examples for row in confusion_rows if row.label == row.sentiment)
            / total
        )
        logger.info(
            "The tone model is right on %.1f%% of %d held-out examples.",
            100 * accuracy,
            total,
        )
        return accuracy


def daily_sentiment(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Count articles by sentiment for each ticker and day, and compute the net sentiment."""
    scored = model.score(articles.where(F.col("published_at").isNotNull()))
    scored = with_computed_once(scored, "tone", F.col("sentiment"))
    daily_counts = scored.groupBy("ticker", F.col("published_date").alias("date")).agg(
        F.count("*").alias("article_count"),
        *(
            F.count_if(F.col("tone") == label).alias(label)
            for label in SENTIMENT_LABELS
        ),
    )
    return daily_counts.withColumn(
        "net_sentiment",
        (F.col("positive") - F.col("negative")) / F.col("article_count"),
    )
