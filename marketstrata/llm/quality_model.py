"""Text quality classifier based on character and word statistics, for any whitespace-delimited language."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketstrata.llm.arrays import run_sums
from marketstrata.llm.linear import LinearModel, fit_logistic, labelled_sample
from marketstrata.llm.texts import Batches, as_bytes, shingles, slices, split_words

MAX_TRAINING_ROWS = 20_000

# Character classes whose ratios are used as features. Lowercase and non-ASCII letters fall into the default class.
_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"()-",
    _SYMBOLS,
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_CLASS_COUNT = len(_CHARACTER_CLASSES) + 1
FEATURE_COUNT = _CLASS_COUNT + 9
_REGULARIZATION = 1.0


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Compute character class ratios, word length statistics and repetition features for each text."""
    texts = as_bytes(column)
    words = split_words(column)
    class_ids = np.frombuffer(
        texts.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    flat_indices = (
        np.repeat(np.arange(len(texts)) * _CLASS_COUNT, texts.sizes) + class_ids
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _CLASS_COUNT
    ).reshape(-1, _CLASS_COUNT)

    hashes = words.hashes()
    (distinct_words, term_freqs), trigrams = hashes.counted(), shingles(hashes, 3)
    word_count = np.maximum(hashes.sizes, 1)
    is_consecutive_repeat = np.append(
        False, (hashes.values[1:] == hashes.values[:-1]) & (np.diff(hashes.owners) == 0)
    )
    count_features = [
        run_sums(words.lengths == 1, words.bounds),
        run_sums(words.lengths <= 3, words.bounds),
        run_sums(words.lengths > 20, words.bounds),
        run_sums(is_consecutive_repeat, words.bounds),
        hashes.sizes - distinct_words.sizes,
        trigrams.sizes - trigrams.counted()[0].sizes,
        run_sums(term_freqs * (term_freqs - 1), distinct_words.bounds) / word_count,
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(texts.sizes, 1)[:, None],
            *(count / word_count for count in count_features),
            np.log1p(run_sums(words.lengths, words.bounds) / word_count),
            np.log1p(hashes.sizes),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier and the log odds of the positive (good) class in its training labels."""

    classifier: LinearModel
    training_log_odds: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of good to bad quality, or -inf if it has no words."""
        features = extract_text_features(texts)
        return np.where(
            features[:, -1] > 0,
            self.classifier.logits(features) - self.training_log_odds,
            -np.inf,
        )


def _featurize_batches(batches: Batches) -> Batches:
    for batch in slices(batches):
        yield batch.drop_columns("text").append_column(
            "features", pa.array(list(extract_text_features(batch["text"])))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train a quality model on at most ``max_rows`` documents that have ``labels`` (doc_id, quality).

    If the sample does not contain both classes, fall back to a constant model that gives every
    non-blank text 9:1 odds of being good.
    """
    sample = labelled_sample(docs, labels, ["quality"], max_rows)
    schema = "key long, targets array<double>, features array<double>"
    training_data = (
        sample.mapInArrow(_featurize_batches, schema).toArrow().sort_by("key")
    )
    targets = training_data["targets"].combine_chunks().flatten().to_numpy()
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    if not 0 < targets.sum() < len(targets):
        return QualityModel(LinearModel(np.zeros(FEATURE_COUNT), np.log(9)), np.log(9))
    # Floor the standard deviation so that low-variance features cannot dominate out-of-sample predictions.
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 0.02)
    fitted = fit_logistic((features - means) / scales, targets, _REGULARIZATION)
    weights = fitted.weights / scales
    classifier = LinearModel(weights, fitted.intercept - means @ weights)
    return QualityModel(classifier, np.log(targets.sum() / (1 - targets).sum()))
