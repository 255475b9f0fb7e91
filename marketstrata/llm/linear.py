"""Logistic regression on a bounded sample of labelled documents."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.corpus import doc_id, text_bytes
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.sources.scratch import materialize_as_parquet

_MEMORY, _MOST_STEPS, _TOLERANCE = 10, 300, 1e-7


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``text`` and ``targets``, the mean label for each of ``label_columns``.

    The labelled ids with the smallest hashes are selected, so the sample does not depend on partitioning.
    Duplicate texts count once. Label rows containing a null are dropped, and any nonzero label is positive.
    """
    target_names = [f"target_{index}" for index in range(len(label_columns))]
    targets = [
        (F.col(column).cast("double") != 0).cast("double").alias(name)
        for column, name in zip(label_columns, target_names)
    ]
    means = [F.avg(name).alias(name) for name in target_names]
    doc_labels = (
        labels.select(doc_id(), *targets).dropna().groupBy("doc_id").agg(*means)
    )
    matched_labels = doc_labels.join(
        hint_shuffle_join(docs.select(doc_id()).distinct()), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # Keep one text per id so the sample stays within max_rows.
    texts = docs.select(doc_id(), text_bytes()).join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), *means)
    deduped = texts.groupBy(F.xxhash64("text").alias("key")).agg(
        F.first("text").alias("text"), *means
    )
    return materialize_as_parquet(
        deduped.select("key", "text", F.array(*target_names).alias("targets")),
        "labelled",
        release_shuffles=True,
    )


def target_matrix(batch: pa.RecordBatch, num_targets: int) -> np.ndarray:
    """Return the targets of a ``labelled_sample`` batch as a matrix with ``num_targets`` columns."""
    return batch["targets"].flatten().to_numpy().reshape(-1, num_targets)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format that supports matrix-vector multiplication with ``@``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        num_rows, num_columns = self.shape
        rows = np.append(self.rows, np.arange(num_rows))
        columns = np.append(self.columns, np.full(num_rows, num_columns))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), (num_rows, num_columns + 1)
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def logits(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.intercept


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns (loss, gradient)."""
    loss, gradient = objective(params)
    history = deque(maxlen=_MEMORY)
    for _ in range(_MOST_STEPS):
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        direction *= (
            history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            if history
            else 1.0
        )
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= _TOLERANCE * (1 + loss):
            break
    return params


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression, minimising log loss weighted by ``sample_weight`` plus ``penalty`` / 2 * ||weights||^2.

    The intercept is also lightly regularised, so a solution exists for single-class or empty training data.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)
    transposed = features.transpose()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params[:-1] + params[-1]
        errors = sample_weight * (sigmoid(logits) - targets)
        loss = (
            np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
            + penalties @ params**2 / 2
        )
        return loss, np.append(transposed @ errors, errors.sum()) + penalties * params

    fitted_params = _minimise_lbfgs(objective, np.zeros(len(penalties)))
    return LinearModel(fitted_params[:-1], fitted_params[-1])
