"""Topic modelling with probabilistic latent semantic analysis (PLSA), fitted by expectation maximisation (EM).

A document is a sparse vector stored in the array columns ``slots`` (feature indices) and ``weights``.
Each iteration scans the documents once, and executors emit only one count per topic and active feature.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIX_STEPS = 12
# Additive smoothing for each topic's weight, which keeps documents with little evidence close to uniform.
_MIX_PRIOR = 0.02
_DOCUMENTS_PER_BATCH = 64


@dataclass(frozen=True)
class Topics:
    """A topic model whose ``probabilities`` have one row per topic and one column per index in the sorted ``slots``."""

    slots: np.ndarray
    probabilities: np.ndarray

    def _explain(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's topic mixture, and each entry's column index and expected count per topic."""
        doc_indices = np.repeat(
            np.arange(batch.num_rows), batch["slots"].value_lengths()
        )
        weights = batch["weights"].flatten().to_numpy()
        column_indices = np.searchsorted(
            self.slots, batch["slots"].flatten().to_numpy()
        )
        likelihoods = self.probabilities[:, column_indices]
        mixtures = np.ones((len(self.probabilities), batch.num_rows))
        for _ in range(_MIX_STEPS):
            entry_counts = likelihoods * mixtures.take(doc_indices, axis=1)
            entry_counts *= weights / entry_counts.sum(axis=0)
            mixtures = _MIX_PRIOR + np.array(
                [np.bincount(doc_indices, row, batch.num_rows) for row in entry_counts]
            )
        return (mixtures / mixtures.sum(axis=0)).T, column_indices, entry_counts

    def _expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(self.probabilities)
        for batch in _split_batches(batches):
            _, column_indices, entry_counts = self._explain(batch)
            for topic_counts, increments in zip(counts, entry_counts):
                np.add.at(topic_counts, column_indices, increments)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.reshape(-1)[cells]})

    def improved(self, documents: DataFrame) -> "Topics":
        """Run one EM iteration over ``documents`` and return the updated model."""
        counts_df = documents.select("slots", "weights").mapInArrow(
            self._expected_counts, "cell long, count double"
        )
        cells, totals = (
            column.to_numpy()
            for column in counts_df.groupBy("cell").sum("count").toArrow().columns
        )
        # Keep every probability above zero, so a feature can still be reassigned to another topic.
        counts = np.full(self.probabilities.shape, 1e-9)
        counts.reshape(-1)[cells] += totals
        return Topics(self.slots, counts / counts.sum(axis=1, keepdims=True))

    def with_shares(self, documents: DataFrame) -> DataFrame:
        """Replace ``slots`` and ``weights`` with topic ``shares``, which are uniform for an empty document."""

        def infer_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                yield batch.drop_columns(["slots", "weights"]).append_column(
                    "shares", list(self._explain(batch)[0])
                )

        schema = documents.drop("slots", "weights").schema.add(
            "shares", ArrayType(DoubleType())
        )
        return documents.mapInArrow(infer_shares, schema)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _DOCUMENTS_PER_BATCH):
            yield batch.slice(offset, _DOCUMENTS_PER_BATCH)


def fit_topics(
    documents: DataFrame, num_topics: int, num_iterations: int, seed: int
) -> Topics:
    """Fit ``num_topics`` topics to ``documents``, whose feature indices must come from a fixed-size range."""
    feature_totals = (
        documents.select(F.inline(F.arrays_zip("slots", "weights")))
        .groupBy("slots")
        .sum("weights")
    )
    slots, totals = (
        column.to_numpy()
        for column in feature_totals.toArrow().sort_by("slots").columns
    )
    # Initialise each topic near the corpus distribution, with noise so that the topics diverge during EM.
    initial_weights = totals * np.random.default_rng(seed).uniform(
        0.8, 1.2, (num_topics, len(slots))
    )
    topics = Topics(slots, initial_weights / initial_weights.sum(axis=1, keepdims=True))
    for _ in range(num_iterations):
        topics = topics.improved(documents)
    return topics
