"""Word and stem feature extraction, and feature selection for text classification."""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.arrays import make_struct
from marketstrata.llm.arrays import lookup_sorted, run_sums
from marketstrata.llm.linear import SparseMatrix, target_matrix
from marketstrata.llm.texts import Batches, Lists, folded_words, slices

_STEM_BYTES = (4, 5, 6)
_SHORT_TEXT_TERMS = 200


@dataclass(frozen=True)
class TermSelectionConfig:
    """Thresholds and size limits for term selection.

    A term qualifies if it raises the odds of some category by a factor of at least ``min_odds_ratio``,
    with a likelihood-ratio statistic of at least ``min_association``. The thresholds are high because
    terms that pass by chance, or only indicate a language, accumulate in long texts. The top ``max_terms``
    are selected, as long as the sample's document-term matrix stays within ``max_entries`` non-zero entries.
    """

    max_terms: int = 2_000
    max_entries: int = 1_000_000
    min_odds_ratio: float = 5.0
    min_association: float = 20.0


def _extract_terms(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return the distinct terms of each text and their counts. Terms are hashed words and word stems."""
    words = folded_words(texts)
    stems = (
        replace(words, lengths=np.minimum(words.lengths, size)).hashes().values + size
        for size in _STEM_BYTES
    )
    terms = np.column_stack([words.hashes().values, *stems]).view(np.int64)
    return Lists(terms.reshape(-1), terms.shape[1] * words.bounds).counted()


@dataclass(frozen=True)
class TermVocabulary:
    """The sorted ``hashes`` of the terms used by a classifier chain, and their feature ``scales``.

    A term's scale grows with its odds ratio, so strongly predictive terms are regularized less than
    ambiguous ones (Wang and Manning, "Baselines and Bigrams", 2012).
    """

    hashes: np.ndarray
    scales: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Return scaled log term counts plus log text length, since a term is less informative in a longer text."""
        terms, counts = _extract_terms(texts)
        columns = lookup_sorted(self.hashes, terms.values)
        in_vocab = columns >= 0
        values = np.log2(1 + counts[in_vocab]) * self.scales[columns[in_vocab]]
        matrix = SparseMatrix(
            terms.owners[in_vocab], columns[in_vocab], values, (len(terms), len(self))
        )
        return matrix.with_column(
            np.log1p(run_sums(counts, terms.bounds) / _SHORT_TEXT_TERMS)
        )


def _count_terms(categories: int, batches: Batches) -> Batches:
    for batch in slices(batches, 2**22):
        terms, _ = _extract_terms(batch["text"])
        distinct, term_idx, doc_freq = np.unique(
            terms.values, return_inverse=True, return_counts=True
        )
        counts = {"term": distinct, "texts": doc_freq}
        for category_idx, target in enumerate(target_matrix(batch, categories).T):
            counts[f"hits_{category_idx}"] = np.bincount(
                term_idx, np.repeat(target, terms.sizes)
            ).astype(float)
        yield pa.record_batch(counts)


def _g_statistic(hits: Column, positives: float, total: int) -> Column:
    """Return the G-test statistic for the association between a term and a category."""
    doc_freq = F.col("texts")
    base_rate = positives / max(total, 1)
    cells = (
        (hits, doc_freq * base_rate),
        (doc_freq - hits, doc_freq * (1 - base_rate)),
        (positives - hits, (total - doc_freq) * base_rate),
        (total - doc_freq - positives + hits, (total - doc_freq) * (1 - base_rate)),
    )
    return 2 * sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
        for observed, expected in cells
    )


def _log_odds_lift(hits: Column, base_rate: float) -> Column:
    """Return a term's log10 lift in the odds of a category, smoothed with one pseudo-document at the base rate."""
    return F.log10(
        (hits / base_rate + 1) / ((F.col("texts") - hits) / (1 - base_rate) + 1)
    )


def select_predictive_terms(
    sample_df: DataFrame, categories: int, config: TermSelectionConfig
) -> TermVocabulary:
    """Count all terms in a ``labelled_sample`` and select those that predict any of its ``categories``."""
    target_sums = (
        F.zeroifnull(F.sum(F.col("targets")[category_idx]))
        for category_idx in range(categories)
    )
    total, *positives = sample_df.agg(F.count("*"), *target_sums).first()
    hit_cols = [f"hits_{category_idx}" for category_idx in range(categories)]
    schema = ", ".join(
        ["term long", "texts long", *(f"{name} double" for name in hit_cols)]
    )
    counts_df = sample_df.mapInArrow(partial(_count_terms, categories), schema)
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", *hit_cols))
    )

    def score_term(hit_col: str, positive_count: float) -> Column:
        scale = _log_odds_lift(F.col(hit_col), (positive_count + 1) / (total + 2))
        score = make_struct(
            strength=_g_statistic(F.col(hit_col), positive_count, total), scale=scale
        )
        return F.when(scale >= math.log10(config.min_odds_ratio), score)

    scored_df = totals_df.select(
        "term",
        "texts",
        F.array_max(F.array(*map(score_term, hit_cols, positives))).alias("best"),
    )
    significant_df = scored_df.select("term", "texts", "best.*").where(
        F.col("strength") >= config.min_association
    )
    top_terms = (
        significant_df.orderBy(F.desc("strength"), "term")
        .limit(config.max_terms)
        .toArrow()
    )
    selected = top_terms.filter(
        np.cumsum(top_terms["texts"].to_numpy()) <= config.max_entries
    ).sort_by("term")
    return TermVocabulary(selected["term"].to_numpy(), selected["scale"].to_numpy())
