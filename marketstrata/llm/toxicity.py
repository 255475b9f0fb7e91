"""Predict toxicity by category with a chain of linear classifiers.

Each classifier takes a text's terms and the probabilities from earlier classifiers as features.
Training uses out-of-fold probabilities, so a classifier relies on its predecessors only as far as
they generalise to unseen texts (Read et al., "Classifier Chains for Multi-label
Classification", 2011).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import run_ids_from_offsets
from marketstrata.llm.corpus import doc_id, text_bytes
from marketstrata.llm.linear import (
    LinearModel,
    SparseMatrix,
    fit_logistic,
    labelled_sample,
    sigmoid,
    target_matrix,
)
from marketstrata.llm.terms import (
    TermSelectionConfig,
    TermVocabulary,
    select_predictive_terms,
)
from marketstrata.llm.texts import Batches, folded_words, shingles, slices
from marketstrata.sources.scratch import materialize_as_parquet

# Keywords that assign subcategories to texts already labelled toxic. They never flag a text on their own.
SEED_WORDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "loser",
        "clown",
        "imbecile",
    ),
    "contempt": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "pathetic",
        "disgusting",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt"),
}
THRESHOLD = 0.5
# Training scales earlier probabilities to match a high-confidence term, so their weights are not penalised more.
_CONFIDENT_SCALE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training a chain on at most ``max_rows`` labelled texts, split into ``folds`` folds."""

    max_rows: int = 30_000
    terms: TermSelectionConfig = TermSelectionConfig()
    folds: int = 4
    penalty: float = 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in order. Each uses ``terms``, text length and earlier probabilities as features."""

    categories: tuple[str, ...]
    terms: TermVocabulary
    links: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        features = self.terms.features(texts)
        predictions = []
        for model in self.links:
            predictions.append(sigmoid(model.logits(features)))
            features = features.with_column(predictions[-1])
        return np.column_stack(predictions)


def _fit_balanced(
    features: SparseMatrix,
    target: np.ndarray,
    penalty: float,
    train_mask: np.ndarray | bool,
) -> LinearModel:
    """Fit with balanced class weights, so the majority class cannot outweigh a single predictive word."""
    positive_weight = (np.sum(train_mask * (1 - target)) + 1) / (
        np.sum(train_mask * target) + 1
    )
    return fit_logistic(
        features, target, penalty, train_mask * (1 - target + positive_weight * target)
    )


def fit_chain_models(
    features: SparseMatrix, targets: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> tuple[LinearModel, ...]:
    """Fit one model per column of ``targets``, adding earlier models' out-of-fold probabilities as features."""
    models = [_fit_balanced(features, targets[:, 0], penalty, True)]
    for previous_target, target in pairwise(targets.T):
        oof_probabilities = np.zeros(len(target))
        for fold in np.unique(fold_ids):
            fold_model = _fit_balanced(
                features, previous_target, penalty, fold_ids != fold
            )
            oof_probabilities[fold_ids == fold] = sigmoid(fold_model.logits(features))[
                fold_ids == fold
            ]
        features = features.with_column(_CONFIDENT_SCALE * oof_probabilities)
        model = _fit_balanced(features, target, penalty, True)
        model.weights[-len(models) :] *= _CONFIDENT_SCALE
        models.append(model)
    return tuple(models)


def _compute_minhash_keys(batches: Batches) -> Batches:
    for batch in slices(batches):
        shingle_sets, _ = shingles(folded_words(batch["text"]).hashes(), 5).counted()
        min_hashes = [
            shingle_sets[row][:1].tobytes() for row in range(len(shingle_sets))
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "targets": batch["targets"],
                "least": pa.array(min_hashes, pa.binary()),
            }
        )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per combination of labels and minimum shingle hash.

    Near-duplicates would make their ordinary words look predictive and cause leakage between folds.
    """
    minhash_df = sample.mapInArrow(
        _compute_minhash_keys, "key long, targets array<double>, least binary"
    )
    selected_keys = materialize_as_parquet(
        minhash_df.groupBy("targets", "least")
        .agg(F.min("key").alias("key"))
        .select("key"),
        "training-keys",
    )
    return sample.join(F.broadcast(selected_keys), "key", "left_semi")


def _featurize_batches(terms: TermVocabulary, batches: Batches) -> Batches:
    for batch in slices(batches):
        features = terms.features(batch["text"])
        order = np.argsort(features.rows, kind="stable")
        offsets = np.searchsorted(features.rows[order], np.arange(batch.num_rows + 1))
        columns = pa.ListArray.from_arrays(offsets, features.columns[order])
        values = pa.ListArray.from_arrays(offsets, features.values[order])
        yield batch.drop_columns("text").append_column(
            "columns", columns
        ).append_column("values", values)


def _with_seeded_targets(
    sample: DataFrame, seed_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Prepend a target per subcategory: the last label if the text contains one of its seed words, else 0."""
    words = F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+")
    matched_seeds = F.array_intersect(
        words, F.lit([word for seeds in seed_words.values() for word in seeds])
    )
    match_conditions = (
        F.arrays_overlap("found", F.lit(list(seeds))) for seeds in seed_words.values()
    )
    seeded_targets = F.array(
        *(
            F.when(condition, F.element_at("targets", -1)).otherwise(0.0)
            for condition in match_conditions
        )
    )
    annotated_df = sample.withColumn(
        "found", F.when(F.element_at("targets", -1) > 0, matched_seeds)
    )
    return annotated_df.withColumn("targets", F.concat(seeded_targets, "targets")).drop(
        "found"
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    seed_words: Mapping[str, Sequence[str]] | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a chain on the ``categories`` columns of ``labels``, in order; put the most general category last.

    If the labels do not distinguish types of toxicity, ``seed_words`` such as ``SEED_WORDS`` derive
    subcategories from the last category, and these come first in the chain. Duplicate labels are
    averaged, and rows with a null label are ignored. Without any labels, every probability is 0.5.
    """
    sample = _deduplicate_sample(
        labelled_sample(docs, labels, categories, config.max_rows)
    )
    if seed_words:
        sample = _with_seeded_targets(sample, seed_words)
        categories = (*seed_words, *categories)
    terms = select_predictive_terms(sample, len(categories), config.terms)
    schema = (
        "key long, targets array<double>, columns array<long>, values array<double>"
    )
    table = (
        sample.mapInArrow(partial(_featurize_batches, terms), schema)
        .toArrow()
        .sort_by("key")
    )
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
    entries = (batch[name].flatten().to_numpy() for name in ("columns", "values"))
    features = SparseMatrix(
        run_ids_from_offsets(batch["columns"].offsets.to_numpy()),
        *entries,
        (batch.num_rows, len(terms) + 1),
    )
    targets = target_matrix(batch, len(categories))
    fold_ids = batch["key"].to_numpy() % config.folds
    return ClassifierChain(
        tuple(categories),
        terms,
        fit_chain_models(features, targets, fold_ids, config.penalty),
    )


def _predict(chain: ClassifierChain, batches: Batches) -> Batches:
    for batch in slices(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "scores": pa.array(list(chain.probabilities(batch["text"]))),
            }
        )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``toxic`` flag, ``score`` and a ``categories`` struct of probabilities.

    The score is the probability of the chain's last category, and a text is toxic if it exceeds
    ``threshold``. No shuffle is needed. Texts are not truncated; null and empty ones have no terms and
    get the base rate for such texts. Null ids pass through, duplicate rows get identical scores, and
    empty input yields empty output.
    """
    texts = docs.select(doc_id(), text_bytes())
    score = F.element_at("scores", -1).alias("score")
    scored_df = texts.mapInArrow(
        partial(_predict, chain), "doc_id long, scores array<double>"
    )
    categories = F.struct(
        *(
            F.col("scores")[index].alias(name)
            for index, name in enumerate(chain.categories)
        )
    )
    return scored_df.select(
        "doc_id",
        (score > threshold).alias("toxic"),
        score,
        categories.alias("categories"),
    )
