"""Tests for toxicity scoring. The abusive texts are synthetic test data."""

import numpy as np
import pytest

from marketstrata.llm.corpus import read_table
from marketstrata.llm.linear import SparseMatrix
from marketstrata.llm.queries import toxicity_scores
from marketstrata.llm.toxicity import (
    SEED_WORDS,
    fit_chain,
    fit_chain_models,
    score_toxicity,
)
from marketstrata.session import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    category_flags = [(doc_id % 5 == 0, doc_id % 7 == 0) for doc_id in range(400)]
    toxic_phrases = [
        f"{'you nitwit' * insult} {'throttle' * threat}"
        for insult, threat in category_flags
    ]
    texts = [
        f"{generate_text(doc_id, 20 + doc_id)} {phrase}"
        for doc_id, phrase in enumerate(toxic_phrases)
    ]
    labels = [
        (doc_id, int(insult), int(threat), int(insult or threat))
        for doc_id, (insult, threat) in enumerate(category_flags)
    ]
    labels += [labels[0], (1, None, 1, 1), (None, 1, 1, 1)]
    return fit_chain(
        corpus(spark, enumerate(texts)),
        create_local_df(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_chain_distinguishes_categories_and_uses_them_in_final_classifier(spark, chain):
    texts = ["You NITWITS, you nitwit!", "I throttle", generate_text(1000, 50)]
    scores_by_id = collect_by_doc_id(
        score_toxicity(corpus(spark, enumerate(texts)), chain)
    )
    flagged = [
        [
            name
            for name, score in scores_by_id[doc_id]["categories"].items()
            if score > 0.5
        ]
        for doc_id in range(3)
    ]
    assert flagged == [["insult", "toxic"], ["threat", "toxic"], []]
    assert [len(model.weights) - len(chain.terms) for model in chain.links] == [1, 2, 3]
    assert (chain.links[-1].weights[-2:] > 0.5).all()


def test_scoring_ignores_case_and_unicode_punctuation(spark):
    texts = [
        f"{generate_text(doc_id, 40)} {'ëjèm' * (doc_id % 4 == 0)}"
        for doc_id in range(200)
    ]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)],
        "doc_id long, toxic int",
    )
    chain = fit_chain(corpus(spark, enumerate(texts)), labels_df, ["toxic"])
    scored_df = score_toxicity(
        corpus(
            spark, enumerate(["ËJÈM!!", "you—“ëjèm”", generate_text(1000, 40).upper()])
        ),
        chain,
    )
    assert_same_rows(
        scored_df.select("doc_id", "toxic"), [(0, True), (1, True), (2, False)]
    )


def test_overfitted_classifier_gets_low_downstream_weight():
    row_indices = np.arange(600)
    targets = np.repeat(np.random.default_rng(1).integers(0, 2, (600, 1)), 2, axis=1)
    identity_features = SparseMatrix(row_indices, row_indices, np.ones(600), (600, 600))
    first_model, second_model = fit_chain_models(
        identity_features, targets, row_indices % 4, penalty=0.1
    )
    assert ((first_model.logits(identity_features) > 0) == targets[:, 0]).all()
    assert second_model.weights[-1] < 0.5


def test_scoring_handles_edge_cases_and_empty_input(spark, chain):
    texts = edge_case_texts()
    rows = [
        *enumerate(texts),
        (None, "you nitwit"),
        (20, f"{texts[-1]} throttle"),
        *[(21, "you nitwit")] * 2,
    ]
    expected = [(doc_id, doc_id not in range(len(texts))) for doc_id, _ in rows]
    assert_same_rows(
        score_toxicity(corpus(spark, rows), chain).select("doc_id", "toxic"), expected
    )
    assert not collect_tuples(score_toxicity(corpus(spark, []), chain))


def test_chain_fitted_without_labels_flags_nothing(spark):
    docs_df = corpus(spark, [(1, "idiot")])
    untrained_chain = fit_chain(
        docs_df, create_local_df(spark, [], LABELS_SCHEMA), ["toxic"], SEED_WORDS
    )
    assert collect_tuples(
        score_toxicity(docs_df, untrained_chain).select("toxic", "score")
    ) == [(False, 0.5)]


def test_predicts_held_out_sample_labels(spark):
    docs_df, labels_df = (
        read_table(spark, sample_folder("sf0.1"), table)
        for table in ("documents", "labels")
    )
    scores_by_id = collect_by_doc_id(
        score_toxicity(
            docs_df,
            fit_chain(
                docs_df, labels_df.where("doc_id % 2 = 0"), ["toxic"], SEED_WORDS
            ),
        )
    )
    true_labels = collect_tuples(labels_df.select("doc_id", "toxic"))
    held_out = [
        (scores_by_id[doc_id]["toxic"], toxic)
        for doc_id, toxic in true_labels
        if doc_id % 2
    ]
    assert np.mean([flagged for flagged, toxic in held_out if toxic]) >= 0.95
    assert np.mean([flagged for flagged, toxic in held_out if not toxic]) <= 0.005


def test_query_scores_every_document_by_category(spark):
    scores_by_id = collect_by_doc_id(toxicity_scores(spark, sample_folder("sf0.01")))
    assert sorted(scores_by_id) == sorted(
        doc_id for (doc_id,) in read_sample_rows("documents", "doc_id")
    )
    assert list(scores_by_id[0]) == ["doc_id", "toxic", "score", *SEED_WORDS]
