import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstrata.llm.corpus import read_table
from marketstrata.llm.linear import LinearModel, fit_logistic, labelled_sample, sigmoid
from marketstrata.llm.quality import (
    drop_low_quality,
    estimate_prior_weight,
    score_quality,
    url_host,
    url_section,
)
from marketstrata.llm.quality_model import FEATURE_COUNT, QualityModel, fit_quality
from marketstrata.llm.queries import quality_scores
from marketstrata.session import create_local_df
from tests.llm.support import (
    assert_filtered_docs,
    collect_by_doc_id,
    corpus,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder

# Uses word count only: the logit is strongly negative at 1 word, zero at 9, and strongly positive at 99.
LENGTH_ONLY_MODEL = QualityModel(
    LinearModel(np.append(np.zeros(FEATURE_COUNT - 1), 6.0), -6 * math.log(10)), 0.0
)


def site():
    return F.col("source"), F.col("lang")


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(5000, 3))
    targets = rng.random(5000) < sigmoid(features @ [2.0, -1.0, 0.0] + 0.5)
    model = fit_logistic(features, targets, penalty=1.0)
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0, 0.5], abs=0.15)
    assert features.T @ (
        sigmoid(model.logits(features)) - targets
    ) + model.weights == pytest.approx(0, abs=0.2)


def test_labelled_sample_respects_limit_and_resolves_conflicting_or_invalid_labels(
    spark,
):
    docs_df = corpus(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "c"), (4, "d"), (None, "e"), (5, None)],
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 0), (2, 7), (3, 1), (4, None), (None, 1), (5, 0), (99, 1)]
    )
    sample_df = labelled_sample(docs_df, labels_df, ["quality"], 10)
    assert_same_rows(
        sample_df.select("text", F.col("targets")[0]),
        [(b"a", 0.5), (b"c", 1.0), (b"", 0.0)],
    )
    assert labelled_sample(docs_df, labels_df, ["quality"], 1).count() == 1


def test_recovers_prior_weight_from_beta_binomial_data(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 3000)
    good_counts = rng.binomial(sizes, rng.beta(14, 6, 3000)).astype(float)
    groups_df = create_local_df(
        spark, list(zip(sizes.tolist(), good_counts.tolist())), "size long, good double"
    )
    assert estimate_prior_weight(
        groups_df, F.lit(int(sizes.sum())), F.lit(good_counts.sum())
    ) == pytest.approx(20, rel=0.15)


def test_ambiguous_texts_use_site_prior_with_shrinkage_for_sparse_sites(spark):
    bad_text, ambiguous_text, good_text = (
        generate_text(1, word_count) for word_count in (1, 9, 99)
    )
    texts_by_site = {
        "good.example/news": [good_text] * 60,
        "good.example/ads": [bad_text] * 20,
        "fine.example/news": [good_text] * 40,
        "spam.example/news": [bad_text] * 60,
        "tiny.example/news": [bad_text],
    }
    test_sites = [
        *texts_by_site,
        "good.example/new",
        "spam.example/new",
        "new.example/new",
    ]
    rows = [
        (None, text, site) for site, texts in texts_by_site.items() for text in texts
    ]
    rows += [
        (doc_id, ambiguous_text, site) for doc_id, site in enumerate(test_sites)
    ] + [(99, good_text, "spam.example/news")]
    url = F.concat(F.lit("https://WWW."), "site", F.lit("/page?x=1"))
    docs_df = create_local_df(spark, rows, "doc_id long, text string, site string")
    results = collect_by_doc_id(
        score_quality(docs_df, LENGTH_ONLY_MODEL, url_host(url), url_section(url))
    )
    quality = {
        site: results[doc_id]["quality"] for doc_id, site in enumerate(test_sites)
    }
    assert (results[1]["host"], results[1]["path"]) == ("good.example", "ads")
    assert quality["good.example/ads"] < 0.2 and quality["good.example/news"] > 0.9
    assert (
        quality["spam.example/new"]
        < quality["new.example/new"]
        < quality["good.example/new"]
    )
    assert (
        quality["spam.example/news"]
        < quality["tiny.example/news"]
        < quality["new.example/new"]
    )
    assert quality["new.example/new"] == pytest.approx(105 / 190, abs=0.01)
    assert results[99]["kept"]


def test_drops_only_texts_without_words_when_labels_are_empty(spark):
    rows = [
        *enumerate(edge_case_texts()),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (20, None),
    ]
    docs_df = corpus(spark, rows)
    assert_filtered_docs(
        drop_low_quality(
            docs_df, fit_quality(docs_df, make_labels_df(spark, [])), *site()
        ),
        docs_df,
        rows[3:-1],
    )


def test_handles_empty_corpus(spark):
    docs_df = corpus(spark, [])
    assert not collect_tuples(
        score_quality(
            docs_df, fit_quality(docs_df, make_labels_df(spark, [(1, 1)])), *site()
        )
    )


def test_predicts_held_out_sample_labels(spark):
    docs_df, labels_df = (
        read_table(spark, sample_folder("sf0.01"), table)
        for table in ("documents", "labels")
    )
    results = collect_by_doc_id(
        score_quality(
            docs_df, fit_quality(docs_df, labels_df.where("doc_id % 2 = 0")), *site()
        )
    )
    label_rows = read_sample_rows("labels", "doc_id", "quality")
    held_out = [
        (results[doc_id]["kept"], label) for doc_id, label in label_rows if doc_id % 2
    ]
    assert np.mean([prediction for prediction, label in held_out if label]) >= 0.99
    assert np.mean([prediction for prediction, label in held_out if not label]) <= 0.1
    assert (
        collect_by_doc_id(quality_scores(spark, sample_folder("sf0.01"))).keys()
        == results.keys()
    )
