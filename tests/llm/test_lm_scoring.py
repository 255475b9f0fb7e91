import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstrata.llm.lattice import END, Lattice, Vocabulary
from marketstrata.llm.lm_scoring import EstimationConfig, score_texts
from marketstrata.llm.queries import language_model_scores
from marketstrata.llm.texts import as_bytes
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
    words_of,
)
from tests.support import assert_same_rows, sample_folder

PIECES = {
    b" a": 5.0,
    b"ab": 3.0,
    b"ba": 2.0,
    b" aba": 1.0,
    b"bab": 0.5,
    "é".encode(): 2.0,
}
VOCABULARY = Vocabulary.of({**PIECES, b"a": 4.0, b"b": 0.25}.items())
TOKEN_IDS = {
    **{bytes([code]): code for code in range(256)},
    **{piece: END + n for n, piece in enumerate(PIECES, 1)},
}


def segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        word[:end] for end in range(1, len(word) + 1) if word[:end] in TOKEN_IDS
    ]
    return (
        [
            [TOKEN_IDS[prefix], *suffix_ids]
            for prefix in prefixes
            for suffix_ids in segmentations(word[len(prefix) :])
        ]
        if word
        else [[]]
    )


def marginal_probability(word: str, probabilities) -> float:
    return sum(
        probabilities[path].prod() for path in segmentations(f" {word}".encode())
    )


def expected_counts(words, probabilities) -> np.ndarray:
    counts = np.zeros(len(probabilities))
    for word in words:
        for path in segmentations(f" {word}".encode()):
            np.add.at(
                counts,
                path,
                probabilities[path].prod() / marginal_probability(word, probabilities),
            )
    return counts


def expected_unigram_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*words_of(text), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_lattice_marginalizes_over_all_segmentations():
    words = ["a", "ababab", "xébaba", "bab", "zzz", "abaéab"]
    lattice = Lattice(VOCABULARY, as_bytes(pa.array([word.encode() for word in words])))
    weights = VOCABULARY.probabilities
    assert np.exp(lattice.log_marginals(np.log(weights))) == pytest.approx(
        [marginal_probability(word, weights) for word in words]
    )
    assert lattice.expected_counts(np.log(weights), np.full(6, 2)) == pytest.approx(
        2 * expected_counts(words, weights)
    )


def test_blockwise_scoring_matches_bytewise_scoring_for_long_words(monkeypatch):
    lattice = Lattice(
        VOCABULARY, as_bytes(pa.array([b"ab" * 3000, b"bab", b"ba" * 513 + b"x"]))
    )
    log_weights = np.log(VOCABULARY.probabilities)
    results = []
    for long_span in (1, 1024, 10**6):
        monkeypatch.setattr("marketstrata.llm.lattice._LONG_SPAN", long_span)
        results.append(
            [
                *lattice.log_marginals(log_weights),
                *lattice.expected_counts(log_weights, np.ones(3)),
            ]
        )
    assert results[0] == pytest.approx(results[2]) and results[1] == pytest.approx(
        results[2]
    )


@pytest.mark.parametrize("passes", [0, 2])
def test_scores_match_brute_force_em_training(spark, passes):
    texts = ["abab ABA é", "bab aba\nxa", None, "aba babab new"]
    weights = VOCABULARY.probabilities
    for _ in range(passes):
        weights = 5 * VOCABULARY.probabilities + expected_counts(
            words_of(" ".join(texts[:2])), weights
        )
        weights[END] += 3
        weights /= weights.sum()
    expected = [
        np.log10(
            [
                weights[END],
                *(marginal_probability(word, weights) for word in words_of(text)),
            ]
        ).sum()
        for text in texts
    ]
    config = EstimationConfig(passes, prior_pieces=5, broadcast_words=6)
    scored_df = score_texts(
        corpus(spark, enumerate(texts)), F.col("doc_id") == 3, VOCABULARY, config
    )
    assert_same_rows(scored_df.select("doc_id", "score"), enumerate(expected))


@pytest.mark.parametrize("broadcast_words", [1, 500])
def test_scores_edge_cases_regardless_of_broadcast_limit(spark, broadcast_words):
    rows = [
        *enumerate(edge_case_texts()),
        (None, generate_text(1, 50)),
        (20, "twice"),
        (20, "twice"),
        (21, "xyé" * 30_000),
    ]
    config = EstimationConfig(broadcast_words=broadcast_words)
    scored_table = score_texts(
        corpus(spark, rows), F.col("doc_id") % 4 == 2, VOCABULARY, config
    ).toArrow()
    assert_same_rows(
        scored_table.drop_columns("score"),
        expected_unigram_scores(rows, lambda doc_id: doc_id is None or doc_id % 4 == 2),
    )
    assert all(-math.inf < score < 0 for score in scored_table["score"].to_pylist())


def test_handles_empty_training_set_and_empty_corpus(spark):
    (row,) = collect_by_doc_id(
        score_texts(corpus(spark, [(1, "ab")]), F.lit(True), VOCABULARY)
    ).values()
    assert (row["train_tokens"], row["n_known"], row["base_score"]) == (0, 0, 0)
    assert 10 ** row["score"] == pytest.approx(
        marginal_probability("ab", VOCABULARY.probabilities)
        * VOCABULARY.probabilities[END]
    )
    assert not collect_tuples(score_texts(corpus(spark, []), F.lit(False), VOCABULARY))


def test_training_on_sample_improves_held_out_likelihood(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    scored_df = language_model_scores(spark, sample_folder("sf0.01"))
    assert_same_rows(
        scored_df.drop("score"),
        expected_unigram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
        ),
    )
    trained_results = collect_by_doc_id(scored_df.where("held_out"))
    held_out_df = corpus(spark, [row for row in rows if row[0] in trained_results])
    baseline_results = collect_by_doc_id(
        score_texts(held_out_df, F.lit(True), estimation=EstimationConfig(passes=0))
    )
    assert sum(row["score"] for row in trained_results.values()) > 0.9 * sum(
        row["score"] for row in baseline_results.values()
    )
