"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstrata.llm.queries import secret_report
from marketstrata.llm.randomness import (
    ALPHABETS,
    randomness_test_scores,
    infer_encoding,
    randomness_p_value,
)
from marketstrata.llm.secret_scan import compute_rejection_levels, find_secrets
from marketstrata.session import create_local_df
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    edge_case_texts,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def find_secret_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, regex, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def spans(row, is_random):
    return [
        tuple(span.values())
        for span in row["secrets"]
        if (span["kind"] == "random") == is_random
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "paſſwd",
        ": ",
        "AKIA",
        "ABCD1234",
        "0f" * 8,
        *'=" 😀é\nx',
    ]
    texts = [
        *edge_case_texts(),
        *("".join(rng.choices(fragments, k=80)) for _ in range(200)),
        "token=secret: abcdefghij",
        "😀 password=12345678 " * 3000,
    ]
    results = collect_by_doc_id(find_secrets(corpus(spark, enumerate(texts))))
    assert [spans(results[doc_id], False) for doc_id in range(len(texts))] == [
        find_secret_spans(text) for text in texts
    ]


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark):
    texts = ['😀 Password = "abcdefgh"', "password = abcdefg", "token=" + "0f" * 16]
    results = collect_by_doc_id(find_secrets(corpus(spark, enumerate(texts))))
    expected = [[("assign", 2, 22)], [], [("assign", 0, 38), ("hex", 6, 38)]]
    assert [spans(results[doc_id], False) for doc_id in range(len(texts))] == expected


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS.values()
        for size in [24, 40, 200] * 15
    ]
    non_random_tokens = [
        "AbstractSingletonProxyFactoryBeanDefinition",
        "0123456789abcdef0123456789abcdef",
        "a1" * 20,
        "0" * 30 + "ff",
        "aaaaaaaaaaBBBBBBBBBB0000000000",
        "convert_the_utf8_input_to_lower_case",
        "Donaudampfschifffahrtsgesellschaft",
        "31415926535897932384626433832795",
    ]
    results = collect_by_doc_id(
        find_secrets(
            corpus(
                spark,
                enumerate(f"é {token}, and more" for token in keys + non_random_tokens),
            )
        )
    )
    detected = [
        spans(results[doc_id], True) == [("random", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys)
    ]
    assert np.mean(detected) >= 0.97
    assert [
        spans(results[len(keys) + i], True) for i in range(len(non_random_tokens))
    ] == [[]] * len(non_random_tokens)


def test_randomness_statistics_match_reference_formulas(spark):
    token = "0a1b2c3dffff9876e5e5e5a0"
    alphabet = ALPHABETS["hex"]

    def chi_square_z_score(observed, expected):
        statistic = ((np.array(observed) - expected) ** 2 / expected).sum()
        dof = len(observed) - 1
        return (np.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))

    values = (np.array([alphabet.index(symbol) for symbol in token]) - 7.5) / np.arange(
        16
    ).std()
    digit_count = sum(map(str.isdigit, token))
    run_count = 1 + np.count_nonzero(np.diff(values > 0))
    z_scores = [
        chi_square_z_score([token.count(symbol) for symbol in alphabet], 1.5),
        chi_square_z_score([digit_count, 24 - digit_count], np.array([15, 9])),
        (25 - 2 * run_count) / math.sqrt(23),
        values[1:] @ values[:-1] / math.sqrt(23),
    ]
    one_sided_p_values = [math.erfc(z / 2**0.5) / 2 for z in z_scores[:2]]
    p_values = sorted(
        one_sided_p_values + [math.erfc(abs(z) / 2**0.5) for z in z_scores[2:]]
    )
    input_columns = F.lit(token), F.lit(alphabet)
    row = (
        spark.range(1)
        .select(
            infer_encoding(input_columns[0]),
            randomness_test_scores(*input_columns),
            randomness_p_value(*input_columns),
        )
        .first()
    )
    assert tuple(row[0]) == ("hex", alphabet)
    assert list(row[1]) == pytest.approx(z_scores)
    assert row[2] == pytest.approx(
        min(p * 4 / rank for rank, p in enumerate(p_values, 1)), abs=1e-6
    )


def test_controls_false_discovery_rate_per_length_stratum(spark):
    # Level 40 is a p-value of 1/32: significant in a stratum of mostly non-random tokens, but not in a random one.
    tokens = (
        [("long", 400)] * 8
        + [("long", 40), ("long", 0)]
        + [("short", 40)]
        + [("short", 0)] * 9
    )
    assert compute_rejection_levels(
        create_local_df(spark, tokens, "stratum string, level long"), 0.05
    ) == {"long": 40}


def test_handles_null_ids_duplicate_rows_and_empty_corpus(spark):
    rows = [
        (None, "token=abcdefgh"),
        (1, "token=abcdefgh"),
        (1, "token=abcdefgh"),
        (1, None),
    ]
    actual_df = find_secrets(corpus(spark, rows))
    assert_same_rows(
        actual_df.select("doc_id", F.size("secrets")),
        [(None, 1), (1, 1), (1, 1), (1, 0)],
    )
    assert not collect_tuples(find_secrets(corpus(spark, [])))


def test_sample_report_matches_brute_force(spark):
    report = collect_by_doc_id(secret_report(spark, sample_folder("sf0.01")))
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        row, expected_spans = report.pop(doc_id), [
            ":".join(map(str, span)) for span in find_secret_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in SECRET_PATTERNS
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
    assert not report
