import pytest

from marketstrata.llm.license_scan import scan_licenses
from marketstrata.llm.license_terms import evaluate, to_postfix
from marketstrata.llm.queries import license_report
from tests.llm.support import (
    bare_words_of,
    collect_by_doc_id,
    corpus,
    edge_case_texts,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def expected_base_report(doc_id, text):
    words = bare_words_of(text)
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "expression, postfix, score",
    [
        ("mit", "mit", 0.9),
        ("mit or gpl-2.0+ and cc-by-nc-4.0", "mit gpl-2.0+ cc-by-nc-4.0 and or", 0.9),
        (
            "(mit or gpl-2.0+) and cc-by-nc-sa-4.0",
            "mit gpl-2.0+ or cc-by-nc-sa-4.0 and",
            0.2,
        ),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.6,
        ),
        (
            "licenseref-own or agpl-3.0-only */ or mit",
            "licenseref-own agpl-3.0-only or",
            0.5,
        ),
        ("cc0-1.0. or not", "cc0-1.0", 1.0),
        ("apache-2.0\nand gpl-3.0", "apache-2.0", 0.9),
        pytest.param("(" * 5000 + "isc" + ")" * 5000, "isc", 0.9, id="deep"),
    ],
)
def test_spdx_expressions_respect_precedence_and_parentheses(
    expression, postfix, score
):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split()).score == score


@pytest.mark.parametrize(
    "expression", ["", "mit or", "(mit", "and mit", "()", "mit or and isc"]
)
def test_rejects_malformed_spdx_expressions(expression):
    assert to_postfix(expression) is None


def test_assigns_license_labels_and_scores(spark):
    cases = [
        (
            "é // SPDX-License-Identifier: (MIT OR GPL-3.0-only)\ncode",
            ["gpl-3.0-only", "mit"],
            0.9,
        ),
        ("SPDX-License-Identifier: MIT AND", ["malformed-spdx"], 0.5),
        ("GNU Lesser General\n * Public License", ["gpl", "lgpl"], 0.6),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], 0.2),
        ("MIT License. All rights reserved.", ["mit", "reserved"], 0.0),
        ("admit licenses, acc by", [], 0.5),
        ("the last words are all rights", [], 0.5),
        ("reserved is the first", [], 0.5),
    ]
    results = collect_by_doc_id(
        scan_licenses(
            corpus(
                spark, enumerate(text for text, *_ in cases), 1
            ).sortWithinPartitions("doc_id")
        )
    )
    for doc_id, (_, labels, score) in enumerate(cases):
        assert (results[doc_id]["labels"], results[doc_id]["score"]) == (labels, score)


def test_report_matches_brute_force_on_sample_and_edge_cases(spark, tmp_path):
    texts = [
        *edge_case_texts(),
        "cc by cc_BY cc cc-by",
        "ccé by",
        "all rights reserved " * 2000,
    ]
    rows = [
        *read_sample_rows("documents", "doc_id", "text"),
        *enumerate(texts),
        (None, "cc by"),
        (1, "cc by"),
        (1, "cc by"),
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        license_report(spark, str(tmp_path)).drop("labels", "score"),
        [expected_base_report(*row) for row in rows],
    )


def test_handles_empty_corpus(spark):
    assert not collect_tuples(scan_licenses(corpus(spark, [])))
