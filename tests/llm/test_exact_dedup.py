import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketstrata.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    misra_gries,
)
from marketstrata.llm.queries import exact_copy_groups
from marketstrata.session import create_local_df
from tests.llm.support import (
    assert_filtered_docs,
    corpus,
    run_sample_sql_definition,
    lowercase_ascii,
    edge_case_texts,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder


def test_misra_gries_error_bound_holds_after_tree_merge(spark):
    rng = random.Random(1)
    items = [int(rng.paretovariate(0.5)) for _ in range(5000)]
    items_df = create_local_df(
        spark, [(item,) for item in items], "value long"
    ).repartitionByRange(9, "value")
    summary = dict(
        collect_tuples(misra_gries(items_df, F.col("value"), counters=15, fan_in=3))
    )
    max_error = len(items) / 16
    assert 0 < len(summary) <= 15
    assert all(
        count - max_error <= summary.get(item, 0) <= count
        for item, count in Counter(items).items()
    )


@pytest.mark.parametrize("counters", [1, 4, 1024])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    rows = list(
        enumerate(
            [
                *edge_case_texts(),
                *["Hot", "hOT"] * 30,
                *(f"text {i % 25}" for i in range(70)),
            ]
        )
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    expected = [
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            hashlib.sha256(text.encode()).digest(),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    ]
    docs_df = corpus(spark, rows)
    assert_same_rows(flag_exact_duplicates(docs_df, counters), expected)
    assert_filtered_docs(
        drop_exact_duplicates(docs_df, counters),
        docs_df,
        [rows[max(group)] for group in ids_by_text.values()],
    )


@pytest.mark.parametrize("counters", [1, 1024])
def test_keeps_one_row_per_group_and_prefers_non_null_ids(spark, counters):
    docs_df = corpus(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (None, "b"), (None, "c"), (None, "c")],
    )
    assert_filtered_docs(
        drop_exact_duplicates(docs_df, counters),
        docs_df,
        [(1, "a"), (2, "b"), (None, "c")],
    )


def test_handles_empty_corpus(spark):
    assert not collect_tuples(
        flag_exact_duplicates(corpus(spark, []))
    ) and not collect_tuples(drop_exact_duplicates(corpus(spark, [])))


def test_sample_groups_match_sql_definition(spark):
    actual_df = exact_copy_groups(spark, sample_folder("sf0.01"))
    expected = run_sample_sql_definition("exact_copy_groups")
    assert actual_df.columns == expected.schema.names
    assert_same_rows(actual_df, expected)
