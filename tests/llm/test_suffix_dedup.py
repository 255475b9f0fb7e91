import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from marketstrata.llm.arrays import offsets_from_sizes
from marketstrata.llm.queries import repeated_passages
from marketstrata.llm.stretches import Windows
from marketstrata.llm.suffix_arrays import (
    longest_previous_factors,
    next_smaller,
    previous_smaller,
)
from marketstrata.llm.suffix_dedup import ShardingConfig, remove_repeated_substrings
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    run_sample_sql_definition,
    edited,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder


def brute_force_dedup(rows, window_size):
    """Yield (doc_id, byte count, removed spans, retained bytes) per document, removing every previously seen window."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, window_size, sharding):
    results = collect_by_doc_id(
        remove_repeated_substrings(
            corpus(spark, enumerate(texts)), window_size, sharding
        )
    )
    for doc_id, size, spans, retained_bytes in brute_force_dedup(
        enumerate(texts), window_size
    ):
        row = results.pop(doc_id)
        assert (
            row["n_bytes"],
            [tuple(span.values()) for span in row["removed"]],
            row["kept"],
        ) == (size, spans, retained_bytes)
    assert not results


@given(st.lists(st.integers(0, 1000), unique=True))
def test_nearest_smaller_values(values):
    smaller_indices = [
        [j for j, other in enumerate(values) if other < value] for value in values
    ]
    expected_previous = [
        max((j for j in indices if j < i), default=-1)
        for i, indices in enumerate(smaller_indices)
    ]
    expected_next = [
        min((j for j in indices if j > i), default=-1)
        for i, indices in enumerate(smaller_indices)
    ]
    assert previous_smaller(np.array(values, np.int32)).tolist() == expected_previous
    assert next_smaller(np.array(values, np.int32)).tolist() == expected_next


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60))
def test_longest_previous_factors(text):
    suffixes = sliding_window_view(np.array(text, np.uint8), 6).copy()
    rows = suffixes.tolist()
    common_prefix_lengths = [
        [len(os.path.commonprefix([row, other])) for other in rows[:i]]
        for i, row in enumerate(rows)
    ]
    expected = [max(lengths, default=0) for lengths in common_prefix_lengths]
    assert longest_previous_factors(suffixes).tolist() == expected


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(stretches_per_shard=200, crowded_above=10)],
)
def test_substring_dedup_matches_brute_force(spark, sharding):
    passage = generate_text(1, 60)
    line = generate_text(2, 15)
    unique_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    texts = [
        *edge_case_texts(),
        *(
            f"{generate_text(n, 10)} {passage} {generate_text(n + 100, 10)} {line} {generate_text(n + 200, 10)}"
            for n in range(10, 70)
        ),
        *(edited(generate_text(3, 200), seed, seed % 4) for seed in range(40)),
        unique_text,
        f"<{unique_text[:99]}> <{unique_text[150:250]}>",
        unique_text[300:350],
        unique_text[350:],
        f"{generate_text(4, 40)} {generate_text(4, 40)}",
        "\x00" * 250,
        edge_case_texts()[-1][100_000:400_000],
    ]
    assert_matches_brute_force(spark, texts, 100, sharding)


@pytest.mark.parametrize("length", [8, 13, 40])
def test_substring_dedup_matches_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(["a", "ab", "a" * 9, "ab" * 6], k=rng.randrange(30)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, texts, length, ShardingConfig(stretches_per_shard=100, crowded_above=20)
    )


def test_splitting_skewed_anchors_preserves_window_count():
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 12)} {generate_text(seed + 1000, 30)}".encode()
        for seed in range(1, 400)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    doc_ids = np.arange(len(texts))
    offsets = offsets_from_sizes(list(map(len, texts)))
    windows, max_anchor_counts = Windows(100), []
    for _ in range(3):
        batches = windows.settle(
            windows.cut_texts(data, offsets, doc_ids, doc_ids), 10**6
        )
        locations = np.concatenate([segments.places for _, segments, _ in batches])
        anchors, counts = np.unique(locations["anchor"], return_counts=True)
        assert locations["windows"].sum() == sum(len(text) - 99 for text in texts)
        windows = Windows(100, (*windows.crowded, anchors[counts > 20]))
        max_anchor_counts.append(counts.max())
    assert max_anchor_counts[0] > 200 and max_anchor_counts[-1] <= 20


def test_handles_null_ids_duplicate_rows_and_empty_corpus(spark):
    text = generate_text(1, 50)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (2, "other"),
    ]
    expected = [
        (None, text.encode()),
        *[(1, text.encode())] * 3,
        (2, b""),
        (2, b""),
        (2, b"other"),
    ]
    assert_same_rows(
        remove_repeated_substrings(corpus(spark, rows, 2)).select("doc_id", "kept"),
        expected,
    )
    assert not collect_tuples(remove_repeated_substrings(corpus(spark, [])))


def test_sample_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(
            read_sample_rows("documents", "doc_id", "text"), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, sample_folder("sf0.01")), expected)


def test_sample_report_matches_sql_definition(spark):
    actual_df = repeated_passages(spark, sample_folder("sf0.01"))
    expected = run_sample_sql_definition("repeated_passages")
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, collect_tuples(expected))
