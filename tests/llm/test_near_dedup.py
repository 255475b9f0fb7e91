import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketstrata.llm import near_dedup
from marketstrata.llm.arrays import offsets_from_sizes
from marketstrata.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from marketstrata.llm.queries import near_copy_groups
from marketstrata.llm.sketches import EMPTY, fast_sketches, connected_components
from marketstrata.llm.texts import Lists
from marketstrata.operators import joins
from tests.llm.support import (
    assert_filtered_docs,
    corpus,
    run_sample_sql_definition,
    edited,
    edge_case_texts,
    generate_text,
    collect_tuples,
    words_of,
)
from tests.support import assert_same_rows, sample_folder


def brute_force_clusters(texts, width):
    word_lists = [words_of(text) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in enumerate(roots)
    ]


def generate_near_duplicate_texts():
    """Return edge cases, a large cluster near the similarity threshold, a chain of edits, and texts sharing a passage."""
    edit_chain = [generate_text(2, 150)]
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], step, 3))
    large_cluster = [
        edited(generate_text(1, 120), seed, seed % 9) for seed in range(120)
    ]
    overlapping_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + seed % 30, 20)} {seed}"
        for seed in range(45)
    ]
    texts = [*edge_case_texts(), *edit_chain, *large_cluster, *overlapping_texts]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    elements = (
        np.random.default_rng(size)
        .integers(0, 2**63, (200, 4 * size))
        .astype(np.uint64)
    )
    subsets = elements[:, :-size], elements[:, size:]
    batches = (
        Lists(subset.reshape(-1), offsets_from_sizes([3 * size] * 200))
        for subset in subsets
    )
    left_sketches, right_sketches = (fast_sketches(batch, 128) for batch in batches)
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert (left_sketches != EMPTY).all()
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert jaccard_estimates.std() <= 1.15 * (0.25 / 128) ** 0.5


def test_connected_components_labels_long_chain_with_min_node_id():
    path = np.random.default_rng(1).permutation(5000) + 10
    nodes, roots = connected_components(np.append(path[:-1], 2), np.append(path[1:], 1))
    assert roots.tolist() == [1, 1] + [10] * 5000 and len(nodes) == 5002


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(spark, width):
    texts = generate_near_duplicate_texts()
    assert_same_rows(
        find_near_duplicates(corpus(spark, enumerate(texts)), SimilarityConfig(width)),
        brute_force_clusters(texts, width),
    )


def test_components_match_brute_force_with_small_tiles_shuffle_joins_and_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(near_dedup, "_LINKS_PER_TASK", 100)
    texts = generate_near_duplicate_texts()
    actual_df = find_near_duplicates(
        corpus(spark, enumerate(texts)), SimilarityConfig(2, tile_shingles=600)
    )
    assert_same_rows(actual_df, brute_force_clusters(texts, 2))


def test_skips_comparing_pages_that_share_only_boilerplate(spark, monkeypatch):
    tiled_dfs = []
    original_tiles_fn = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members: tiled_dfs.append(original_tiles_fn(members)) or tiled_dfs[-1],
    )
    pages = [
        f"{generate_text(0, 150)} {generate_text(seed, 50)}" for seed in range(1, 1501)
    ]
    texts = pages + [f"{page} again" for page in pages[:300]]
    actual_df = find_near_duplicates(
        corpus(spark, enumerate(texts)), SimilarityConfig(tile_shingles=2000)
    )
    assert_same_rows(
        actual_df.select("doc_id", "component_id"),
        [(doc_id, doc_id % 1500) for doc_id in range(1800)],
    )
    assert tiled_dfs[0].select(F.explode("tiles")).count() < len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    expected = [(0, 5, 0), (1, 4, 0), (2, 4, 2), (3, 3, 3)]
    assert_same_rows(
        find_near_duplicates(corpus(spark, enumerate(texts)), SimilarityConfig(2)),
        expected,
    )


def test_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    text_c = generate_text(3, 300)
    expected = [(2, text_a), (3, text_b), (None, text_c), (8, None), (9, "")]
    docs_df = corpus(
        spark,
        [
            *expected,
            (2, text_a),
            (3, edited(text_a, 1, 2)),
            (None, edited(text_a, 2, 2)),
        ],
    )
    assert_filtered_docs(drop_near_duplicates(docs_df), docs_df, expected)


def test_handles_empty_corpus(spark):
    assert not collect_tuples(find_near_duplicates(corpus(spark, [])))


def test_sample_groups_match_sql_definition(spark):
    actual_df = near_copy_groups(spark, sample_folder("sf0.01"))
    expected = run_sample_sql_definition("near_copy_groups")
    assert actual_df.columns == expected.schema.names
    assert_same_rows(actual_df, expected)
