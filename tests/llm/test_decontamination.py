import random

import numpy as np
import pyarrow as pa
import pytest

from marketstrata.llm.decontamination import (
    MatchConfig,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from marketstrata.llm.queries import benchmark_contamination
from marketstrata.llm.simhash import HammingIndex, SimHashPrefixSums, ballots
from marketstrata.llm.texts import split_words
from marketstrata.session import create_local_df
from tests.llm.support import (
    assert_filtered_docs,
    corpus,
    edited,
    split_normalized_words,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder


def make_benchmark_df(spark, rows):
    return create_local_df(
        spark, [(*row, -1) for row in rows], "item_id long, text string, doc_id long"
    )


def max_window_similarity(text, item):
    """Return the maximum byte-weighted Dice similarity of five-word shingles over all item-sized windows."""

    def to_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    def total_bytes(shingles):
        return sum(len(word.encode()) for shingle in shingles for word in shingle)

    words = split_normalized_words(text)
    item_shingles = to_shingles(split_normalized_words(item))
    window_size = len(split_normalized_words(item))
    windows = (
        to_shingles(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    )
    return max(
        2
        * total_bytes(window & item_shingles)
        / (total_bytes(window) + total_bytes(item_shingles))
        for window in windows
    )


@pytest.mark.parametrize("size", [1, 10, 85, 86, 300])
def test_sliding_window_simhash_matches_brute_force(size):
    words = split_words(pa.array([f"{generate_text(1, 400)} {'same ' * 320}".encode()]))
    hashes = words.hashes().values
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    weighted_signs = signs * np.where(words.lengths > 3, 3, 1)[:, None]
    expected = np.packbits(
        [
            weighted_signs[start : start + size].sum(axis=0) > 0
            for start in range(len(hashes) - size + 1)
        ]
    )
    assert (
        SimHashPrefixSums(ballots(words, hashes), size).fingerprints(size)
        == expected.view(np.uint64)
    ).all()


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 10, 12])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(radius, radius + 1)))
        for _ in range(3000)
    ]
    queries = [
        fingerprint ^ mask for fingerprint, mask in zip(fingerprints * 60, flip_masks)
    ]
    fingerprints, queries = np.array(fingerprints, np.uint64), np.array(
        queries, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).near(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(part_bytes=1500)])
def test_finds_leaks_regardless_of_position_and_punctuation(spark, matching):
    items = [
        generate_text(seed, size) for seed, size in enumerate([5, 14, 37, 59, 400], 1)
    ]
    long_text = edge_case_texts()[-1]
    rows = [
        *enumerate(edge_case_texts()),
        (20, items[0]),
        (
            21,
            f"{generate_text(50, 30)}\n{items[1].replace(' ', ' -- ').replace('a', 'A')}",
        ),
        (22, f"{long_text} {items[2]} {items[4]} {items[2]}"),
        (23, " ".join(items[3].split()[:25])),
        (24, " ".join(reversed(items[3].split()))),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(items), (1, items[1]), (7, None), (8, ""), (9, "word")]
    )
    expected = [
        (20, 0, 0, 5, 1.0),
        (21, 1, 30, 14, 1.0),
        (22, 2, 120_000, 37, 1.0),
        (22, 4, 120_037, 400, 1.0),
    ]
    assert_same_rows(find_leaks(corpus(spark, rows), benchmark_df, matching), expected)


def test_finds_leaks_regardless_of_case_and_unicode_punctuation(spark):
    items = [
        "Où l'été s'achève déjà, près de la forêt",
        "Die große Straße führt über süße Äcker",
        "Как дела у нас тут",
    ]
    typographic_variants = [
        item.replace("'", "’").replace(" ", "\N{NO-BREAK SPACE}") for item in items
    ]
    texts = [
        f"{generate_text(1, 20)} «{variant}»"
        for variant in (*map(str.upper, items), *typographic_variants)
    ]
    leaks_df = find_leaks(
        corpus(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    assert_same_rows(
        leaks_df.drop("n_words"), [(doc_id, doc_id % 3, 20, 1.0) for doc_id in range(6)]
    )


def test_finds_edited_items_with_high_recall_and_no_false_positives(spark):
    items = [generate_text(seed, 25 + seed) for seed in range(60)]
    texts = [
        f"{generate_text(n + 100, 20)} {edited(items[n % 60], n, 1 + n // 120)} {generate_text(n + 500, 20)}"
        for n in range(300)
    ]
    similarities = {
        (n, n % 60): max_window_similarity(text, items[n % 60])
        for n, text in enumerate(texts)
    }
    expected = {pair for pair, similarity in similarities.items() if similarity >= 0.8}
    leaks_df = find_leaks(
        corpus(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    actual = {row[:2]: row[-1] for row in collect_tuples(leaks_df)}
    assert actual.keys() <= expected and len(actual) >= 0.95 * len(expected) > 150
    assert all(
        similarity <= similarities[pair] + 1e-12 for pair, similarity in actual.items()
    )


def test_handles_null_ids_and_duplicate_rows(spark):
    item = generate_text(1, 30)
    clean_text = generate_text(2, 30)
    docs_df = corpus(
        spark,
        [
            (None, item),
            (None, clean_text),
            (1, item),
            (1, item),
            (1, clean_text),
            (2, None),
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(None, item)])
    expected = [
        (None, True),
        (None, False),
        (1, True),
        (1, True),
        (1, False),
        (2, False),
    ]
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df).select("doc_id", "contaminated"),
        expected,
    )
    assert_filtered_docs(
        drop_contaminated(docs_df, benchmark_df),
        docs_df,
        [(None, clean_text), (1, clean_text), (2, None)],
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert not collect_tuples(
        flag_contamination(
            corpus(spark, []), make_benchmark_df(spark, [(1, generate_text(1, 30))])
        )
    )
    assert collect_tuples(
        flag_contamination(
            corpus(spark, [(1, generate_text(1, 30))]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, [], 0.0)]


def test_flags_sample_documents_containing_benchmark_items(spark):
    def read_normalized_texts(table, id_column):
        return [
            (row_id, f" {' '.join(split_normalized_words(text))} ")
            for row_id, text in read_sample_rows(table, id_column, "text")
        ]

    items = read_normalized_texts("benchmark", "item_id")
    texts = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: sorted(item_id for item_id, item_text in items if item_text in text)
        for doc_id, text in texts
    }
    assert any(expected.values())
    actual_df = benchmark_contamination(spark, sample_folder("sf0.01"))
    assert dict(collect_tuples(actual_df.select("doc_id", "item_ids"))) == expected
