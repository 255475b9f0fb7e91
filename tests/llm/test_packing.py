import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketstrata.llm import tokens
from marketstrata.llm.packing import (
    PackingTreeConfig,
    best_fit_decreasing,
    pack_pieces,
    build_sequences,
)
from marketstrata.llm.queries import packed_pieces
from marketstrata.llm.texts import as_bytes
from marketstrata.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachedWordEncoder,
    tokenize_into_pieces,
)
from marketstrata.session import create_local_df
from tests.llm.support import (
    corpus,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    collect_tuples,
)
from tests.support import assert_same_rows, sample_folder

FRAGMENTS = [
    *" \n\t.,'1é😀中  　\x85\x1c\x00",
    "  ",
    "the",
    "It",
    "'s",
    "'ll",
    "...",
    "<|endoftext|>",
]


@cache
def encoders(tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], tokenizer_name).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachedWordEncoder(tokenizer_json)


def assert_same_token_ids(texts, tokenizer_name=DEFAULT_TOKENIZER):
    reference_tokenizer, cached_encoder = encoders(tokenizer_name)
    actual = cached_encoder.encode(
        as_bytes(pa.array([text.encode() for text in texts], pa.binary()))
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [actual[i].tolist() for i in range(len(actual))] == expected


def expected_pieces(rows):
    for doc_id, text in rows:
        token_ids = [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(packed_df, capacity=2048):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_cached_encoder_matches_reference_tokenizer(texts):
    assert_same_token_ids(texts)


def test_cached_encoder_handles_full_cache_and_alternate_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_same_token_ids([generate_text(seed, 2000), ""])
    assert_same_token_ids([generate_text(1, 200), ""], "word_bpe_49k.json")


def test_cached_encoder_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        tokens, "range_hashes", lambda data, starts, lengths: lengths.astype(np.uint64)
    )
    for seed in range(3):
        assert_same_token_ids([generate_text(seed, 2000), generate_text(0, 100)])


@given(st.lists(st.integers(1, 20)))
def test_best_fit_decreasing_picks_fullest_bin_that_fits(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        bin_loads.append(0)
        bin_loads[
            bin_loads.index(max(load for load in bin_loads if load + length <= 20))
        ] += length
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), 20)
    assert sorted(np.bincount(bin_ids, lengths, len(lengths))) == sorted(bin_loads)


def test_tree_merge_of_underfull_bins_reduces_sequence_count(spark):
    rng = random.Random(1)
    rows = [(rng.randint(1, 30), item_id, "old") for item_id in range(1500)]
    pieces_df = create_local_df(spark, rows, "length int, item long, offset string")
    merged_df, unmerged_df = (
        pack_pieces(pieces_df, 200, PackingTreeConfig(60, 3, fill_threshold))
        for fill_threshold in (0.99, 0.0)
    )
    assert_same_rows(merged_df.select("length", "item"), [row[:2] for row in rows])
    assert (
        count_sequences(merged_df, 200)
        <= 1.03 * sum(row[0] for row in rows) / 200
        < count_sequences(unmerged_df, 200)
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*edge_case_texts(), " a" * 2047, " a" * 2048, " a" * 4095]
    rows = [*enumerate(texts), (None, "no id"), (50, "twice"), (50, "twice")]
    packed_df = pack_pieces(tokenize_into_pieces(corpus(spark, rows)))
    count_sequences(packed_df)
    unpacked_pieces = [
        (
            piece["doc_id"],
            piece["piece"],
            token_bytes[4 * piece["offset"] : 4 * (piece["offset"] + piece["length"])],
        )
        for _, token_bytes, pieces in collect_tuples(build_sequences(packed_df))
        for piece in pieces
    ]
    assert_same_rows(
        unpacked_pieces,
        [
            (doc_id, piece_index, token_bytes)
            for doc_id, piece_index, _, _, token_bytes in expected_pieces(rows)
        ],
    )


def test_handles_empty_corpus_and_rejects_oversized_pieces(spark):
    assert not collect_tuples(
        build_sequences(pack_pieces(tokenize_into_pieces(corpus(spark, []))))
    )
    with pytest.raises(Exception, match="length from 0 to 10"):
        pack_pieces(create_local_df(spark, [(11,)], "length long"), 10)


def test_sample_packs_within_one_percent_of_lower_bound(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows)]
    packed_df = packed_pieces(spark, sample_folder("sf0.01"))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed_df) <= 1.01 * sum(piece[3] for piece in expected) / 2048
    )
