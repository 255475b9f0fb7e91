"""Tokenize a corpus and split the token ids into pieces that fit a training sequence."""

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketstrata.llm.arrays import (
    offsets_from_sizes,
    lookup_sorted,
    run_ids_from_offsets,
    ranges,
)
from marketstrata.llm.corpus import doc_id, text_or_empty
from marketstrata.llm.texts import Batches, Lists, as_bytes, range_hashes, slices

SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 2**23
_SLICE_BYTES = 2**20
_WORDS_PER_CALL = 256
_SPLITS_PER_TASK = 4
# UTF-8 leading bytes that can never start a whitespace character.
_IS_VISIBLE_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def _is_word_local(tokenizer_config: dict) -> bool:
    """Check for a plain byte-level tokenizer, which never merges across ``_find_word_starts`` boundaries."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    has_plain_specials = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,")
        )
        for token in tokenizer_config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer_config["normalizer"]
        and has_plain_specials
    )


def _find_word_starts(texts: Lists) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    These are text boundaries, spaces before a visible character, and periods or commas after a lowercase letter.
    """
    data = texts.values
    is_start = np.zeros(len(texts.values) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_start[1:-1] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_start[space_offsets] = _IS_VISIBLE_START_BYTE[data[space_offsets + 1]]
    is_start[texts.bounds] = True
    return np.flatnonzero(is_start)


class WordIndexer:
    """Assigns an index to each new word. Lookups use the hash, then compare bytes to rule out collisions."""

    def __init__(self):
        self.words = pa.array([], pa.binary())
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)

    def add(self, unique_words: pa.Array) -> np.ndarray:
        """Append unseen words to ``words`` and return the index of each of ``unique_words``."""
        word_bytes = as_bytes(unique_words)
        hashes = range_hashes(
            word_bytes.values, word_bytes.bounds[:-1], word_bytes.sizes
        )
        hash_order = np.argsort(hashes)
        word_ids = np.full(len(unique_words), -1, np.int32)
        positions = lookup_sorted(self._hashes, hashes[hash_order])
        hits = hash_order[positions >= 0]
        candidate_ids = self._numbers[positions[positions >= 0]]
        is_match = pc.equal(
            self.words.take(candidate_ids), unique_words.take(hits)
        ).to_numpy(zero_copy_only=False)
        word_ids[hits[is_match]] = candidate_ids[is_match]

        misses = hash_order[word_ids[hash_order] < 0]
        word_ids[misses] = len(self.words) + np.arange(len(misses))
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._numbers = np.insert(self._numbers, positions, word_ids[misses])
        self.words = pa.concat_arrays([self.words, unique_words.take(misses)])
        return word_ids


class CachedWordEncoder:
    """Produces the same ids as the wrapped tokenizer, caching the ids of recently seen words.

    Caching is many times faster. Tokenizers that could merge across words bypass it and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_local = _is_word_local(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        # A byte-level token string has one character per byte.
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._known, self._ids = WordIndexer(), Lists(
            np.zeros(0, np.uint32), np.zeros(1, np.int64)
        )

    def _ask(self, texts: Lists) -> Lists:
        token_ids = [
            np.array(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts.to_binary().to_pylist()
        ]
        return Lists(
            np.concatenate([np.zeros(0, np.uint32), *token_ids]),
            offsets_from_sizes([len(ids) for ids in token_ids]),
        )

    def _learn(self, words: Lists) -> None:
        """Tokenize ``words`` in concatenated batches and cache their ids.

        A word can safely follow any other word only if it starts with a space and a visible character.
        """
        starts = words.bounds[:-1]
        can_concat = (words.values[starts] == ord(" ")) & (words.sizes > 1)
        can_concat &= _IS_VISIBLE_START_BYTE[words.values.take(starts + 1, mode="clip")]
        can_concat[::_WORDS_PER_CALL] = False
        token_ids = self._ask(
            Lists(words.values, np.append(starts[~can_concat], words.bounds[-1]))
        ).values
        offsets = np.searchsorted(
            offsets_from_sizes(self._token_bytes[token_ids]), words.bounds[1:]
        ) + len(self._ids.values)
        self._ids = Lists(
            np.concatenate([self._ids.values, token_ids]),
            np.concatenate([self._ids.bounds, offsets]),
        )

    def encode(self, texts: Lists) -> Lists:
        if not self._word_local:
            return self._ask(texts)
        if self._known.words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_starts = _find_word_starts(texts)
        encoded_words = Lists(texts.values, word_starts).to_binary().dictionary_encode()
        word_ids = self._known.add(encoded_words.dictionary)
        self._learn(as_bytes(self._known.words[len(self._ids) :]))
        # Arrow's memory pool would otherwise retain every earlier copy of the growing word array.
        pa.default_memory_pool().release_unused()
        token_ids = self._ids.take(word_ids[encoded_words.indices.to_numpy()])
        return Lists(
            token_ids.values,
            token_ids.bounds[np.searchsorted(word_starts, texts.bounds)],
        )


def _cut(
    tokenizer_broadcast: Broadcast, length: int, eos_token_id: int, batches: Batches
) -> Batches:
    encoder = CachedWordEncoder(tokenizer_broadcast.value)
    for batch in slices(batches, _SLICE_BYTES):
        token_ids = encoder.encode(as_bytes(batch["text"]))
        doc_lengths = token_ids.sizes + 1
        piece_counts = -(-doc_lengths // length)
        doc_indices = run_ids_from_offsets(offsets_from_sizes(piece_counts))
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * length
        )
        starts = np.maximum(ends - length, 0)
        ids_with_eos = np.insert(
            token_ids.values, token_ids.bounds[1:], eos_token_id
        ).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": Lists(
                    ids_with_eos, offsets_from_sizes(ends - starts)
                ).to_binary(),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into pieces of up to ``length`` tokens.

    Returns (doc_id, piece, start, length, ids). Only documents over ``length`` are split, and only
    their first piece can be shorter. ``ids`` holds little-endian 32-bit integers. ``tokenizer_file``
    is a ``tokenizers`` library file, read from ``$TOKENIZER_DIR`` by default.

    A null or empty text yields only ``eos_token_id``, and invalid UTF-8 is replaced with U+FFFD. Null
    document ids pass through, duplicate rows yield duplicate pieces, and empty input yields empty output.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(path.read_text(encoding="utf-8"))
    texts = docs.select(
        doc_id(), F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    # Fewer, larger partitions improve the word cache hit rate.
    num_partitions = max(
        sc.defaultParallelism, texts.rdd.getNumPartitions() // _SPLITS_PER_TASK
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.coalesce(num_partitions).mapInArrow(
        partial(_cut, tokenizer_broadcast, length, eos_token_id), schema
    )
