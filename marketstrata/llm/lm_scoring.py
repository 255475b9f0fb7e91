"""Score texts with a subword unigram model, marginalised over all segmentations.

Pieces never cross whitespace, so a text's lattice is the concatenation of its word lattices, and the
forward algorithm only needs to run once per distinct word in the corpus. The pieces and their initial
weights come from an existing vocabulary. Expectation maximisation then fits the weights to the
training texts, using the initial weights as the prior; the set of pieces stays fixed.

The word table grows with the corpus, so only a bounded number of frequent words are broadcast.
The remaining words are looked up with a shuffle join.
"""

import math
import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import run_sums
from marketstrata.llm.corpus import doc_id, with_unique_id, text_bytes
from marketstrata.llm.lattice import END, Lattice, Vocabulary
from marketstrata.llm.texts import Batches, as_bytes, slices, split_words
from marketstrata.operators.joins import hint_shuffle_join
from marketstrata.sources.scratch import materialize_as_parquet

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# The end-of-text token is represented by the empty word.
_END_WORD = b""
_PARTIAL_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
_SLICE_BYTES = 2**22
_LATTICE_BYTES = 2**16
_COUNT_BUFFER_BYTES = 2**23
_MAX_BROADCAST_WORD_LENGTH = 32


@dataclass(frozen=True)
class EstimationConfig:
    """Training settings for the subword and word-level models.

    ``passes`` is the number of EM iterations; with 0, the vocabulary's scores are used unchanged.
    ``prior_pieces`` is the total pseudocount given to those scores. ``smoothing`` is added to every count
    in the word-level model. ``broadcast_words`` caps the broadcast table and does not affect the results.
    """

    passes: int = 1
    prior_pieces: float = 10_000.0
    smoothing: float = 0.1
    broadcast_words: int = 2**21


def _count_words(batches: Batches) -> Batches:
    """Yield every word with its count in the training texts, pre-aggregated per task up to the buffer limit."""
    initial_state = pa.array([_END_WORD], pa.binary()), np.zeros(1, np.int64)
    seen_words, counts = initial_state
    for batch in slices(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays([seen_words, words.to_binary()]).dictionary_encode()
        train_word_ids = encoded.indices.to_numpy()[len(seen_words) :][
            np.repeat(is_train, np.diff(words.bounds))
        ]
        seen_words = encoded.dictionary
        counts = np.pad(counts, (0, len(seen_words) - len(counts))) + np.bincount(
            train_word_ids, minlength=len(seen_words)
        )
        counts[0] += is_train.sum()
        if seen_words.nbytes > _COUNT_BUFFER_BYTES:
            yield pa.record_batch({"word": seen_words, "count": counts})
            seen_words, counts = initial_state
    yield pa.record_batch({"word": seen_words, "count": counts})


def _count_pieces(
    vocabulary: Vocabulary, log_weights: np.ndarray, batches: Batches
) -> Batches:
    counts = np.zeros(len(log_weights))
    for batch in slices(batches, _LATTICE_BYTES):
        counts += Lattice(vocabulary, as_bytes(batch["word"])).expected_counts(
            log_weights, batch["count"].to_numpy()
        )
    yield pa.record_batch({"piece": np.arange(len(counts)), "count": counts}).filter(
        counts > 0
    )


def _score_words(
    vocabulary: Vocabulary, log_weights: np.ndarray, batches: Batches
) -> Batches:
    for batch in slices(batches, _LATTICE_BYTES):
        words = as_bytes(batch["word"])
        scores = np.where(
            words.sizes > 0,
            Lattice(vocabulary, words).log_marginals(log_weights),
            log_weights[END],
        )
        yield batch.append_column("score", pa.array(scores / math.log(10)))


def _sum_frequent_words(table: Broadcast, batches: Batches) -> Batches:
    """Yield each text's partial sums over the words in ``table``, along with its unmatched words."""
    lookup_table = table.value
    frequent_words = lookup_table["word"].combine_chunks()
    # Words missing from the table get index -1, which selects the appended zero.
    columns = {
        name: np.append(lookup_table[name].to_numpy(), 0)
        for name in ("n_known", "base_score", "score")
    }
    for batch in slices(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        tokens = words.to_binary()
        lookup_indices = pc.index_in(tokens, frequent_words).fill_null(-1).to_numpy()
        rare_positions = np.flatnonzero(lookup_indices < 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(words.bounds) + 1,
                **{
                    name: run_sums(values[lookup_indices], words.bounds) + values[0]
                    for name, values in columns.items()
                },
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, words.bounds),
                    tokens.take(rare_positions),
                ),
            }
        )


def _fit_piece_weights(
    word_counts: DataFrame,
    num_texts: int,
    vocabulary: Vocabulary,
    estimation: EstimationConfig,
) -> np.ndarray:
    """Estimate each piece's natural log probability with EM. Only one value per piece is collected to the driver."""
    log_weights = np.log(vocabulary.probabilities)
    train_counts = word_counts.where(
        (F.col("count") > 0) & (F.col("word") != _END_WORD)
    )
    for _ in range(estimation.passes):
        expected_counts = train_counts.mapInArrow(
            partial(_count_pieces, vocabulary, log_weights), "piece long, count double"
        )
        pieces, piece_counts = (
            column.to_numpy()
            for column in expected_counts.groupBy("piece")
            .sum("count")
            .toArrow()
            .columns
        )
        weights = estimation.prior_pieces * vocabulary.probabilities
        weights[pieces] += piece_counts
        weights[END] += num_texts
        log_weights = np.log(weights / weights.sum())
    return log_weights


def score_texts(
    docs: DataFrame,
    held_out: Column,
    vocabulary: Vocabulary | None = None,
    estimation: EstimationConfig = EstimationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the text's tokens: its ASCII-lowercased words, split on ASCII
    whitespace, plus an end-of-text token. ``score`` comes from the subword model and ``base_score`` from
    a smoothed word-level baseline. Both models are trained on the rows where ``held_out``, an expression
    over ``docs``, is false. The default vocabulary is read from ``$TOKENIZER_DIR``.

    Null and empty texts contain only the end-of-text token. Texts and words are never truncated. A null
    ``held_out`` is treated as true, and duplicate rows are each counted. Without training rows, the
    vocabulary's own scores are used. Empty input produces an empty result.
    """
    vocabulary = vocabulary or Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_bytes()
    )
    partial_counts = texts.drop("doc_id").mapInArrow(
        _count_words, "word binary, count long"
    )
    word_counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
        release_shuffles=True,
    )
    count = F.col("count")
    is_end = F.col("word") == _END_WORD
    aggregates = F.sum(count), F.count_if(count > 0), F.sum(F.when(is_end, count))
    total_tokens, num_distinct, num_texts = word_counts.agg(
        *map(F.zeroifnull, aggregates)
    ).first()

    score_words = partial(
        _score_words,
        vocabulary,
        _fit_piece_weights(word_counts, num_texts, vocabulary, estimation),
    )
    words = materialize_as_parquet(
        word_counts.mapInArrow(score_words, "word binary, count long, score double"),
        "word-scores",
    )
    base_score = F.log10(
        (count + estimation.smoothing)
        / (total_tokens + estimation.smoothing * (num_distinct + 1))
    )
    words = words.withColumns(
        {"n_known": (count > 0).cast("long"), "base_score": base_score}
    )

    # This threshold bounds the broadcast size: fewer than n words can each exceed 1/n of all tokens.
    is_frequent = (count > total_tokens // estimation.broadcast_words) & (
        F.length("word") <= _MAX_BROADCAST_WORD_LENGTH
    )
    table = sc.broadcast(
        words.where(is_frequent | is_end).drop("count").toArrow().sort_by("word")
    )
    partial_scores = with_unique_id(
        texts.mapInArrow(partial(_sum_frequent_words, table), _PARTIAL_SCORES_SCHEMA),
        "row",
        "partial-scores",
    )

    sum_columns = ("n_known", "base_score", "score")
    rare_scores = partial_scores.select("row", F.explode("rare").alias("word")).join(
        hint_shuffle_join(words.where(~is_frequent)), "word"
    )
    rare_totals = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in sum_columns)
    )
    total_columns = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in sum_columns
    }
    scored_docs = partial_scores.join(
        hint_shuffle_join(rare_totals), "row", "left"
    ).withColumns(total_columns)
    train_tokens = F.lit(total_tokens).cast("long").alias("train_tokens")
    return scored_docs.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
