"""Compute word probabilities under a subword unigram model, marginalised over all segmentations."""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from marketstrata.llm.arrays import lookup_sorted, run_ids_from_offsets, run_sums
from marketstrata.llm.texts import Lists

# The first 256 pieces are byte fallbacks, so every text has a segmentation. The next id marks end of text.
END = 256
_NO_PIECE = -1
_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Zipf-Mandelbrot offset used to approximate probabilities from BPE merge ranks.
_RANK_OFFSET = 2.7
# Spans exceeding both this many bytes and the longest piece have their remainder processed in blocks.
_LONG_SPAN = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A trie of subword pieces, with ``probabilities`` derived from the vocabulary's scores.

    ``steps[n]`` encodes the transition into node n + 1 as 256 * parent + byte, and ``pieces[n]``
    is that node's piece id. The root is node 0.
    """

    steps: np.ndarray
    pieces: np.ndarray
    probabilities: np.ndarray

    @staticmethod
    def of(weighted_pieces: Iterable[tuple[bytes, float]]) -> "Vocabulary":
        """Build a vocabulary from (piece, weight) pairs. End of text and unlisted bytes get the minimum weight."""
        weights = dict(weighted_pieces)
        min_weight = min(weights.values())
        piece_bytes = [
            *(bytes([code]) for code in range(256)),
            b"",
            *(piece for piece in weights if len(piece) > 1),
        ]
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(piece_bytes)}
        prefixes = {
            piece[:end] for piece in piece_bytes for end in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]], np.int32
        )
        pieces = np.array(
            [piece_to_id.get(prefix, _NO_PIECE) for prefix in prefixes[1:]], np.int32
        )
        probabilities = np.array(
            [weights.get(piece, min_weight) for piece in piece_bytes]
        )
        return Vocabulary(transitions, pieces, probabilities / probabilities.sum())

    @staticmethod
    def load(model_file: str) -> "Vocabulary":
        """Load a SentencePiece vocabulary, replacing its word boundary marker with a space.

        Unigram model scores are log probabilities. BPE model scores only rank the pieces, so their
        weights are approximated with Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + _RANK_OFFSET)
            if (scores == scores.round()).all()
            else np.exp(scores)
        )
        piece_bytes = (
            model.id_to_piece(piece_id).replace(_WORD_MARK, " ").encode()
            for piece_id in piece_ids
        )
        return Vocabulary.of(zip(piece_bytes, weights))


def _forward_in_blocks(weights: np.ndarray, initial_state: np.ndarray) -> np.ndarray:
    """Continue the forward pass over a long span. ``initial_state`` holds the preceding scores, latest first.

    The recurrence is linear, so each block of bytes acts on the state as a transfer matrix. One vectorised
    pass computes the matrices, which give each block's start state, and a second pass computes the scores.
    """
    depth, size = weights.shape
    block_size = math.isqrt(size) + 1
    blocks = np.pad(weights, ((0, 0), (0, block_size * block_size - size))).reshape(
        depth, 1, block_size, block_size
    )

    def advance_states(states: np.ndarray) -> Iterator[np.ndarray]:
        for step in range(block_size):
            states = np.concatenate(
                [
                    np.logaddexp.reduce(states + blocks[..., step], keepdims=True),
                    states[:-1],
                ]
            )
            yield states

    identities = np.repeat(
        np.where(np.eye(depth), 0, -np.inf)[..., None], block_size, axis=2
    )
    (transfer_matrices,), start_states = deque(advance_states(identities), 1), [
        initial_state
    ]
    for block in range(block_size - 1):
        start_states.append(
            np.logaddexp.reduce(
                transfer_matrices[..., block] + start_states[-1], axis=1
            )
        )
    step_scores = [
        states[0, 0].copy()
        for states in advance_states(np.transpose(start_states)[:, None])
    ]
    return np.transpose(step_scores).reshape(-1)[:size]


def _forward(weights: np.ndarray, span_bounds: np.ndarray) -> np.ndarray:
    """Return each byte's forward score: the log of the total weight of all paths from its span's start to it.

    ``weights[k, i]`` is the log weight of the piece of k + 1 bytes that ends with byte i. The
    computation is vectorised across spans and advances one byte at a time.
    """
    longest_first = np.argsort(-np.diff(span_bounds), kind="stable")
    starts = span_bounds[longest_first]
    sizes = np.diff(span_bounds)[longest_first]
    num_steps = min(sizes[0], max(_LONG_SPAN, len(weights)))
    active_counts = np.searchsorted(-sizes, -np.arange(num_steps))
    scores = np.empty(weights.shape[1])
    lookback = np.arange(1, len(weights) + 1)[:, None]
    for step, num_active in enumerate(active_counts.tolist()):
        positions = starts[:num_active] + step
        path_scores = weights[: step + 1, positions]
        path_scores[:step] += scores[positions - lookback[:step]]
        max_scores = path_scores.max(axis=0)
        scores[positions] = max_scores + np.log(
            np.exp(path_scores - max_scores).sum(axis=0)
        )
    for start, end in zip(starts[sizes > num_steps] + num_steps, starts + sizes):
        scores[start:end] = _forward_in_blocks(
            weights[:, start:end], scores[start - lookback[:, 0]]
        )
    return scores


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space. Each piece occurrence is an edge."""

    def __init__(self, vocabulary: Vocabulary, words: Lists):
        data = np.insert(words.values, words.bounds[:-1], ord(" "))
        bounds = words.bounds + np.arange(len(words.bounds))
        self._word_of = run_ids_from_offsets(bounds)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        edges = []
        remaining_bytes = bounds[1:][self._word_of] - starts
        max_ends = starts + 1
        while len(starts):
            depth = len(edges)
            nodes = (
                lookup_sorted(
                    vocabulary.steps, 256 * nodes + data[starts + depth]
                ).astype(np.int32)
                + 1
            )
            pieces = np.where(nodes > 0, vocabulary.pieces[nodes - 1], _NO_PIECE)
            is_piece = pieces != _NO_PIECE
            edges.append((starts[is_piece], starts[is_piece] + depth, pieces[is_piece]))
            max_ends[starts[is_piece]] = starts[is_piece] + depth + 1
            can_extend = (nodes > 0) & (remaining_bytes[starts] > depth + 1)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        self._firsts, self._lasts, self._pieces = map(np.concatenate, zip(*edges))
        # Positions that no piece crosses split the lattice into independent spans whose probabilities multiply.
        is_span_end = np.maximum.accumulate(max_ends) == np.arange(1, len(data) + 1)
        self._spans = np.append(0, np.flatnonzero(is_span_end) + 1)
        self._word_spans = np.searchsorted(self._spans, bounds)

    def _through(self, log_weights: np.ndarray, backwards: bool = False) -> np.ndarray:
        size = self._spans[-1]
        extents = self._lasts - self._firsts
        weights = np.full((extents.max() + 1, size), -np.inf)
        weights[extents, size - 1 - self._firsts if backwards else self._lasts] = (
            log_weights[self._pieces]
        )
        return (
            _forward(weights, size - self._spans[::-1])[::-1]
            if backwards
            else _forward(weights, self._spans)
        )

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, given the log probabilities of the pieces."""
        return run_sums(
            self._through(log_weights)[self._spans[1:] - 1], self._word_spans
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._through(log_weights)
        backward = self._through(log_weights, backwards=True)
        log_alpha = np.append(0, forward)
        log_beta = np.append(backward, 0)
        log_alpha[self._spans], log_beta[self._spans] = 0, 0
        log_norm = np.repeat(forward[self._spans[1:] - 1], np.diff(self._spans))
        posteriors = np.exp(
            log_alpha[self._firsts]
            + log_weights[self._pieces]
            + log_beta[self._lasts + 1]
            - log_norm[self._firsts]
        )
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._word_of[self._firsts]],
            len(log_weights),
        )
