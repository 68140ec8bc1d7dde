"""Subword segmentation lattices, with a log-space forward-backward algorithm vectorized across words."""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from touchline.llm.buffers import flatten_binary

# Scores below this threshold are ranks rather than log-probabilities, as in BPE vocabularies.
_MIN_LOG_PROBABILITY = -100.0
_ZIPF_OFFSET = 2.7
_FALLBACK_PENALTY = 10.0
_NO_PIECE = -1


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the natural-log weight of each normal piece in a SentencePiece model, mapping word markers to spaces.

    Unigram scores are used unchanged. Rank-only scores are converted to weights using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(piece_ids))
    if scores.min() < _MIN_LOG_PROBABILITY:
        scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET)
    return {
        piece.replace("▁", " "): score
        for piece, score in zip(model.id_to_piece(piece_ids), scores.tolist())
    }


class Vocabulary:
    """Subword pieces stored in a UTF-8 byte trie, with normalized ``log_probabilities``.

    Every byte not already listed is added as a low-probability fallback piece, so any word can be segmented. Pieces
    with a space after their first character are dropped because they cannot occur within a word.
    """

    def __init__(self, scores: Mapping[str, float]):
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        weights = {bytes([byte]): fallback_score for byte in range(256)}
        weights |= {
            piece.encode(): score
            for piece, score in scores.items()
            if piece and " " not in piece[1:]
        }
        self.pieces = list(weights)
        self.log_probabilities = np.array(list(weights.values())) - np.logaddexp.reduce(
            list(weights.values())
        )

        # A node's id is the index of its incoming edge. Edges are keyed by parent node and byte.
        edges = {}
        piece_by_node = defaultdict(lambda: _NO_PIECE)
        for piece_id, piece in enumerate(self.pieces):
            node = -1
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges))
            piece_by_node[node] = piece_id
        self.edges = pd.Index(np.array(list(edges)))
        self.piece_at = np.array(
            [piece_by_node[node] for node in range(len(edges))], np.int32
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, yield the start offsets of trie matches and their piece ids (or ``_NO_PIECE``)."""
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        length = 1
        while len(starts):
            yield starts, self.piece_at[nodes]
            nodes = self.edges.get_indexer(nodes * 256 + padded[starts + length])
            active = np.flatnonzero(nodes >= 0)
            starts = starts[active]
            nodes = nodes[active]
            length = length + 1


class Lattice:
    """Segmentation lattices for a batch of words. Words must not contain spaces; a leading space is added to each."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_binary(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        self.offsets = offsets + np.arange(len(offsets))
        matches = list(vocabulary.matches(data))
        # Row n holds the id of the (n + 1)-byte piece that begins, or ends, at each byte offset.
        self.beginning, self.ending = np.full(
            (2, len(matches), len(data)), _NO_PIECE, np.int32
        )
        for row, (starts, piece_ids) in enumerate(matches):
            self.beginning[row, starts] = self.ending[row, starts + row] = piece_ids

    def _sweep(self, log_probabilities: np.ndarray, direction: int) -> np.ndarray:
        """Compute each word's forward (1) or backward (-1) log-probability up to and including every byte."""
        piece_ids = self.ending if direction > 0 else self.beginning
        scores = np.append(log_probabilities, -np.inf)
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = (self.offsets[:-1] if direction > 0 else self.offsets[1:] - 1)[
            longest_first
        ]
        lookback = direction * np.arange(1, len(piece_ids) + 1)[:, None]
        log_sums = np.zeros(piece_ids.shape[1])
        for step, num_active in enumerate(
            np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
        ):
            positions = starts[:num_active] + direction * step
            path_scores = scores.take(piece_ids[: step + 1].take(positions, axis=1))
            path_scores[:step] += log_sums.take(positions - lookback[:step])
            max_scores = path_scores.max(axis=0)
            log_sums[positions] = max_scores + np.log(
                np.exp(np.maximum(path_scores - max_scores, -700)).sum(axis=0)
            )
        return log_sums

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's natural-log probability, summed over all segmentations by the forward algorithm."""
        return self._sweep(log_probabilities, 1)[self.offsets[1:] - 1]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations, weighted by ``word_counts``."""
        forward = self._sweep(log_probabilities, 1)
        backward = self._sweep(log_probabilities, -1)
        log_alpha = np.roll(forward, 1)
        log_beta = np.roll(backward, -1)
        log_alpha[self.offsets[:-1]] = log_beta[self.offsets[1:] - 1] = 0
        log_alpha += np.repeat(
            np.log(word_counts) - forward[self.offsets[1:] - 1], np.diff(self.offsets)
        )
        counts = np.zeros(len(log_probabilities))
        for row, piece_ids in enumerate(self.beginning):
            starts = np.flatnonzero(piece_ids != _NO_PIECE)
            weights = np.exp(
                log_alpha[starts]
                + log_probabilities[piece_ids[starts]]
                + log_beta[starts + row]
            )
            counts += np.bincount(piece_ids[starts], weights, len(counts))
        return counts
