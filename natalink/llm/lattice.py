"""Vectorized segmentation lattices for batches of words over a fixed subword vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa

from natalink.llm.text import ragged_indices, raw_bytes

# Longer words are split into several words, not truncated. This bounds the iterations per batch.
WORD_BYTES = 4096

_DEAD, _ROOT = 0, 1


class PieceVocabulary:
    """Byte-level subword vocabulary. All single bytes are included so any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = tuple(dict.fromkeys([*filter(None, pieces), *single_bytes]))

    @classmethod
    def from_rank_file(cls, path: str) -> PieceVocabulary:
        """Read a ``.tiktoken`` file, which has a Base64 piece and its rank on each line."""
        lines = filter(None, Path(path).read_bytes().splitlines())
        return cls([base64.b64decode(line.split()[0]) for line in lines])

    def __len__(self) -> int:
        return len(self.pieces)

    def __reduce__(self):
        return type(self), (self.pieces,)

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte."""
        children, _ = self._trie
        return children.take(
            children.take(nodes * 16 + (next_bytes >> 4)) * 16 + (next_bytes & 15)
        )

    def piece_at(self, nodes: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each node, or ``len(self)`` if there is none."""
        return self._trie[1].take(nodes)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie that branches on nibbles, keeping the dense child table to a few megabytes."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = _ROOT
            for byte in piece:
                node = transitions.setdefault(
                    node * 16 + (byte >> 4), len(transitions) + 2
                )
                node = transitions.setdefault(
                    node * 16 + (byte & 15), len(transitions) + 2
                )
            terminal_nodes.append(node)
        children = np.full((len(transitions) + 2) * 16, _DEAD, np.int32)
        children[list(transitions)] = list(transitions.values())
        piece_ids = np.full(len(transitions) + 2, len(self), np.int32)
        piece_ids[terminal_nodes] = np.arange(len(self))
        return children, piece_ids


class Lattice:
    """Segmentation lattice of the pieces that match at each byte position of each word.

    All words are processed together, one byte position at a time. They are sorted by descending
    length, so the words still active at a position are always the leading rows of an array.

    Probability tables have one row per piece plus a final row of zeros, and one column per language.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        data, offsets = raw_bytes(words)
        word_indices, chunk_indices = ragged_indices(-(-np.diff(offsets) // WORD_BYTES))
        chunk_offsets = offsets[word_indices] + chunk_indices * WORD_BYTES
        lengths = np.minimum(offsets[word_indices + 1] - chunk_offsets, WORD_BYTES)
        order = np.argsort(-lengths, kind="stable")
        chunk_offsets, self._word, self._size = (
            chunk_offsets[order],
            word_indices[order],
            len(words),
        )
        active_counts = len(order) - np.cumsum(np.bincount(lengths))[:-1]
        byte_columns = [
            data[chunk_offsets[:count] + position]
            for position, count in enumerate(active_counts)
        ]

        # _pieces[start][k] holds each word's piece id for bytes start to start + k, inclusive.
        self._pieces: list[list[np.ndarray]] = []
        furthest_end = 0
        for start, count in enumerate(active_counts):
            nodes = np.full(count, _ROOT, np.int32)
            matches = []
            for end in range(start, len(byte_columns)):
                nodes = vocabulary.step(nodes[: active_counts[end]], byte_columns[end])
                if end >= furthest_end and not nodes.any():
                    break
                matches.append(vocabulary.piece_at(nodes))
            self._pieces.append(matches)
            furthest_end = start + len(matches)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalized over all segmentations."""
        log_probs = np.zeros((len(self._word), probabilities.shape[1]))
        for ratio in self._forward(probabilities):
            log_probs[: len(ratio)] += np.log(ratio)
        return np.stack(
            [np.bincount(self._word, scores, self._size) for scores in log_probs.T],
            axis=1,
        )

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single language's probabilities."""
        ratios = [ratio[:, 0] for ratio in self._forward(probabilities[:, None])]
        # end_counts[i] is the expected number of pieces ending at byte i. At a word's last byte it
        # equals the word count, since every segmentation ends there.
        weights = word_counts[self._word].astype(np.float64)
        end_counts = [weights[: len(ratio)].copy() for ratio in ratios]
        counts = np.zeros(len(probabilities))
        for start in reversed(range(len(ratios))):
            cumulative_ratio = np.ones(len(ratios[start]))
            start_counts = np.zeros(len(ratios[start]))
            for end, piece_ids in enumerate(self._pieces[start], start):
                cumulative_ratio = cumulative_ratio[: len(piece_ids)] * ratios[end]
                span_counts = (
                    probabilities.take(piece_ids) / cumulative_ratio * end_counts[end]
                )
                np.add.at(counts, piece_ids, span_counts)
                start_counts[: len(piece_ids)] += span_counts
            if start:
                end_counts[start - 1][: len(start_counts)] = start_counts
        return counts[:-1]

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Run the forward algorithm and return the ratios of consecutive prefix probabilities.

        Using ratios avoids underflow at any word length. Sums are accumulated with Horner's rule.
        """
        ratios = [
            np.zeros((len(matches[0]), probabilities.shape[1]))
            for matches in self._pieces
        ]
        for start, matches in enumerate(self._pieces):
            for end, piece_ids in enumerate(matches, start):
                if start:
                    ratios[end] /= ratios[start - 1][: len(piece_ids)]
                ratios[end] += probabilities.take(piece_ids, axis=0)
        return ratios
