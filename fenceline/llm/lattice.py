"""Vectorised lattices of all subword segmentations for a batch of words. Runs on executors."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fenceline.llm.words import lengths_to_offsets

# Boundary marker prepended to every word. Word-initial pieces start with it.
WORD_START = b" "


class Trie(NamedTuple):
    """Prefix tree of pieces. `steps` holds sorted transitions as node * 256 + byte; entry `i` leads to node `i + 1`."""

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Trie":
        """Build a trie from distinct pieces, using each piece's index as its id."""
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        return cls(
            transitions, np.array([piece_ids.get(prefix, -1) for prefix in prefixes])
        )

    def matches(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield match offsets and piece ids for lengths 1, 2, ... No piece may contain the last byte of `data`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while True:
            transitions = nodes * 256 + data[starts + length]
            indexes = np.searchsorted(self.steps, transitions)
            is_match = self.steps.take(indexes, mode="clip") == transitions
            if not is_match.any():
                return
            starts = starts[is_match]
            indexes = indexes[is_match]
            piece_ids = self.piece_at[indexes]
            yield starts[piece_ids >= 0], piece_ids[piece_ids >= 0]
            nodes, length = indexes + 1, length + 1


class Lattice:
    """Segmentation lattice whose nodes are byte boundaries and whose arcs are pieces weighted by log-probability.

    The vocabulary must have a single-byte piece for every byte a word can contain, so each word has at least one path.
    """

    def __init__(
        self, words: pa.Array, trie: Trie, log_probabilities: np.ndarray
    ) -> None:
        # A newline sentinel marks each word's final node. No piece contains one, so arcs never cross words.
        delimited_words = [WORD_START + word + b"\n" for word in words.to_pylist()]
        self._sizes = np.fromiter(map(len, delimited_words), np.int64)
        offsets = lengths_to_offsets(self._sizes)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._log_probabilities = log_probabilities
        self._arcs = list(
            trie.matches(np.frombuffer(b"".join(delimited_words), np.uint8))
        )

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log-likelihood, marginalised over all segmentations."""
        return self._sweep(forward=True)[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by `word_counts`."""
        log_alpha = self._sweep(forward=True)
        log_beta = self._sweep(forward=False)
        log_alpha += np.repeat(
            np.log(word_counts) - log_alpha[self._lasts], self._sizes
        )
        counts = np.zeros(len(self._log_probabilities))
        for length, (starts, piece_ids) in enumerate(self._arcs, 1):
            arc_counts = np.exp(
                log_alpha[starts]
                + self._log_probabilities[piece_ids]
                + log_beta[starts + length]
            )
            counts += np.bincount(piece_ids, arc_counts, len(counts))
        return counts

    def _sweep(self, forward: bool) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from its word's start (forward) or to its end (backward)."""
        n_nodes = self._sizes.sum()
        direction = 1 if forward else -1
        incoming_weights = np.full((len(self._arcs), n_nodes), -np.inf)
        for length, (starts, piece_ids) in enumerate(self._arcs, 1):
            incoming_weights[length - 1, starts + length * forward] = (
                self._log_probabilities[piece_ids]
            )
        strides = direction * np.arange(1, len(self._arcs) + 1)[:, None]

        # Process all words together, one byte per step. Sorting longest first keeps the active words in a prefix.
        order = np.argsort(-self._sizes, kind="stable")
        start_nodes = (self._firsts if forward else self._lasts)[order]
        active_counts = np.searchsorted(
            -self._sizes[order], -np.arange(1, self._sizes.max(initial=0))
        )
        log_sums = np.zeros(n_nodes)
        for depth, n_active in enumerate(active_counts, 1):
            nodes = start_nodes[:n_active] + direction * depth
            path_scores = (
                log_sums[nodes - strides[:depth]] + incoming_weights[:depth, nodes]
            )
            max_scores = path_scores.max(axis=0)
            log_sums[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return log_sums
