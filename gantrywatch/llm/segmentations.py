"""Subword segmentation lattices over a fixed vocabulary, with forward-backward sums over all segmentations."""

import base64
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gantrywatch.llm.arrays import flatten_bytes, parent_indices, run_offsets


class Vocabulary(NamedTuple):
    """A trie of byte strings. Edge ``i`` has the key ``256 * node + byte``, and leads to node ``i + 1``."""

    keys: np.ndarray
    piece_of_edge: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Assign ids to the distinct pieces in order, then to any missing single bytes so every text can be segmented."""
        unique_pieces = dict.fromkeys(
            [*pieces, *(bytes([byte]) for byte in range(256))]
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(unique_pieces)}
        prefixes = {
            piece[:end] for piece in piece_ids for end in range(1, len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
        keys = np.array(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        return cls(
            keys,
            np.array([piece_ids.get(prefix, -1) for prefix in prefixes]),
            len(piece_ids),
        )

    @classmethod
    def read(cls, rank_file: str | Path) -> "Vocabulary":
        """Load a vocabulary from a tiktoken rank file, which has one Base64-encoded piece and its rank per line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls.of(filter(None, (base64.b64decode(fields[0]) for fields in lines)))


class Lattice:
    """A graph whose paths are the segmentations of a batch of words, each prefixed with a space.

    Nodes are byte boundaries and edges are pieces. Every path passes through any boundary that no piece spans, so the
    sum over a word factorizes exactly into a product over the *parts* between those boundaries. This keeps texts
    without whitespace fast: all parts are processed together in vectorized steps, each covering the edges with the
    same end depth and length.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, word_offsets = flatten_bytes(
            pc.binary_join_element_wise(b"", words.cast(pa.binary()), b" ")
        )

        # Traverse the trie from every byte position at once, until no longer piece can match.
        matches = [np.empty((3, 0), np.int64)]
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        word_end = word_offsets[parent_indices(word_offsets) + 1]
        while len(start):
            length = len(matches)
            key = 256 * node + data[start + length - 1]
            edge = np.minimum(
                np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1
            )
            has_edge = vocabulary.keys[edge] == key
            piece = vocabulary.piece_of_edge[edge]
            matches.append(
                np.stack([start, start + length, piece])[:, has_edge & (piece >= 0)]
            )
            can_extend = has_edge & (start + length < word_end)
            start = start[can_extend]
            node = edge[can_extend] + 1
            word_end = word_end[can_extend]
        start, end, piece = np.concatenate(matches, axis=1)

        max_end = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        part_offsets = np.flatnonzero(
            np.maximum.accumulate(max_end) == np.arange(len(max_end))
        )
        self._word_parts = np.searchsorted(part_offsets, word_offsets)

        # A part of n bytes has n + 1 nodes, so a node id is its byte position plus its part index.
        part = parent_indices(part_offsets)[start]
        step = (end - part_offsets[part]) * len(matches) + end - start
        step = step.astype(np.min_scalar_type(step.max(initial=0)))
        order = np.argsort(step, kind="stable")
        self._sources = (start + part)[order]
        self._targets = (end + part)[order]
        self._pieces = piece[order]
        self._parts = part[order]
        self._steps = run_offsets(step[order])
        self._firsts, self._lasts = (
            positions + np.arange(len(positions))
            for positions in (part_offsets[:-1], part_offsets[1:])
        )
        self._nodes = len(data) + len(part_offsets) - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word (row) under each model (column), marginalized over segmentations."""
        part_log_likelihoods = self._forward(log_probabilities[self._pieces])[
            self._lasts
        ]
        return np.add.reduceat(part_log_likelihoods, self._word_parts[:-1]).astype(
            log_probabilities.dtype
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, models: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under each model, given each word's model and count."""
        word_indices = parent_indices(self._word_parts)[self._parts]
        weights = log_probabilities[self._pieces, models[word_indices]]
        log_alpha = self._forward(weights)
        log_beta = self._backward(weights)
        posteriors = np.exp(
            log_alpha[self._sources]
            + weights
            + log_beta[self._targets]
            - log_alpha[self._lasts][self._parts]
        )
        flat_indices = self._pieces * log_probabilities.shape[1] + models[word_indices]
        return np.bincount(
            flat_indices, posteriors * counts[word_indices], log_probabilities.size
        ).reshape(log_probabilities.shape)

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = map(slice, self._steps, self._steps[1:])
        return self._path_sums(
            weights, self._firsts, self._sources, self._targets, steps
        )

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        steps = map(slice, self._steps[:-1][::-1], self._steps[::-1])
        return self._path_sums(
            weights, self._lasts, self._targets, self._sources, steps
        )

    def _path_sums(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable[slice],
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its start node."""
        log_sums = np.full((self._nodes, *weights.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for step in steps:
            incoming = log_sums.take(sources[step], axis=0) + weights[step]
            log_sums[targets[step]] = np.logaddexp(
                log_sums.take(targets[step], axis=0), incoming
            )
        return log_sums
