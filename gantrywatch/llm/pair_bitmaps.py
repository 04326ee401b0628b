"""Vectorized, compressed document bitmaps for the token pairs in one segment.

Each pair's per-document link counts are bit-sliced: plane ``p`` is the bitmap of the documents whose count has bit
``p`` set. Bitmaps are split into 32-bit words, with one bit per document, and only non-zero words are stored.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gantrywatch.llm.arrays import (
    binary_column,
    flatten_bytes,
    parent_indices,
    run_offsets,
)
from gantrywatch.llm.token_groups import Links

_BIT_INDEX_BITS = 5
_WORD_INDEX_BITS = 10
_PLANE_INDEX_BITS = 6
_DOCUMENT_BITS = _WORD_INDEX_BITS + _BIT_INDEX_BITS
_ADDRESS_BITS = _WORD_INDEX_BITS + _PLANE_INDEX_BITS

SEGMENT_DOCUMENTS = 1 << _DOCUMENT_BITS

# Serialized word layout: the packed word index and plane, followed by the word's bits.
_STORED_WORD_DTYPE = np.dtype([("address", "<u2"), ("bits", "<u4")])


class PairBitmaps(NamedTuple):
    """Non-zero bitmap words. ``keys`` is sorted ascending, and each key packs a pair, a word index and a plane."""

    keys: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_links(
        cls, link_batches: Iterable[Links], first_document: int
    ) -> "PairBitmaps":
        """Build bit planes from the links of complete documents, numbered from ``first_document``."""
        postings, counts = _count_links(link_batches, first_document)
        planes = []
        for plane in range(int(counts.max(initial=0)).bit_length()):
            plane_postings = postings[counts & 1 == 1]
            bits = np.uint32(1) << (plane_postings & (1 << _BIT_INDEX_BITS) - 1).astype(
                np.uint32
            )
            planes.append(
                _merge_words_by_key(
                    plane_postings >> _BIT_INDEX_BITS << _PLANE_INDEX_BITS | plane, bits
                )
            )
            postings = postings[counts > 1]
            counts = counts[counts > 1] >> 1
        return cls.merged(planes)

    @classmethod
    def merged(cls, parts: Sequence["PairBitmaps"]) -> "PairBitmaps":
        """Merge partial bitmaps with a bitwise OR."""
        keys = np.concatenate([np.empty(0, np.int64), *(part.keys for part in parts)])
        bits = np.concatenate([np.empty(0, np.uint32), *(part.bits for part in parts)])
        order = np.argsort(keys, kind="stable")
        return _merge_words_by_key(keys[order], bits[order])

    @classmethod
    def unpacked(cls, column: pa.Array) -> "PairBitmaps":
        """Deserialize a binary column produced by ``postings``, using row indices in place of the pairs."""
        data, offsets = flatten_bytes(column)
        words = data.view(_STORED_WORD_DTYPE)
        return cls(
            parent_indices(offsets // _STORED_WORD_DTYPE.itemsize) << _ADDRESS_BITS
            | words["address"],
            words["bits"],
        )

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return the pairs with their document frequencies, total link counts and serialized bit planes."""
        doc_bitmaps = _merge_words_by_key(self.keys >> _PLANE_INDEX_BITS, self.bits)
        n_documents = _sums(
            np.bitwise_count(doc_bitmaps.bits),
            run_offsets(doc_bitmaps.keys >> _WORD_INDEX_BITS),
        )
        pairs = self.keys >> _ADDRESS_BITS
        offsets = run_offsets(pairs)
        n_links = _sums(np.bitwise_count(self.bits) << self._planes, offsets)
        words = np.empty(len(self.keys), _STORED_WORD_DTYPE)
        words["address"], words["bits"] = (
            self.keys & (1 << _ADDRESS_BITS) - 1,
            self.bits,
        )
        return pairs[offsets[:-1]], n_documents, n_links, binary_column(words, offsets)

    def credit(self, totals: np.ndarray, values: np.ndarray) -> None:
        """Add each pair's column of ``values`` to each document's column of ``totals`` in place, once per link."""
        increments = values[:, self.keys >> _ADDRESS_BITS] << self._planes
        base_documents = (
            self.keys >> _PLANE_INDEX_BITS & (1 << _WORD_INDEX_BITS) - 1
        ) << _BIT_INDEX_BITS
        bits = self.bits
        while len(bits):
            remaining_bits = bits & bits - 1
            documents = base_documents + np.bitwise_count((bits ^ remaining_bits) - 1)
            for total, increment in zip(totals, increments):
                np.add.at(total, documents, increment)
            nonzero = np.flatnonzero(remaining_bits)
            increments = increments.take(nonzero, axis=1)
            base_documents = base_documents[nonzero]
            bits = remaining_bits[nonzero]

    @property
    def _planes(self) -> np.ndarray:
        return self.keys & (1 << _PLANE_INDEX_BITS) - 1


def _count_links(
    link_batches: Iterable[Links], first_document: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed (pair, document) keys in ascending order, and the link count of each."""
    postings = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for links in link_batches:
        keys = np.concatenate(
            [postings, links.pairs << _DOCUMENT_BITS | links.texts + first_document]
        )
        weights = np.concatenate([counts, links.times])
        # Nearly all links occur once, and sorting the keys is much faster than an argsort.
        sorted_keys = np.sort(keys)
        offsets = run_offsets(sorted_keys)
        postings = sorted_keys[offsets[:-1]]
        counts = np.diff(offsets)
        repeated = np.flatnonzero(weights > 1)
        np.add.at(
            counts, np.searchsorted(postings, keys[repeated]), weights[repeated] - 1
        )
    return postings, counts


def _merge_words_by_key(keys: np.ndarray, bits: np.ndarray) -> PairBitmaps:
    """Deduplicate sorted keys, combining the words of each key with a bitwise OR."""
    starts = run_offsets(keys)[:-1]
    return PairBitmaps(keys[starts], np.bitwise_or.reduceat(bits, starts))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, offsets[:-1], dtype=np.int64)
