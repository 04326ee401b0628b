"""A persisted positional inverted index that supports exact phrase and proximity search.

The corpus is indexed in *segments* of a few megabytes of whole documents. Each segment is one row holding its terms,
their positions in the segment's token stream, and its documents, so even a very common term's posting list is
partitioned like the corpus. Phrases are broadcast in blocks of bounded size, and neither indexing nor searching
shuffles any posting list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    as_array,
    as_numpy,
    sizes_to_offsets,
    flatten_lists,
    single_row_list_column,
    parent_indices,
    batch_slices,
    concat_ranges,
)
from gantrywatch.llm.tables import (
    QUERY_BLOCK_BYTES,
    Corpus,
    Workspace,
    iter_query_blocks,
    get_column_type,
    write_segments,
)
from gantrywatch.llm.texts import ALPHANUMERIC_SPLITTER, TextBlock, iter_text_blocks
from gantrywatch.scratch import materialize

SEGMENT_BYTES = 4 << 20

_POSITION_DTYPE = np.dtype("<i4")
_CANDIDATE_BATCH_SIZE = 1 << 19

# Per-word overhead in a query block, on top of the word's own bytes.
_WORD_OVERHEAD_BYTES = 4


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index of a corpus. Words are delimited by ASCII whitespace, control characters and punctuation."""

    segments: DataFrame

    @classmethod
    def build(
        cls, corpus: Corpus, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of a corpus and write the index to a new Parquet directory."""
        texts = corpus.rows.select("key", "doc_id", "text")
        document_type = f"struct<key: long, doc_id: {get_column_type(texts, 'doc_id')}, n_words: long>"
        schema = f"terms array<binary>, counts array<int>, positions binary, documents array<{document_type}>"
        return cls(
            write_segments(
                texts.mapInArrow(partial(_index_segments, segment_bytes), schema), path
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the ``key``, ``doc_id`` and ``n_words`` of every indexed document."""
        return self.segments.select(F.inline("documents"))

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return the ``phrase``, ``key``, ``doc_id``, ``start`` and ``end`` of each match of a ``phrase`` id's ``words``.

        A match contains the words in order within one document, with at most ``slop`` intervening words in total.
        ``start`` and ``end`` are zero-based word offsets in the document, with ``end`` exclusive. With slop, only the
        shortest match is returned for each occurrence of the first word. An empty phrase matches nothing. The index is
        scanned once per ``block_bytes`` of phrases.
        """
        spark = phrases.sparkSession
        doc_id_type = get_column_type(self.documents(), "doc_id")
        schema = f"phrase {get_column_type(phrases, 'phrase')}, key long, doc_id {doc_id_type}, start long, end long"
        phrase_bytes = F.octet_length(
            F.concat_ws("", "phrase", "words")
        ) + _WORD_OVERHEAD_BYTES * F.size("words")
        with Workspace(spark) as workspace:
            match_dfs = []
            for block in iter_query_blocks(
                workspace.store(phrases.where("size(words) > 0")),
                "phrase",
                phrase_bytes,
                block_bytes,
            ):
                broadcast_phrases = spark.sparkContext.broadcast(
                    tuple(_Phrases.of(block))
                )
                match_dfs.append(
                    workspace.store(
                        self.segments.mapInArrow(
                            partial(_search_segments, broadcast_phrases, slop), schema
                        )
                    )
                )
                broadcast_phrases.destroy()
            return materialize(reduce(DataFrame.union, match_dfs))


class _Phrases(NamedTuple):
    """A block of phrases and their ids, with words dictionary-encoded as indices into ``vocabulary``."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Phrases":
        words, bounds = flatten_lists(table["words"])
        encoded = words.cast(pa.binary()).dictionary_encode(null_encoding="encode")
        return cls(
            as_array(table["phrase"]),
            encoded.dictionary,
            as_numpy(encoded.indices),
            bounds,
        )


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_index_segment, iter_text_blocks(batches, segment_bytes))


def _index_segment(block: TextBlock) -> pa.RecordBatch:
    terms, term_ids, bounds = ALPHANUMERIC_SPLITTER.encode(block)
    positions = term_ids.astype(np.int64) << 32
    positions |= np.arange(len(term_ids), dtype=_POSITION_DTYPE)
    positions.sort()
    document_fields = {
        "key": block.rows["key"],
        "doc_id": block.rows["doc_id"],
        "n_words": np.diff(bounds),
    }
    return pa.record_batch(
        {
            "terms": single_row_list_column(terms),
            "counts": single_row_list_column(
                np.bincount(term_ids, minlength=len(terms)).astype(np.int32)
            ),
            "positions": [positions.astype(_POSITION_DTYPE).tobytes()],
            "documents": single_row_list_column(
                pa.record_batch(document_fields).to_struct_array()
            ),
        }
    )


class _Postings:
    """A segment's posting lists as one sorted array, with the term id in the upper 32 bits of each entry.

    An extra empty list represents terms that are missing from the segment.
    """

    def __init__(self, counts: np.ndarray, positions: pa.Buffer):
        self.positions = np.frombuffer(positions, _POSITION_DTYPE)
        self.bounds = sizes_to_offsets(np.append(counts, 0))
        self._codes = np.concatenate(
            [
                [-(1 << 62)],
                parent_indices(self.bounds) << 32 | self.positions,
                [1 << 62],
            ]
        )

    def at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value beyond all positions if there is none."""
        return self._codes[np.searchsorted(self._codes, (terms << 32) + positions)] - (
            terms << 32
        )


def _search_segments(
    shared: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = _Phrases(*shared.value)
    for batch in batches:
        yield from (
            _search_segment(segment, phrases, slop)
            for segment in batch.to_struct_array()
        )


def _search_segment(
    segment: pa.StructScalar, phrases: _Phrases, slop: int
) -> pa.RecordBatch:
    dictionary = segment["terms"].values
    documents = segment["documents"].values
    postings = _Postings(
        as_numpy(segment["counts"].values), segment["positions"].as_buffer()
    )
    term_ids = as_numpy(
        pc.index_in(phrases.vocabulary, dictionary).fill_null(len(dictionary))
    ).astype(np.int64)
    candidates = np.flatnonzero(
        np.logical_and.reduceat(
            (term_ids < len(dictionary))[phrases.words], phrases.bounds[:-1]
        )
    )
    lengths = np.diff(phrases.bounds)[candidates]
    terms = term_ids[phrases.words[concat_ranges(phrases.bounds[candidates], lengths)]]
    matches = [
        np.empty((3, 0), np.int64),
        *_intersect_postings(postings, terms, sizes_to_offsets(lengths), slop),
    ]
    phrase_idx, first_pos, last_pos = np.concatenate(matches, axis=1)

    doc_starts = sizes_to_offsets(as_numpy(documents.field("n_words")))
    doc_idx = np.searchsorted(doc_starts, first_pos, "right") - 1
    ids = {name: documents.field(name).take(doc_idx) for name in ("key", "doc_id")}
    span = {
        "start": first_pos - doc_starts[doc_idx],
        "end": last_pos + 1 - doc_starts[doc_idx],
    }
    return pa.record_batch(
        {"phrase": phrases.ids.take(candidates[phrase_idx]), **ids, **span}
    ).filter(last_pos < doc_starts[doc_idx + 1])


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, bounds: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield the phrase index, first position and last position of matches. ``bounds`` splits ``terms`` into phrases.

    Candidate starts are the rarest term's positions minus its offset in the phrase. Each remaining term, from rarest
    to most common, filters the candidates to those where it occurs at its expected position or up to ``slop`` later.
    """
    counts = np.diff(postings.bounds)[terms]
    lengths = np.diff(bounds)
    by_frequency = np.lexsort((counts, parent_indices(bounds)))
    offsets = concat_ranges(0, lengths)
    rarest = by_frequency[bounds[:-1]]
    for batch in batch_slices(counts[rarest] * (slop + 1), _CANDIDATE_BATCH_SIZE):
        word_idx = rarest[batch]
        sizes = counts[rarest[batch]]
        phrase_idx = np.repeat(np.arange(batch.start, batch.stop), sizes)
        starts = postings.positions[
            concat_ranges(postings.bounds[terms[word_idx]], sizes)
        ] - np.repeat(offsets[word_idx], sizes)
        if slop:
            shifted_starts = (starts[:, None] - np.arange(slop + 1)).ravel()
            phrase_idx, starts = np.unique(
                np.stack([np.repeat(phrase_idx, slop + 1), shifted_starts]), axis=1
            )
        for rank in range(1, lengths[batch].max()):
            word_idx = by_frequency[
                bounds[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            expected_pos = starts + offsets[word_idx]
            is_present = (
                postings.at_or_after(terms[word_idx], expected_pos)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[is_present]
            starts = starts[is_present]
        if slop:
            yield _filter_ordered_matches(
                postings, terms, bounds, phrase_idx, starts, slop
            )
        else:
            yield np.stack([phrase_idx, starts, starts + lengths[phrase_idx] - 1])


def _filter_ordered_matches(
    postings: _Postings,
    terms: np.ndarray,
    bounds: np.ndarray,
    phrase_idx: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> np.ndarray:
    """Keep the candidates that start with the first word and have the remaining words in order within ``slop``."""
    lengths = np.diff(bounds)[phrase_idx]
    limit, last_pos = starts + lengths + slop, starts
    for offset in range(1, lengths.max(initial=0)):
        next_pos = postings.at_or_after(
            terms[bounds[phrase_idx] + np.minimum(offset, lengths - 1)], last_pos + 1
        )
        last_pos = np.where(offset < lengths, np.minimum(next_pos, limit), last_pos)
    first_word_matches = (
        postings.at_or_after(terms[bounds[phrase_idx]], starts) == starts
    )
    return np.stack([phrase_idx, starts, last_pos])[
        :, first_word_matches & (last_pos < limit)
    ]
