"""Ranked lexical search: exact top-k retrieval using an integer variant of BM25.

The corpus is indexed in segments of a few megabytes. Each segment is a k^2-treap over its term-document matrix,
whose values are *impacts*: a term's contribution to a document's score per unit of term weight. Queries are
broadcast to the segments in blocks of bounded size, so neither the texts nor the index are ever shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    as_array,
    as_numpy,
    sizes_to_offsets,
    single_row_list_column,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from gantrywatch.llm.k2_treap import BestFirstSearch, K2Treap, RowQueries
from gantrywatch.llm.tables import (
    QUERY_BLOCK_BYTES,
    Workspace,
    iter_query_blocks,
    stored,
    get_column_type,
    text_or_empty,
    write_segments,
)
from gantrywatch.llm.texts import ALPHANUMERIC_SPLITTER, TextBlock, iter_text_blocks

SEGMENT_BYTES = 8 << 20

# Per-term overhead in a query block, in addition to the term's own bytes.
_TERM_OVERHEAD_BYTES = 24

# Maximum (query terms x documents) per search. Worst-case memory use is proportional to this product.
_CELLS_PER_SEARCH = 4 << 20


class CorpusSize(NamedTuple):
    """The number of documents with at least one term, and the total number of term occurrences."""

    documents: int
    terms: int

    def weights(self, document_frequencies: np.ndarray) -> np.ndarray:
        """Return the inverse document frequencies (IDF), scaled by 1,000."""
        return np.floor(
            1000 * np.log((2 * self.documents + 2) / (2 * document_frequencies + 1))
        ).astype(np.int64)

    def length_norms(self, lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 document length normalization factors for b = 0.5, scaled by 100."""
        return np.array(
            [
                50 + 50 * length * self.documents // self.terms
                for length in lengths.tolist()
            ],
            np.int64,
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    segment_bytes: int = SEGMENT_BYTES,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per query (``item_id``, ``text``).

    Terms are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A document's score is the sum
    of ``weight * (10**9 * tf // (1000 * tf + 20 * norm))`` over the query's distinct terms, which is BM25 with
    k1 = 2 and b = 0.5; see ``CorpusSize``. Only positive scores are ranked. Ties break by ascending id, nulls last.

    Null and empty texts have no terms, so they never match, as queries or as documents. Texts are never truncated.
    Duplicate documents are counted and ranked separately. Queries with the same id, including null, are merged into
    one query with the union of their terms. Other columns are dropped. If either input is empty, so is the result.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = SearchIndex(
            write_segments(build_index_rows(docs, segment_bytes), workspace.new_path())
        )
        return index.search(queries, k, block_bytes)


def build_index_rows(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build ``SearchIndex`` segments over all terms, ready to persist. Impacts need one pass for corpus statistics."""
    texts = docs.select("doc_id", text_or_empty())
    size = _sum_corpus_sizes(
        texts.select("text").mapInArrow(
            _measure_partition, "n_documents long, n_terms long"
        )
    )
    schema = (
        f"n_documents long, n_terms long, doc_ids array<{get_column_type(docs, 'doc_id')}>,"
        " terms array<binary>, frequencies array<int>, treap binary"
    )
    return texts.mapInArrow(partial(_index_partition, size, segment_bytes), schema)


class SearchIndex:
    """A reusable search index over the persisted output of ``build_index_rows``."""

    def __init__(self, segments: DataFrame):
        self.segments = segments
        self.size = _sum_corpus_sizes(segments)

    def search(
        self, queries: DataFrame, k: int = 50, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Rank documents as in the module-level ``search``. Reads the index once per ``block_bytes`` of query terms."""
        if k < 1:
            raise ValueError(f"k must be positive, not {k}.")
        words = F.array_distinct(
            ALPHANUMERIC_SPLITTER.column(F.col("text").cast("string"))
        ).cast("array<binary>")
        with Workspace(queries.sparkSession) as workspace:
            terms = workspace.store(
                queries.select("item_id", F.explode(words).alias("term")).distinct()
            )
            blocks = iter_query_blocks(
                terms, "item_id", F.length("term") + _TERM_OVERHEAD_BYTES, block_bytes
            )
            results = [
                workspace.store(
                    self._ranked(block, get_column_type(terms, "item_id"), k)
                )
                for block in blocks
            ]
            return stored(reduce(DataFrame.union, results), "search-results")

    def _ranked(self, terms: pa.Table, item_id_type: str, k: int) -> DataFrame:
        sc = self.segments.sparkSession.sparkContext
        block_broadcast = sc.broadcast(tuple(_QueryBlock.of(terms)))
        weights = sc.broadcast(
            self.size.weights(self._document_frequencies(block_broadcast))
        )
        doc_id_type = self.segments.schema[
            "doc_ids"
        ].dataType.elementType.simpleString()
        schema = f"item_id {item_id_type}, doc_id {doc_id_type}, score long"
        segments_df = self.segments.select("doc_ids", "terms", "treap")
        candidates_df = segments_df.mapInArrow(
            partial(_search_partition, block_broadcast, weights, k), schema
        )
        rank_window = Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked_df = candidates_df.select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        return ranked_df.where(F.col("rank") <= k)

    def _document_frequencies(self, block_broadcast: Broadcast) -> np.ndarray:
        """Return the corpus-wide document frequency of each distinct term in a query block."""
        dictionaries = self.segments.select("terms", "frequencies")
        partial_counts = dictionaries.mapInArrow(
            partial(_count_document_frequencies, block_broadcast),
            "term long, documents long",
        )
        counts = (
            partial_counts.groupBy("term")
            .agg(F.sum("documents").alias("documents"))
            .toArrow()
        )
        frequencies = np.zeros(
            len(_QueryBlock(*block_broadcast.value).vocabulary), np.int64
        )
        frequencies[as_numpy(counts["term"])] = as_numpy(counts["documents"])
        return frequencies


class _QueryBlock(NamedTuple):
    """A block of queries grouped by id, with their terms dictionary-encoded as indices into ``vocabulary``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_QueryBlock":
        items = as_array(rows["item_id"]).dictionary_encode(null_encoding="encode")
        terms = as_array(rows["term"]).dictionary_encode()
        query_indices = as_numpy(items.indices)
        terms_by_query = as_numpy(terms.indices)[np.argsort(query_indices)]
        return cls(
            items.dictionary,
            terms.dictionary,
            terms_by_query,
            sizes_to_offsets(np.bincount(query_indices)),
        )

    def rows_in(self, dictionary: pa.Array) -> np.ndarray:
        """Map each vocabulary term to its row in a segment's term-document matrix, or -1 if absent."""
        vocab_indices = pc.index_in(dictionary, self.vocabulary)
        rows = np.full(len(self.vocabulary), -1, np.int32)
        rows[as_numpy(vocab_indices.drop_null())] = as_numpy(
            pc.indices_nonzero(vocab_indices.is_valid())
        )
        return rows


class _TopKCollector:
    """Tracks a task's top ``k`` documents per query. ``floors`` holds each k-th best score, the pruning threshold."""

    def __init__(self, num_queries: int, k: int):
        self.floors = np.ones(num_queries, np.int64)
        self._scores = np.ones((num_queries, k), np.int64)
        self._found: list[pa.Table] = []

    def offer(
        self, query_indices: np.ndarray, doc_ids: pa.Array, scores: np.ndarray
    ) -> None:
        """Add candidates and update the pruning thresholds."""
        self._found.append(
            pa.table({"query": query_indices, "doc_id": doc_ids, "score": scores})
        )
        k = self._scores.shape[1]
        order = np.lexsort((-scores, query_indices))
        offsets = run_offsets(query_indices[order])
        updated_queries = query_indices[order[offsets[:-1]]]
        ranks = concat_ranges(0, np.diff(offsets))
        new_scores = np.zeros((len(updated_queries), k), np.int64)
        new_scores[parent_indices(offsets)[ranks < k], ranks[ranks < k]] = scores[
            order[ranks < k]
        ]
        self._scores[updated_queries] = np.sort(
            np.hstack([self._scores[updated_queries], new_scores])
        )[:, k:]
        self.floors[updated_queries] = self._scores[updated_queries, 0]

    def best(self) -> list[pa.Table]:
        """Prune the candidates to the top ``k`` per query and return them."""
        if self._found:
            sort_keys = [
                ("query", "ascending"),
                ("score", "descending"),
                ("doc_id", "ascending"),
            ]
            candidates = pa.concat_tables(self._found).sort_by(sort_keys)
            ranks = concat_ranges(
                0, np.diff(run_offsets(as_numpy(candidates["query"])))
            )
            self._found = [candidates.filter(ranks < self._scores.shape[1])]
        return self._found


def _sum_corpus_sizes(sizes_df: DataFrame) -> CorpusSize:
    return CorpusSize(
        *(
            total or 0
            for total in sizes_df.agg(F.sum("n_documents"), F.sum("n_terms")).first()
        )
    )


def _measure_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        offsets = ALPHANUMERIC_SPLITTER.split(block).bounds
        yield pa.record_batch(
            {
                "n_documents": [np.count_nonzero(np.diff(offsets))],
                "n_terms": offsets[-1:],
            }
        )


def _index_partition(
    size: CorpusSize, segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (
        _build_segment(block, size)
        for block in iter_text_blocks(batches, segment_bytes)
    )
    return (segment for segment in segments if segment is not None)


def _build_segment(block: TextBlock, size: CorpusSize) -> pa.RecordBatch | None:
    """Index one block, sorting terms by frequency and documents by length so adjacent cells have similar impacts."""
    dictionary, word_ids, offsets = ALPHANUMERIC_SPLITTER.encode(block)
    if not len(word_ids):
        return None
    lengths = np.diff(offsets)
    occurrences = np.sort(word_ids.astype(np.int64) << 32 | parent_indices(offsets))
    runs = run_offsets(occurrences)
    term_ids = occurrences[runs[:-1]] >> 32
    doc_indices = occurrences[runs[:-1]] & 0xFFFFFFFF
    term_freqs = np.diff(runs)
    impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + 20 * size.length_norms(lengths)[doc_indices])
    )
    doc_freqs = np.bincount(term_ids)
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    by_length = np.argsort(lengths, kind="stable")
    treap = K2Treap.pack(
        np.argsort(by_frequency)[term_ids], np.argsort(by_length)[doc_indices], impacts
    )
    list_columns = {
        "doc_ids": block.rows["doc_id"].take(by_length),
        "terms": dictionary.take(by_frequency),
        "frequencies": doc_freqs[by_frequency].astype(np.int32),
    }
    return pa.record_batch(
        {
            "n_documents": [np.count_nonzero(lengths)],
            "n_terms": [len(word_ids)],
            **{
                name: single_row_list_column(values)
                for name, values in list_columns.items()
            },
            "treap": [treap],
        }
    )


def _count_document_frequencies(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = _QueryBlock(*shared.value)
    totals = np.zeros(len(block.vocabulary), np.int64)
    for batch in batches:
        for dictionary, frequencies in zip(batch["terms"], batch["frequencies"]):
            rows = block.rows_in(dictionary.values)
            totals += as_numpy(frequencies.values)[rows] * (rows >= 0)
    yield pa.record_batch(
        {"term": np.flatnonzero(totals), "documents": totals[totals > 0]}
    )


def _search_partition(
    shared: Broadcast, weights: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each segment in a partition, pruning with the score thresholds set by earlier segments."""
    block = _QueryBlock(*shared.value)
    collector = _TopKCollector(len(block.item_ids), k)
    term_weights = weights.value[block.terms]
    for batch in batches:
        for doc_ids, dictionary, packed_treap in zip(
            batch["doc_ids"], batch["terms"], batch["treap"]
        ):
            rows = block.rows_in(dictionary.values)[block.terms]
            scoring_terms = np.flatnonzero((rows >= 0) & (term_weights > 0))
            queries = RowQueries(
                rows[scoring_terms],
                term_weights[scoring_terms],
                np.searchsorted(scoring_terms, block.bounds),
            )
            _search_segment(
                K2Treap(packed_treap.as_py()), doc_ids.values, queries, collector
            )
            collector.best()
    for rows in collector.best():
        yield from rows.set_column(
            0, "item_id", block.item_ids.take(rows["query"])
        ).to_batches()


def _search_segment(
    treap: K2Treap, doc_ids: pa.Array, queries: RowQueries, collector: _TopKCollector
) -> None:
    for query_slice in batch_slices(
        np.diff(queries.bounds) * len(doc_ids), _CELLS_PER_SEARCH
    ):
        offsets = queries.bounds[query_slice.start : query_slice.stop + 1]
        term_slice = slice(offsets[0], offsets[-1])
        searcher = BestFirstSearch(
            treap,
            RowQueries(
                queries.rows[term_slice],
                queries.weights[term_slice],
                offsets - offsets[0],
            ),
        )
        for hits in searcher.hits(collector.floors[query_slice]):
            collector.offer(
                query_slice.start + hits.query, doc_ids.take(hits.column), hits.score
            )
