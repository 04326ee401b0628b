"""Tests for the k²-treap and ranked search, checked against brute-force scoring."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gantrywatch.llm.k2_treap import BestFirstSearch, K2Treap, RowQueries
from gantrywatch.llm.ranked_search import SearchIndex, build_index_rows, search
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed

grids = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 300)),
    st.integers(0, 9),
    min_size=1,
    max_size=200,
)


def build_treap(points: dict[tuple[int, int], int]) -> K2Treap:
    return K2Treap(
        K2Treap.pack(*np.array(list(points)).T, np.array(list(points.values())))
    )


def make_single_query(weights: dict[int, int]) -> RowQueries:
    rows = np.array(list(weights), np.int32)
    values = np.array(list(weights.values()), np.int64)
    return RowQueries(rows, values, np.array([0, len(weights)]))


@settings(deadline=None)
@given(grids)
def test_treap_stores_each_point_once_and_satisfies_heap_property(points):
    treap = build_treap(points)
    assert sorted(zip(zip(treap.row, treap.column), treap.value)) == sorted(
        points.items()
    )
    child_slots = np.flatnonzero(treap.children)
    assert (
        treap.value[treap.children[child_slots]] <= treap.value[child_slots // 4]
    ).all()


@settings(deadline=None)
@given(
    grids, st.dictionaries(st.integers(0, 20), st.integers(0, 5)), st.integers(1, 30)
)
def test_best_first_search_finds_columns_meeting_threshold(points, weights, threshold):
    weights = {row: weight for row, weight in weights.items() if row <= max(points)[0]}
    scores = Counter()
    for (row, column), value in points.items():
        scores[column] += weights.get(row, 0) * value
    hit_batches = BestFirstSearch(build_treap(points), make_single_query(weights)).hits(
        np.array([threshold])
    )
    actual = [hit for hits in hit_batches for hit in zip(hits.column, hits.score)]
    assert sorted(actual) == sorted(
        hit for hit in scores.items() if hit[1] >= threshold
    )


def test_best_first_search_yields_top_column_first_and_prunes_the_rest():
    points = {(row, column): 1 for row in range(4) for column in range(4096)} | {
        (1, 777): 50,
        (2, 777): 60,
    }
    searcher = BestFirstSearch(build_treap(points), make_single_query({1: 1, 2: 1}))
    thresholds = np.array([1])
    for hits in searcher.hits(thresholds):
        assert (hits.column.tolist(), hits.score.tolist()) == ([777], [110])
        thresholds[:] = 110
    assert searcher.visited < 100


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, queries, k: int) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(terms))
        for doc_id, text in docs
        if (terms := extract_terms(text))
    ]
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(t for _, counts in doc_term_counts for t in counts)
    query_terms, results = defaultdict(set), []
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))
    for item_id, terms in query_terms.items():
        hits = []
        for doc_id, counts in doc_term_counts:
            length_norm = 50 + 50 * counts.total() * len(doc_term_counts) // total_terms
            score = 0
            for term in terms & counts.keys():
                idf = math.floor(
                    1000
                    * math.log(
                        (2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1)
                    )
                )
                score += idf * (
                    10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm)
                )
            if score:
                hits.append((doc_id, score))
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return sort_rows(results)


def items(spark, rows):
    return documents(spark, rows, "item_id bigint, text string")


def test_score_matches_hand_computed_value(spark):
    """With N = 2 and L = 4, the IDF of 'a' is floor(1000 ln 2) = 693 and the first document's length norm is 125."""
    docs_df = documents(spark, [(1, "A b,a"), (2, "b"), (3, "?!")])
    assert listed(search(docs_df, items(spark, [(7, "a a c")]))) == [
        (7, 1, 1, 693 * (2 * 10**9 // 4500))
    ]


@pytest.mark.parametrize("sizes", [{}, {"segment_bytes": 4000, "block_bytes": 9000}])
def test_rankings_match_brute_force(spark, sizes):
    rng = random.Random(1)
    docs = [
        (rng.randrange(10**6), prose(i % 250, 1 + i % 250)) for i in range(700)
    ] + make_edge_case_rows()
    queries = [(i, prose(i, 1 + i).upper()) for i in range(30)]
    queries += [
        (None, "la 12"),
        (None, "路口" * 3000),
        (40, None),
        (41, ""),
        (42, "unknown"),
        (3, "34"),
        queries[5],
    ]
    result_df = search(documents(spark, docs), items(spark, queries), k=7, **sizes)
    assert listed(result_df) == brute_force(docs, queries, 7)


def test_ties_among_duplicates_are_broken_by_smallest_doc_id(spark):
    docs = [(doc_id, "same words") for doc_id in [None, *range(900, 0, -1)]] + [
        (-1, "other")
    ]
    result_df = search(
        documents(spark, docs), items(spark, [(1, "same")]), k=3, segment_bytes=500
    )
    assert listed(result_df, "rank", "doc_id") == [(1, 1), (2, 2), (3, 3)]


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    docs_df = documents(spark, [(doc_id, "the") for doc_id in range(600)])
    assert listed(search(docs_df, items(spark, [(1, "the")]))) == []


def test_persisted_index_is_reusable_and_handles_very_long_queries(spark, tmp_path):
    docs = [(doc_id, prose(doc_id, 300)) for doc_id in range(200)]
    build_index_rows(documents(spark, docs)).write.parquet(str(tmp_path / "index"))
    index = SearchIndex(spark.read.parquet(str(tmp_path / "index")))
    for queries in ([(1, prose("long", 60_000))], [(2, docs[9][1])]):
        assert listed(index.search(items(spark, queries))) == brute_force(
            docs, queries, 50
        )
    with pytest.raises(ValueError, match="positive"):
        index.search(items(spark, []), k=0)


@pytest.mark.parametrize(
    ("docs", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_or_null_input_returns_no_results(spark, docs, queries):
    assert listed(search(documents(spark, docs), items(spark, queries))) == []
