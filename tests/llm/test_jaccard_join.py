import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from gantrywatch.llm import jaccard_join
from gantrywatch.llm.arrays import sizes_to_offsets
from gantrywatch.llm.count_tree import CountTree, build_count_vectors
from gantrywatch.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_groups,
    similarity_links,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed


def brute_force(rows):
    """Yield each row's ID, shingle count, connected component (as row indices) and link count."""
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if j != i and left and 7 * len(left & right) >= 3 * (len(left) + len(right))
        }
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[j] for j in component)) - component:
            component |= frontier
        yield doc_id, len(shingle_sets[i]), component, len(neighbors[i])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [f"w{n}" for n in range(900)]

    def replace_random_words(text: str, n_edits: int) -> str:
        tokens = text.split()
        for _ in range(n_edits):
            tokens[rng.randrange(len(tokens))] = rng.choice("xyz")
        return " ".join(tokens)

    return [
        *((n, replace_random_words(prose("family", 100), n % 5)) for n in range(60)),
        *((100 + n, " ".join(words[8 * n : 8 * n + 70])) for n in range(20)),
        *((200 + n, f"{prose('line', 40)} {prose(n, n)}") for n in range(16)),
        *[
            (300, " ".join(words[500:508])),
            (301, " ".join(words[500:507])),
            (302, " ".join(words[500:506])),
        ],
        *[
            (303, "Two  Words"),
            (304, "two\x0bwords"),
            (305, "two\xa0words"),
            (306, "É"),
            (307, "é"),
        ],
        *make_edge_case_rows(),
    ]


def test_count_tree_returns_exactly_the_pairs_whose_bound_meets_threshold():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 90, 300)
    vectors = build_count_vectors(
        rng.integers(-(2**63), 2**63, sizes.sum()), sizes_to_offsets(sizes), groups=8
    )
    actual = [
        pair
        for batch in CountTree(vectors[50:]).search(vectors[:50], Fraction(3, 4))
        for pair in zip(*batch)
    ]
    bounds = np.minimum(vectors[:50, None], vectors[None, 50:]).sum(axis=2)
    expected = [
        (a, b)
        for a, b in product(range(50), range(250))
        if 7 * bounds[a, b] >= 3 * (sizes[a] + sizes[50 + b])
    ]
    assert expected and sorted(actual) == expected


def test_groups_and_links_match_brute_force_with_small_pages(spark, rows):
    actual = listed(
        similarity_groups(documents(spark, rows), page_sets=8, count_links=True)
    )
    expected = [
        (
            doc_id,
            size,
            min({rows[j][0] for j in component} - {None}, default=None),
            n_links,
        )
        for doc_id, size, component, n_links in brute_force(rows)
    ]
    assert actual == sort_rows(expected)
    assert listed(similarity_groups(documents(spark, rows), page_sets=8)) == [
        row[:3] for row in actual
    ]
    assert [row[2] for row in actual if row[0] in range(300, 308)] == [
        300,
        300,
        302,
        303,
        303,
        305,
        306,
        307,
    ]


def test_links_are_exact_on_both_sides_of_the_threshold(spark):
    # The base text has 48 shingles. Variants with 8 more or 6 fewer form pairs right at the similarity threshold.
    words = [f"w{n}" for n in range(52)]
    longer = [
        words + [f"x{n_added}-{copy}"] + words[: n_added - 1]
        for n_added in (1, 8, 9)
        for copy in range(9)
    ]
    shorter = [
        variant
        for n_removed in (5, 6, 7, 12, 13)
        for variant in (words[n_removed:], words[:-n_removed])
    ]
    rows = list(enumerate(map(" ".join, [*longer, *shorter, *longer[::4], words])))
    actual = listed(
        similarity_groups(documents(spark, rows), page_sets=4, count_links=True),
        "doc_id",
        "n_links",
    )
    assert actual == [(doc_id, n_links) for doc_id, _, _, n_links in brute_force(rows)]


def test_large_near_duplicate_group_skips_intra_group_tiles(spark):
    # At this page size, a self-join of the group would need about two million tiles.
    rows = [
        (n, f"{prose('before', 40)} number{n} {prose('after', 40)}")
        for n in range(4000)
    ]
    groups_df = similarity_groups(documents(spark, rows), page_sets=2)
    assert listed(groups_df.groupBy("component_id").count()) == [(0, 4000)]


def test_verified_links_connect_near_duplicate_cluster_with_linear_work(
    spark, monkeypatch
):
    rng = random.Random(2)
    texts = []
    tile_row_counts = []
    original_compare = jaccard_join._SimilarityJoin._compare
    for doc_id in range(3000):
        words = prose("family", 100).split()
        for position in rng.sample(range(100), 2):
            words[position] = f"edit{doc_id}"
        texts.append(words)
    texts.append(texts[5])

    def compare_spy(join, tile_rows_df):
        tile_row_counts.append(tile_rows_df.count())
        return original_compare(join, tile_rows_df)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_compare", compare_spy)
    links = listed(
        similarity_links(
            documents(spark, enumerate(map(" ".join, texts))), page_sets=128
        )
    )
    assert sum(tile_row_counts) < 5 * len(texts)

    shingle_sets = [{tuple(words[i : i + 5]) for i in range(96)} for words in texts]
    assert all(
        4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
        for a, b in links
    )
    component = {0}
    while (
        frontier := {
            node for link in links if component.intersection(link) for node in link
        }
        - component
    ):
        component |= frontier
    assert len(component) == len(texts) and (3000, 5) in links


def test_keeps_one_document_per_group(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df, page_sets=4)
    expected = [
        rows[i]
        for i, (_, _, component, _) in enumerate(brute_force(rows))
        if i == min(component)
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    assert listed(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input(spark):
    assert not similarity_groups(documents(spark, [])).collect()
