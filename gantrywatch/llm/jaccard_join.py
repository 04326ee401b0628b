"""Exact Jaccard self-join of documents on word shingles, and near-duplicate clustering based on it.

1. Documents with identical shingle sets are deduplicated, and sets that cannot match any other are pruned.
2. Prefix filtering: with shingles sorted by ascending frequency, similar sets must share one in their *prefix*.
3. Sets that share prefix shingles are partitioned into *pages* of bounded size. A *tile* is a pair of pages with a
   common prefix shingle, and contains the sets that have one. Every similar pair falls in exactly one tile.
4. Each task indexes one side of a tile in an R-tree of count vectors, probes it with the other side, and computes the
   overlap of the candidate pairs. It emits a spanning forest of the verified pairs rather than every pair.

A skewed group of near-duplicates may cover much of the corpus and would need a quadratic number of tiles, so tiles of
adjacent pages are compared first. The largest component they connect is the group's *core*, which needs no further
comparisons with itself. Regardless of group size, every link comes from the R-tree and is verified.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import as_numpy, flatten_lists, parent_indices
from gantrywatch.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from gantrywatch.llm.shingles import build_shingle_sets
from gantrywatch.llm.tables import Corpus, Workspace, stored, join_with_aggregate
from gantrywatch.operators.graphs import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.75
SETS_PER_PAGE = 512

# Each set takes one slot on a page, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 512
_WORD_BATCH_SIZE = 1 << 20


def similarity_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents and return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct shingles of
    ``words`` words, compared by 64-bit hash; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold`` (inclusive). ``component_id`` is the smallest id in the connected
    component. ``count_links`` adds ``n_links``, the number of other rows directly linked to the row. This verifies
    every pair of distinct texts in a group, so task size stays bounded but the task count grows quadratically.

    Null texts and texts without words have an empty set and are never linked. Long texts are not truncated.
    Duplicate rows are linked to each other. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns an empty result.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        members = workspace.store(
            _SimilarityJoin(workspace, corpus, threshold, words, page_sets).members(
                count_links
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
        return stored(
            join_with_aggregate(members, component_ids, "component").select(columns),
            "similarity-groups",
        )


def similarity_links(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
) -> DataFrame:
    """Return verified (``doc_id``, ``other_id``) edges that span each component of ``similarity_groups``.

    Each row is linked to the first row with the same shingle set, and those representatives are linked to each other.
    Edge cases are handled as in ``similarity_groups``.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        links = _SimilarityJoin(workspace, corpus, threshold, words, page_sets).links()
        links_with_ids = links.join(corpus.ids, "key").join(
            corpus.ids.toDF("other", "other_id"), "other"
        )
        return stored(links_with_ids.select("doc_id", "other_id"), "similarity-links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    words: int = SHINGLE_WORDS,
    page_sets: int = SETS_PER_PAGE,
) -> DataFrame:
    """Keep the row with the smallest id in each component of ``similarity_groups``, preserving the input schema.

    Null ids sort last, and duplicate rows are reduced to one. Null texts and texts without words are always kept.
    Pairs already known to be connected are skipped, so a very large near-duplicate group takes linear time.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        members = workspace.store(
            _SimilarityJoin(workspace, corpus, threshold, words, page_sets).members(
                count_links=False
            )
        )
        min_keys = members.groupBy("component").agg(F.min("key").alias("first"))
        duplicate_keys = (
            join_with_aggregate(members, min_keys, "component")
            .where("key > first")
            .select("key")
        )
        return corpus.without(stored(duplicate_keys, "near-duplicates"))


class _SimilarityJoin:
    """Intermediate tables of one similarity join. A shingle set's id is the smallest key among its documents."""

    def __init__(
        self,
        workspace: Workspace,
        corpus: Corpus,
        threshold: float,
        words: int,
        page_sets: int,
    ):
        if not 0 < threshold <= 1 or words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle must have words."
            )
        self.work, self.page_sets = workspace, page_sets
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.documents = build_shingle_sets(workspace, corpus, words, self.threshold)
        aggs = (
            F.min("key").alias("set_id"),
            F.count("*").alias("copies"),
            F.any_value("shingles").alias("shingles"),
        )
        self.sets = workspace.store(
            self.documents.dropna(subset="digest")
            .groupBy("digest", "n_shingles")
            .agg(*aggs)
        )
        self.prefixes = self._prefixes()

    def members(self, count_links: bool) -> DataFrame:
        """Return each document with its ``component`` (a document key), plus ``n_links`` if ``count_links`` is set."""
        forests = self._forests(all_pairs=count_links)
        link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
        assignments = self.sets.join(self._components(forests), "set_id", "left").join(
            link_counts, "set_id", "left"
        )
        assignments = assignments.selectExpr(
            "digest",
            "coalesce(component, set_id) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        documents = self.documents.drop("shingles")
        singletons = documents.where("digest IS NULL").withColumns(
            {"component": F.col("key"), "n_links": F.lit(0)}
        )
        members = (
            documents.join(assignments, "digest").unionByName(singletons).drop("digest")
        )
        return members if count_links else members.drop("n_links")

    def links(self) -> DataFrame:
        """Return (``key``, ``other``) pairs, with ``other < key``, that are verified or have identical sets."""
        verified = (
            self._forests(all_pairs=False)
            .where("set_id != root")
            .select("key", "other")
            .distinct()
        )
        duplicates = self.documents.join(
            self.sets.select("digest", "set_id"), "digest"
        ).where("key != set_id")
        return verified.union(duplicates.select("key", "set_id"))

    def _prefixes(self) -> DataFrame:
        """Return the postings of shingles that occur in multiple prefixes, with each shingle's smallest set id."""
        postings = self.sets.select(
            "set_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shared_shingles = self.work.store(
            postings.groupBy("shingle").count().where("count > 1")
        )
        by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ].alias("shared")
        sorted_sets = (
            postings.join(shared_shingles, "shingle")
            .groupBy("set_id", "n_shingles")
            .agg(by_frequency)
        )

        # Similar sets share at least `min_overlap` shingles, so the first of those is never in the last
        # `min_overlap - 1` positions.
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        prefix = F.slice(
            "shared",
            1,
            F.greatest(F.size("shared") - min_overlap + 1, F.lit(0)).cast("int"),
        )
        prefixes = self.work.store(
            sorted_sets.select(
                "set_id", "n_shingles", F.explode(prefix).alias("shingle")
            )
        )
        shingle_stats = prefixes.groupBy("shingle").agg(
            F.min("set_id").alias("first_set"), F.count("*").alias("sets")
        )
        return self.work.store(
            join_with_aggregate(
                prefixes, shingle_stats.where("sets > 1").drop("sets"), "shingle"
            )
        )

    def _paged(self, groups: DataFrame) -> DataFrame:
        """Hash-partition each ``group``, adding each set's ``page`` and the group's ``pages`` and ``sets`` counts."""
        total_slots = F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_PLACE)
        num_pages = F.least(F.ceil(total_slots / self.page_sets), F.count("*"))
        totals = groups.groupBy("group").agg(
            num_pages.alias("pages"), F.count("*").alias("sets")
        )
        with_totals = join_with_aggregate(groups, totals, "group")
        return self.work.store(
            with_totals.withColumn("page", F.pmod(F.xxhash64("set_id"), F.col("pages")))
        )

    def _meetings(self, pages: DataFrame) -> DataFrame:
        """Pair each set with every page of the groups that it shares a prefix shingle with."""
        postings = self.prefixes.select("shingle", "set_id").join(pages, "set_id")
        shingle_groups = postings.selectExpr(
            "shingle", "group AS other_group", "pages AS other_pages"
        ).distinct()
        pairs = join_with_aggregate(postings, shingle_groups, "shingle").select(
            "set_id", "group", "page", "other_group", "other_pages"
        )
        return pairs.distinct().withColumn(
            "other_page", F.explode(F.sequence(F.lit(0), F.col("other_pages") - 1))
        )

    def _forests(self, all_pairs: bool) -> DataFrame:
        """Compare candidate sets and return the spanning forest of each tile.

        Unless ``all_pairs`` is set, each core becomes its own group and the remaining pairs within it are skipped.
        """
        pages = self._paged(
            self.prefixes.groupBy("set_id", "n_shingles").agg(
                F.min("first_set").alias("group")
            )
        )
        # In a group of at most two pages, all pages are already adjacent.
        large_groups = pages.where("pages > 2")
        if all_pairs or large_groups.isEmpty():
            return self._compare(self._meetings(pages))
        cores, adjacent_forests = self._cores(large_groups)
        flagged = pages.join(
            cores.select("set_id", F.lit(True).alias("core")), "set_id", "left"
        )
        group_key = F.struct(
            F.col("group").alias("home"), F.col("core").isNotNull().alias("core")
        ).alias("group")
        regrouped = self._paged(flagged.select("set_id", "n_shingles", group_key))
        remaining_candidates = self._meetings(regrouped).where(
            "group != other_group OR NOT group.core"
        )
        return adjacent_forests.unionByName(self._compare(remaining_candidates))

    def _cores(self, large_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Compare adjacent pages and return each group's largest connected component, along with the tile forests."""
        # Pages that hold only a few long texts each can end up empty, which must not break the adjacency chain.
        window = Window.partitionBy("group").orderBy("page")
        adjacent_pages = F.array_compact(
            F.array(F.lag("page").over(window), "page", F.lead("page").over(window))
        )
        nonempty_pages = (
            large_groups.select("group", "page")
            .distinct()
            .withColumn("beside", adjacent_pages)
        )
        neighbour_cols = {
            "other_group": F.col("group"),
            "other_page": F.explode("beside"),
        }
        forests = self._compare(
            join_with_aggregate(
                large_groups, nonempty_pages, ["group", "page"]
            ).withColumns(neighbour_cols)
        )
        components = self.work.store(
            large_groups.join(self._components(forests), "set_id")
        )
        sizes = components.groupBy("group", "component").count()
        cores = sizes.groupBy("group").agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        return join_with_aggregate(components, cores, ["group", "component"]), forests

    def _compare(self, candidates: DataFrame) -> DataFrame:
        """Verify the candidates in each tile and return one row per tile and linked set.

        Each row has the set's ``root`` and ``links`` count within the tile, and a verified (``key``, ``other``) pair.
        The pairs of the non-root sets form a spanning forest.
        """
        own_page = F.struct("group", "page")
        other_page = F.expr("struct(other_group AS group, other_page AS page)")
        tile_key = F.concat_ws(
            " ",
            F.least(own_page, other_page).cast("string"),
            F.greatest(own_page, other_page).cast("string"),
        )
        side_flags = (own_page <= other_page).alias("indexed"), (
            own_page >= other_page
        ).alias("probes")
        tiles = candidates.select("set_id", tile_key.alias("tile"), *side_flags)
        tiles = tiles.join(
            self.sets.select("set_id", "copies", "shingles"), "set_id"
        ).groupBy("tile")
        threshold = self.threshold
        schema = "set_id long, root long, links long, key long, other long"
        return self.work.store(
            tiles.applyInArrow(lambda sets: _link_tile(sets, threshold), schema)
        )

    @staticmethod
    def _components(forests: DataFrame) -> DataFrame:
        edges = forests.where("set_id != root").select("set_id", "root").distinct()
        return connected_components(edges).select(
            F.col("node").alias("set_id"), "component"
        )


def _link_tile(sets: pa.Table, threshold: Fraction) -> pa.Table:
    sets = sets.sort_by("set_id")
    ids, doc_counts, is_indexed, is_probe = (
        as_numpy(sets[name]) for name in ("set_id", "copies", "indexed", "probes")
    )
    shingles, offsets = flatten_lists(sets["shingles"])
    shingles = shingles.to_numpy()
    sizes = np.diff(offsets)
    vectors = build_count_vectors(shingles, offsets)
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(is_probe)

    count_overlaps = _make_overlap_counter(shingles, offsets)
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    spanning_edges = np.zeros((2, len(ids)), np.int64)
    for probe_idx, match_idx in CountTree(vectors[indexed_rows]).search(
        vectors[probe_rows], threshold
    ):
        left = probe_rows[probe_idx]
        right = indexed_rows[match_idx]
        # When a page is compared with itself, each set is on both sides and each pair is found twice.
        dedup_mask = (left < right) | ~is_indexed[left]
        left, right = left[dedup_mask], right[dedup_mask]
        is_similar = meets_jaccard_threshold(
            count_overlaps(left, right), sizes[left], sizes[right], threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(
            link_counts, np.append(left, right), doc_counts[np.append(right, left)]
        )
        roots = _union_components(roots, left, right, spanning_edges)
    other, key = ids[np.sort(spanning_edges, axis=0)]
    return pa.table(
        {
            "set_id": ids,
            "root": ids[roots],
            "links": link_counts,
            "key": key,
            "other": other,
        }
    ).filter(link_counts > 0)


def _make_overlap_counter(
    shingles: np.ndarray, offsets: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes intersection sizes of set pairs, using bitmaps of the shared shingles."""
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (frequencies > 1)[codes]
    bit_idx = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    bitmaps = np.zeros((len(offsets) - 1, bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (parent_indices(offsets)[is_shared], bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )

    def count_overlaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            np.stack([left, right]),
            len(left) * bitmaps.shape[1] // _WORD_BATCH_SIZE + 1,
            axis=1,
        )
        counts = [
            np.bitwise_count(bitmaps[lhs] & bitmaps[rhs]).sum(axis=1, dtype=np.int64)
            for lhs, rhs in batches
        ]
        return np.concatenate(counts)

    return count_overlaps


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, spanning_edges: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each element's root, the smallest element in its component.

    When a root is merged into another tree, the edge that caused the merge is recorded in ``spanning_edges``.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        min_roots = np.minimum(roots[left], roots[right])
        max_roots = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, max_roots, min_roots)
        merge_edges = np.flatnonzero(roots[max_roots] == min_roots)
        merged_roots, first_idx = np.unique(max_roots[merge_edges], return_index=True)
        spanning_edges[:, merged_roots] = (
            left[merge_edges[first_idx]],
            right[merge_edges[first_idx]],
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
