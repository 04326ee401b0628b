"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``length`` bytes in a document, and its *anchor* (minimizer) is the minimum hash among
its substrings of some shorter length. Equal windows have equal anchors, so the anchor serves as the shard key.
Adjacent windows usually share an anchor and are shuffled together as one *snippet*. A snippet whose anchor is
unique cannot contain a duplicate, so its text is never sorted.

Boilerplate causes skew by giving many different snippets the same anchor. Snippets with such a hot anchor are
repartitioned by longer anchors, and finally by whole windows, so that shard size does not grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    as_numpy,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    concat_ranges,
    sliding_min,
)
from gantrywatch.llm.spans import remove_spans, merge_spans, remaining_bytes, with_spans
from gantrywatch.llm.suffix_array import adjacent_lcp_lengths, build_suffix_array
from gantrywatch.llm.tables import (
    Corpus,
    Workspace,
    stored,
    get_column_type,
    join_with_aggregate,
)
from gantrywatch.llm.texts import iter_text_blocks

REPEAT_BYTES = 200
SHARD_BYTES = 256 << 10

# An anchor is hot (the ``crowded`` column) if its snippets would fill more than this many shards of the target size.
_HOT_ANCHOR_SHARDS = 16
_ANCHOR_BYTES = (32, 128)
_STRIP_WINDOWS = 1 << 16
_SNIPPET_WINDOWS = 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_duplicate_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the ``kept`` bytes per row.
    All occurrences are removed, including overlapping ones within a document, so no tie-breaking is needed and
    duplicate rows lose all their text. Matches never cross document boundaries. Nothing is removed from null or
    empty texts or those shorter than ``length``, and long texts are searched in full. Ids may be null or
    duplicated, other columns are ignored, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    docs_with_spans = with_spans(
        corpus, _find_duplicate_spans(corpus, length, shard_bytes)
    )
    return docs_with_spans.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "spans",
        remaining_bytes().alias("kept"),
    )


def drop_duplicate_substrings(
    docs: DataFrame, length: int = REPEAT_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the documents in their original schema, without the spans found by ``find_duplicate_substrings``.

    A character split by a span boundary is removed entirely, and ``n_chars`` is updated to match the text.
    Documents that lose all their bytes are dropped. The rest are kept, and those without duplicates, including
    null texts, are returned unchanged.
    """
    corpus = Corpus(docs)
    return remove_spans(corpus, _find_duplicate_spans(corpus, length, shard_bytes))


def _find_duplicate_spans(corpus: Corpus, length: int, shard_bytes: int) -> DataFrame:
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    widths = [width for width in _ANCHOR_BYTES if width < length] + [length]
    with Workspace(corpus.spark) as workspace:
        texts = corpus.texts.selectExpr(
            "key AS text_id", "key", "0 AS start", "text", "1L AS copies"
        )
        return stored(
            merge_spans(
                _search_duplicates(workspace, texts, length, widths, shard_bytes)
            ),
            "repeats",
        )


def _search_duplicates(
    workspace: Workspace,
    texts: DataFrame,
    length: int,
    widths: list[int],
    shard_bytes: int,
) -> DataFrame:
    """Return the document ``key``, ``start`` and ``end`` of each duplicate span, recursing on hot anchors.

    Each text has a unique ``text_id``, represents ``copies`` identical occurrences, and is located at offset
    ``start`` in the document ``key``.
    """
    width, *longer_widths = widths
    schema = f"text_id {get_column_type(texts, 'text_id')}, start int, size int, anchor long, seen long"
    runs = workspace.store(
        texts.mapInArrow(partial(_find_anchor_runs, length=length, width=width), schema)
    )
    anchor_totals = runs.groupBy("anchor").agg(
        F.sum("seen").alias("seen"), F.sum("size").alias("bytes")
    )
    is_hot = (F.col("bytes") > _HOT_ANCHOR_SHARDS * shard_bytes) & F.lit(
        bool(longer_widths)
    )
    duplicate_anchors = workspace.store(
        anchor_totals.where("seen > 1").select(
            "anchor", "bytes", is_hot.alias("crowded")
        )
    )
    bytes_to_sort, has_hot_anchors = duplicate_anchors.agg(
        F.sum(F.when(~F.col("crowded"), F.col("bytes"))), F.max("crowded")
    ).first()

    snippet_ranges = F.collect_list(
        F.struct("start", "size", "anchor", "crowded")
    ).alias("cuts")
    candidate_ranges = (
        runs.join(duplicate_anchors, "anchor")
        .repartition("text_id")
        .groupBy("text_id")
        .agg(snippet_ranges)
    )
    schema = "key long, copies long, start int, size int, anchor long, crowded boolean, text binary, digest binary"
    snippets = workspace.store(
        texts.join(candidate_ranges, "text_id").mapInArrow(_extract_snippets, schema)
    )

    # Deduplicate identical snippets so each is sorted only once. All of their occurrences are duplicates in full.
    dedup_aggs = F.any_value(F.struct("key", "start", "anchor", "text")).alias(
        "one"
    ), F.sum("copies").alias("copies")
    regular_snippets, hot_snippets = (
        snippets.where(condition)
        .groupBy(F.col("digest").alias("text_id"))
        .agg(*dedup_aggs)
        .select("text_id", "copies", "one.*")
        for condition in ("NOT crowded", "crowded")
    )
    duplicate_snippets = join_with_aggregate(
        snippets,
        snippets.groupBy("digest").count().where("count > 1"),
        "digest",
        "left_semi",
    )

    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit((bytes_to_sort or 0) // shard_bytes + 1)
    )
    shards = (
        regular_snippets.drop("text_id").withColumn("shard", shard_id).groupBy("shard")
    )
    spans = shards.applyInArrow(
        lambda shard: _find_duplicates_in_shard(shard, length),
        "key long, start long, end long",
    )
    spans = spans.union(duplicate_snippets.selectExpr("key", "start", "start + size"))
    return (
        spans.union(
            _search_duplicates(
                workspace,
                workspace.store(hot_snippets),
                length,
                longer_widths,
                shard_bytes,
            )
        )
        if has_hot_anchors
        else spans
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each snippet's position and anchor. ``seen`` exceeds one if it has copies or its anchor recurs in it."""
    for block in iter_text_blocks(batches):
        strip_starts = range(0, len(block.data) - length + 1, _STRIP_WINDOWS)
        if not strip_starts:
            continue
        # Also split runs at the start of each text and where its windows begin to overlap the next text.
        split_points = np.sort(np.append(block.bounds, block.bounds - length + 1))
        strip_runs = [
            _find_runs_in_strip(block.data, strip_start, split_points, length, width)
            for strip_start in strip_starts
        ]
        starts, window_counts, anchors, anchor_recurs = map(
            np.concatenate, zip(*strip_runs)
        )
        row_indices = block.row_at(starts)
        columns = {
            "text_id": block.rows["text_id"].take(row_indices),
            "start": (starts - block.bounds[row_indices]).astype(np.int32),
            "size": (window_counts + length - 1).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "seen": as_numpy(block.rows["copies"])[row_indices] + anchor_recurs,
        }
        yield pa.record_batch(columns).filter(
            starts + length <= block.bounds[row_indices + 1]
        )


def _find_runs_in_strip(
    data: np.ndarray,
    strip_start: int,
    split_points: np.ndarray,
    length: int,
    width: int,
) -> tuple[np.ndarray, ...]:
    """Return each same-anchor run's start, window count and anchor, and whether the anchor recurs within the run."""
    hashes = _substring_hashes(
        data[strip_start : strip_start + _STRIP_WINDOWS + length - 1], width
    )
    anchors = sliding_min(hashes, length - width + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[
        split_points[
            slice(
                *np.searchsorted(
                    split_points, [strip_start, strip_start + len(anchors)]
                )
            )
        ]
        - strip_start
    ] = True

    starts = np.flatnonzero(is_run_start)
    snippet_counts = -(-np.diff(starts, append=len(anchors)) // _SNIPPET_WINDOWS)
    starts = np.repeat(starts, snippet_counts) + _SNIPPET_WINDOWS * concat_ranges(
        0, snippet_counts
    )

    # If the run continues after the anchor slides out of the window, the run contains the anchor a second time.
    anchor_recurs = np.append(
        (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:], False
    )
    window_counts = np.diff(starts, append=len(anchors))
    return (
        strip_start + starts,
        window_counts,
        anchors[starts],
        np.logical_or.reduceat(anchor_recurs, starts),
    )


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by prefix doubling. Collisions only add snippets to sort."""
    hashes = data * np.uint64(_HASH_MULTIPLIER)
    hashed_width = 1
    multiplier = _HASH_MULTIPLIER
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        shifted = hashes[:-step] * np.uint64(multiplier)
        hashes = np.add(shifted, hashes[step:], out=shifted)
        hashed_width = hashed_width + step
        multiplier = multiplier * multiplier % 2**64
    return hashes


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        snippet_ranges, offsets = flatten_lists(block.rows["cuts"])
        row_indices, data = parent_indices(offsets), block.data.tobytes()
        starts = block.bounds[row_indices] + snippet_ranges.field("start").to_numpy()
        ends = starts + snippet_ranges.field("size").to_numpy()
        texts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        columns = {
            name: block.rows[name].take(row_indices) for name in ("key", "copies")
        }
        columns["start"] = (
            as_numpy(block.rows["start"])[row_indices]
            + snippet_ranges.field("start").to_numpy()
        )
        columns |= {
            name: snippet_ranges.field(name) for name in ("size", "anchor", "crowded")
        }
        digests = pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())
        yield pa.record_batch(
            {**columns, "text": pa.array(texts, pa.binary()), "digest": digests}
        )


def _find_duplicates_in_shard(snippets: pa.Table, length: int) -> pa.Table:
    """Return the spans covered by windows that equal an adjacent window in the suffix array.

    Snippets with multiple copies are known duplicates, so they are sorted only if a single-copy snippet shares
    their anchor.
    """
    single_copy_anchors = snippets["anchor"].filter(pc.equal(snippets["copies"], 1))
    snippets = snippets.filter(pc.is_in(snippets["anchor"], single_copy_anchors))
    text, offsets = flatten_bytes(snippets["text"])
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = build_suffix_array(text, length)
    suffixes = suffixes[is_window_start[suffixes]]
    equals_next = adjacent_lcp_lengths(text, suffixes, length) == length

    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes[:-1][equals_next]] = is_duplicate[
        suffixes[1:][equals_next]
    ] = True
    boundaries = np.union1d(np.flatnonzero(run_start_mask(is_duplicate)), offsets)
    starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
    ends = boundaries[1:][is_duplicate[boundaries[:-1]]] + length - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shift = as_numpy(snippets["start"])[row_indices] - offsets[row_indices]
    return pa.table(
        {
            "key": snippets["key"].take(row_indices),
            "start": starts + shift,
            "end": ends + shift,
        }
    )
