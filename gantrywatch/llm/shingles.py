"""Convert documents to sets of hashed word shingles, and prune sets that cannot reach the similarity threshold."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    as_numpy,
    sizes_to_offsets,
    run_start_mask,
    flatten_lists,
    list_column,
    pack_by_bucket,
    concat_ranges,
)
from gantrywatch.llm.tables import Corpus, Workspace
from gantrywatch.llm.texts import WHITESPACE_SPLITTER, TextBlock, iter_text_blocks

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of input text per bucket, both for counting shingles and for summing the counts per document.
_BYTES_PER_BUCKET = 6 << 20


def build_shingle_sets(
    workspace: Workspace, corpus: Corpus, words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``key``, ``doc_id`` and ``n_shingles``, with its sorted ``shingles`` and their ``digest``.

    Similar sets share at least a ``threshold`` fraction of their shingles. Most sets have too many singletons
    (shingles found in no other document) to match any other set; these get empty ``shingles`` and a null ``digest``.
    """
    singleton_counts = workspace.store(_count_singleton_shingles(corpus, words))
    texts = (
        corpus.rows.select("key", "doc_id", "text")
        .join(singleton_counts, "key", "left")
        .fillna(0, ["lone"])
    )
    schema = (
        corpus.ids.schema.toDDL()
        + ", n_shingles long, shingles array<long>, digest binary"
    )
    return workspace.store(
        texts.mapInArrow(
            partial(_build_set_batches, words=words, threshold=threshold), schema
        )
    )


def hash_shingles(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a flat array, with per-text offsets.

    A text with at least one word but fewer than ``words`` produces a single shingle.
    """
    terms, codes, word_offsets = WHITESPACE_SPLITTER.encode(block)
    term_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, as_numpy(terms)), np.uint64)
    word_counts = np.diff(word_offsets)

    # Append zeros to each text so that a short text produces a single zero-padded shingle.
    padded = np.insert(term_hashes[codes], np.repeat(word_offsets[1:], words - 1), 0)
    hashes = padded[: len(padded) - words + 1].copy()
    for shift in range(1, words):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    sizes = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    shingles = hashes.view(np.int64)[
        concat_ranges(sizes_to_offsets(word_counts + words - 1)[:-1], sizes)
    ]

    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return shingles[distinct_mask], offsets - np.searchsorted(
        np.flatnonzero(~distinct_mask), offsets
    )


def _build_set_batches(
    batches: Iterator[pa.RecordBatch], words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = hash_shingles(block, words)
        sizes = np.diff(offsets)
        max_overlap = sizes - as_numpy(block.rows["lone"])
        candidate_mask = (sizes > 0) & (
            max_overlap * threshold.denominator >= sizes * threshold.numerator
        )
        shingle_sets = np.split(shingles, offsets[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if is_candidate else None
            for shingle_set, is_candidate in zip(shingle_sets, candidate_mask)
        ]
        yield pa.record_batch(
            {
                "key": block.rows["key"],
                "doc_id": block.rows["doc_id"],
                "n_shingles": sizes,
                "shingles": list_column(
                    shingles[np.repeat(candidate_mask, sizes)],
                    sizes_to_offsets(sizes * candidate_mask),
                ),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _count_singleton_shingles(corpus: Corpus, words: int) -> DataFrame:
    """Return, for each ``key``, a lower bound ``lone`` on the number of shingles that occur in no other document.

    Every shingle in the corpus is considered. Within a bucket, shingles are identified by a 32-bit fingerprint, so
    a hash collision can only cause a slight undercount.
    """
    buckets = (
        corpus.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_BUCKET + 1
    bucketed_df = corpus.texts.mapInArrow(
        partial(_bucket_shingles, words=words, buckets=buckets),
        "bucket int, marks array<int>, keys array<long>",
    )
    partial_counts = _group_by_bucket(bucketed_df).applyInArrow(
        lambda bucket: _count_singletons_in_bucket(bucket, buckets),
        "bucket int, keys array<long>, counts array<int>",
    )
    return _group_by_bucket(partial_counts).applyInArrow(
        _sum_singleton_counts, "key long, lone long"
    )


def _group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by bucket, assigning the equal-sized buckets to partitions round-robin to avoid hash partitioning skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, "bucket").groupBy("bucket")


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket shingles by hash. Those shared within a block are emitted once with a null key, to limit hot-key skew."""
    for block in iter_text_blocks(batches):
        shingles, offsets = hash_shingles(block, words)
        distinct_mask, singleton_mask = _distinct_and_singleton_masks(shingles)
        keys = pa.array(
            np.repeat(as_numpy(block.rows["key"]), np.diff(offsets))[distinct_mask],
            mask=~singleton_mask[distinct_mask],
        )
        distinct_shingles = shingles[distinct_mask]
        yield pack_by_bucket(
            (distinct_shingles >> 32) % buckets,
            marks=distinct_shingles.astype(np.int32),
            keys=keys,
        )


def _count_singletons_in_bucket(bucket: pa.Table, buckets: int) -> pa.Table:
    (fingerprints, _), (keys, _) = flatten_lists(bucket["marks"]), flatten_lists(
        bucket["keys"]
    )
    keys, counts = (
        keys.filter(_distinct_and_singleton_masks(fingerprints.to_numpy())[1])
        .drop_null()
        .value_counts()
        .flatten()
    )
    key_hashes = keys.to_numpy().view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    return pa.Table.from_batches(
        [
            pack_by_bucket(
                key_hashes % np.uint64(buckets),
                keys=keys,
                counts=counts.cast(pa.int32()),
            )
        ]
    )


def _sum_singleton_counts(bucket: pa.Table) -> pa.Table:
    counts = pa.table(
        {
            "key": flatten_lists(bucket["keys"])[0],
            "count": flatten_lists(bucket["counts"])[0],
        }
    )
    totals = counts.group_by("key", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"key": totals["key"], "lone": totals["count_sum"]})


def _distinct_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask selecting one occurrence of each value, and a mask of the values that occur exactly once."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(~run_start_mask(values[order]))
    distinct_mask = np.ones(len(values), bool)
    distinct_mask[order[duplicate_indices]] = False
    singleton_mask = distinct_mask.copy()
    singleton_mask[order[duplicate_indices - 1]] = False
    return distinct_mask, singleton_mask
