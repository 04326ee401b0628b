"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its strict local minima. A boundary
depends only on the surrounding bytes, so an insertion affects only the adjacent chunks. Using local minima
(Bjørner et al., 2010) instead of a bit pattern keeps the variance in chunk size low, so that every passage of about
fifty words contains several complete chunks. Chunks are then compared by their 128-bit digests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import concat_ranges, sliding_min
from gantrywatch.llm.spans import merge_spans, remaining_text, with_spans
from gantrywatch.llm.tables import Corpus, Workspace, stored
from gantrywatch.llm.texts import TextBlock, iter_text_blocks

HORIZON = 20
MIN_PASSAGE_BYTES = 96

# One fixed random number per byte value. The hash has 16 bits, so a byte is shifted out 16 bytes later.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
GEAR_WINDOW = 16

# Force a chunk boundary after this many horizons without a local minimum.
FORCED_CUT_HORIZONS = 6

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def dedup_chunks(
    docs: DataFrame, horizon: int = HORIZON, min_passage_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Remove spans of duplicate chunks, keeping the first occurrence of each chunk.

    Spans shorter than ``min_passage_bytes`` are kept, so that common phrases are not treated as duplicates. The chunk
    size is about ``2 * horizon`` bytes. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed
    ``spans`` (as UTF-8 byte offsets) and the remaining ``text`` for each row.

    Occurrences are ordered by id (nulls last), then by offset. Among duplicate rows, one keeps its text. Null and
    empty texts produce an empty string, and long texts are not truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        schema = "key long, start int, size int, digest_high long, digest_low long"
        chunks = workspace.store(
            corpus.texts.mapInArrow(partial(_chunk_batches, horizon=horizon), schema)
        )
        digest_stats = chunks.groupBy(_DIGEST_COLUMNS).agg(
            F.min("key").alias("first_key"), F.count("*").alias("copies")
        )
        repeated_chunks = chunks.join(
            workspace.store(digest_stats.where("copies > 1").drop("copies")),
            _DIGEST_COLUMNS,
        ).repartition("key")

        first_start = F.min("start").over(Window.partitionBy("key", *_DIGEST_COLUMNS))
        duplicates = repeated_chunks.withColumn("first_start", first_start).where(
            "key > first_key OR start > first_start"
        )
        duplicate_spans = merge_spans(
            duplicates.selectExpr(
                "key", "bigint(start) AS start", "bigint(start) + size AS end"
            )
        )
        passages = stored(
            duplicate_spans.where(F.col("end") - F.col("start") >= min_passage_bytes),
            "passages",
        )
    docs_with_spans = with_spans(corpus, passages)
    return docs_with_spans.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "spans",
        remaining_text().alias("text"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by doubling the window on each pass."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_offsets(block: TextBlock, horizon: int = HORIZON) -> np.ndarray:
    """Return the chunk boundary offsets for a block. No chunk spans two texts or splits a character."""
    # The hash at each byte determines whether to cut before the next byte. Never cut before a UTF-8 continuation byte.
    hashes = gear_hashes(block.data)[:-1] >> 1 | (
        block.data[1:] & 0xC0 == 0x80
    ) * np.uint16(0xFFFF)
    window_min = sliding_min(hashes, horizon)
    neighbor_min = np.minimum(window_min[: -horizon - 1], window_min[horizon + 1 :])
    cuts = (
        np.flatnonzero(hashes[horizon : horizon + len(neighbor_min)] < neighbor_min)
        + horizon
        + 1
    )

    # Drop cut points near either end of a text, since they would depend on the adjacent texts in the block.
    row_indices = block.row_at(cuts)
    cuts = cuts[
        (cuts - horizon - GEAR_WINDOW >= block.bounds[row_indices])
        & (cuts + horizon < block.bounds[row_indices + 1])
    ]
    cuts = np.sort(np.append(cuts, block.bounds))

    # Periodic text with a short period has no strict local minimum. Shift each forced cut back to the minimum hash in
    # the preceding horizon, so that all of them land at the same position within the period.
    spacing = FORCED_CUT_HORIZONS * horizon
    split_counts = -(-np.diff(cuts) // spacing)
    split_indices = concat_ranges(0, split_counts)
    starts = np.repeat(cuts[:-1], split_counts) + spacing * split_indices
    starts[split_indices > 0] -= hashes[
        starts[split_indices > 0, None] - 1 - np.arange(horizon)
    ].argmin(axis=1)
    return np.append(starts, len(block.data))


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], horizon: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 1 << 20):
        offsets, data = find_chunk_offsets(block, horizon), block.data.tobytes()
        cuts, row_indices = offsets.tolist(), block.row_at(offsets[:-1])
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(cuts, cuts[1:])
            ]
        )
        position_columns = {
            "key": block.rows["key"].take(row_indices),
            "start": (offsets[:-1] - block.bounds[row_indices]).astype(np.int32),
            "size": np.diff(offsets).astype(np.int32),
        }
        yield pa.record_batch(
            position_columns
            | dict(
                zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)
            )
        )
