"""Pack documents into training sequences with minimal padding (minimum bin slack; Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, which has at most
``capacity`` rows regardless of corpus size. The plan is therefore global, and sharding costs no packing efficiency.
Spark then ranks the pieces within each length and joins them to their slots in the plan.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import binary_column, concat_ranges
from gantrywatch.llm.tables import stored, get_column_type, text_or_empty
from gantrywatch.llm.texts import iter_text_blocks
from gantrywatch.llm.tokenizing import ENCODED_BLOCK_BYTES, create_worker_encoder

SEQUENCE_CAPACITY = 4096

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split any longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields only the end id. Each row is split on its own,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select("doc_id", text_or_empty())
    encoder = create_worker_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, ENCODED_BLOCK_BYTES):
            ids, doc_offsets = encoder.get().encode(block)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": block.rows["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": binary_column(ids, piece_offsets),
                }
            )

    return texts.mapInArrow(
        tokenize_and_split,
        f"doc_id {get_column_type(texts, 'doc_id')}, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row of ``doc_id``, ``piece`` and ``length`` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are ordered deterministically by
    their ids, so the result does not depend on partitioning. Rows with null or duplicate ids each get their own slot.
    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns
    an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(
        pieces.drop("sequence_id", "offset").select(
            "length", F.struct("*").alias("row")
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Pieces must have 1 to {capacity} tokens.")

    join_condition = (F.col("length") == F.col("slot_length")) & F.expr(
        "rank >= first_rank AND rank < end_rank"
    )
    slots = spark.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    columns = (
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    return packed_df.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of piece lengths, each with the number of sequences that use it.

    Each sequence starts with the longest remaining piece, which is the hardest to place later (Fleszar and Hindi, 2002),
    and adds the best-fitting combination of other pieces. The combination is reused until too few pieces remain. This
    at least halves the remaining count of one length, so a plan has at most ``capacity * (1 + log2(pieces))`` entries.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = find_best_fit_combination(
            remaining, capacity - longest
        ) + Counter([longest])
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= n_sequences * count
            if not remaining[length]:
                del remaining[length]
        yield combination, n_sequences


def find_best_fit_combination(
    available: Mapping[int, int], free_capacity: int
) -> Counter:
    """Return the piece counts by length that best fill ``free_capacity``, preferring lengths earlier in ``available``.

    Solves subset sum with a bitset: bit ``n`` of ``sums`` is set if some subset of the pieces seen so far sums to ``n``.
    """
    sums = 1
    capacity_mask = (2 << free_capacity) - 1
    history = []
    for length, count in available.items():
        if length > free_capacity:
            continue
        for _ in range(min(count, free_capacity // length)):
            history.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> free_capacity:
            break
    combination = Counter()
    total = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            combination[length] += 1
            total -= length
    return combination


def _build_slot_table(plan: Iterator[tuple[Counter, int]]) -> pa.Table:
    """Build one row per combination and length, mapping a range of piece ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for combination, n_sequences in plan:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` among the ``n`` pieces of its length, using ``sqrt(n)`` hash buckets."""
    bucket_counts = {
        "length": list(histogram),
        "lots": [math.isqrt(count) for count in histogram.values()],
    }
    bucket_counts_df = pieces.sparkSession.createDataFrame(
        pa.table(bucket_counts, pa.schema(dict.fromkeys(bucket_counts, pa.int64())))
    )
    bucket = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("lots"))
    bucketed_df = pieces.join(F.broadcast(bucket_counts_df), "length").withColumn(
        "lot", bucket
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets_df = (
        bucketed_df.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_offset.alias("lot_start"))
    )
    sort_columns = (
        f"row.{name}"
        for name in ("doc_id", "piece", "ids")
        if name in pieces.schema["row"].dataType.names
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy(*sort_columns))
        - 1
    )
    return bucketed_df.join(bucket_offsets_df, ["length", "lot"]).withColumn(
        "rank", F.col("lot_start") + rank_in_bucket
    )
