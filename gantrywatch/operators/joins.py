"""Helpers for joining passages with derived tables whose size is only known at runtime."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.gantrywatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Approximate per-row overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64

# Each key sets one bit in every 64-bit word of its block. At this load, the false positive rate is about 0.1%.
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32


class BloomKeyFilter:
    """Blocked Bloom filter that prunes rows against any number of materialized ``keys`` without shuffling the rows.

    The filter is stored as a table capped at the broadcast threshold. It has no false negatives, but it does have
    false positives, increasingly so once it reaches the cap, so it must be followed by an exact join.
    """

    def __init__(self, keys: DataFrame):
        max_blocks = _broadcast_limit(keys) // (
            8 * len(_WORD_COLUMNS) + _ROW_OVERHEAD_BYTES
        )
        num_blocks = max(1, min(max_blocks, keys.count() // _KEYS_PER_BLOCK))
        self._hash = F.xxhash64(*keys.columns).alias("_hash")
        self._block = F.pmod("_hash", F.lit(num_blocks))
        hashes = (
            keys.select(self._hash)
            .withColumn("_block", self._block)
            .repartition("_block")
        )
        words = hashes.groupBy("_block").agg(
            *(F.bit_or(self._bit(word)).alias(word) for word in _WORD_COLUMNS)
        )
        self._words = F.broadcast(materialize(words))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._tested(df).where("_possible").select(*df.columns)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key (the complement of ``possible``)."""
        return self._tested(df).where("NOT _possible").select(*df.columns)

    def _tested(self, df: DataFrame) -> DataFrame:
        joined = (
            df.select("*", self._hash)
            .withColumn("_block", self._block)
            .join(self._words, "_block", "left")
        )
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(self._bit(word)) != 0 for word in _WORD_COLUMNS),
        )
        return joined.withColumn("_possible", F.coalesce(all_bits_set, F.lit(False)))

    @staticmethod
    def _bit(word: str) -> Column:
        return F.expr(
            f"shiftleft(1L, int(xxhash64(_hash, {_WORD_COLUMNS.index(word)}) & 63))"
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the broadcast threshold.

    Without the hint, Spark would shuffle the other side of the join before it learns how small this side is.
    Above the threshold a shuffle join is used, and adaptive query execution splits its skewed partitions.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for a lookup table with few rows per key that is joined to a much larger table.

    Above the threshold it hints a shuffled hash join, so the larger side is streamed and never sorted or buffered.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def aggregate_for_keys(
    df: DataFrame, keys: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``summarize(df)`` for the given distinct ``keys`` only. ``summarize`` must group by the key columns.

    A small key set prefilters the rows with a broadcast semi join. A large one prefilters with a ``BloomKeyFilter``
    and is joined after aggregation, because a shuffle join on the raw rows would send a hot key to a single task.
    """
    keys = materialize(keys)
    if fits_broadcast(keys):
        return summarize(df.join(F.broadcast(keys), keys.columns, "left_semi"))
    return summarize(BloomKeyFilter(keys).possible(df)).join(keys, keys.columns)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a materialized DataFrame is within the broadcast threshold."""
    size_bytes = df.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
